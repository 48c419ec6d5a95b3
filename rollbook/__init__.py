"""rollbook: Spark jobs that turn hand-typed spreadsheet rosters into clean, typed tables.

The package is organised by role:

* ``functions``  -- Column expressions (text, numbers, dates) used by every job.
* ``sources``    -- readers for the raw tables, code lists and workbook files.
* ``operators``  -- DataFrame-to-DataFrame building blocks (lookups, layouts, ordinals ...).
* ``plans``      -- whole jobs over the raw tables, one public function per job.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
* ``sinks``      -- writers: partitioned tables, CSV, workbooks, atomic replacement.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
