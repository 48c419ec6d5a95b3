"""Writers for the job outputs: partitioned tables, JSON lines, CSV and versioned tables.

Every writer takes its target path as an argument.  Outputs are written so that a
rerun of the same job replaces, rather than duplicates, what it wrote before.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.session import cut_lineage


def clustered(df: DataFrame, by: str = "source", order: str | None = "row_idx") -> DataFrame:
    """``df`` range-partitioned on ``(by, order)`` so each task holds contiguous runs of ``by``.

    A partitioned write then gives about one file per partition value instead of
    one per value and task, while a value holding a large share of the rows is
    still split over several tasks at sampled range boundaries.
    """
    keys = [by] + ([order] if order and order in df.columns else [])
    return df.repartitionByRange(*keys)


def read_if_present(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is stored there; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_partitioned(df: DataFrame, path: str, by: str = "source", order: str | None = "row_idx", arranged: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``by``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun over some sources leave the other
    sources' folders untouched.  Rows are clustered first (see ``clustered``), unless they are already ``arranged`` so.
    """
    (
        (df if arranged else clustered(df, by, order))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


SOURCE_GROUP, SOURCE_GROUPS = "source_group", 16


def replace_sources(df: DataFrame, path: str, arranged: bool = False) -> None:
    """Write ``df`` to the Parquet table at ``path`` in place of all that is stored there for its sources.

    Sources share a few folders, so the number of files follows the number of rows, not of sources. Stored rows of
    other sources in a folder that is written anew are kept.
    """
    rows = df.withColumn(SOURCE_GROUP, F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).cast("int"))
    stored = read_if_present(df.sparkSession, path, rows.schema)
    ready = rows if arranged else rows.repartitionByRange(SOURCE_GROUP, "source", "row_idx")
    if stored is not None:
        again = cut_lineage(rows.select(F.col("source").alias("_again"), SOURCE_GROUP).distinct())
        beside = stored.join(again.select(SOURCE_GROUP).distinct(), SOURCE_GROUP, "left_semi")
        others = beside.join(again.select("_again"), F.col("source").eqNullSafe(F.col("_again")), "left_anti")
        ready = ready.unionByName(cut_lineage(others))
    write_partitioned(ready, path, SOURCE_GROUP, arranged=True)


def clear_emptied(rows: DataFrame, read: DataFrame, path: str) -> DataFrame:
    """``rows`` with one marker row (no ``row_idx``, reason ``no_rows``) per stored source that was read again and has no rows now.

    Writing the marker replaces the rows that an earlier run stored for the source.  A first run has nothing to clear.
    """
    stored = read_if_present(rows.sparkSession, path, "source string")
    if stored is None:
        return rows
    again = stored.distinct().join(read.select("source").distinct(), "source", "left_semi")
    emptied = cut_lineage(again.join(rows.select("source").distinct(), "source", "left_anti"))
    return rows.unionByName(emptied.withColumn("reject_reason", F.lit("no_rows")), allowMissingColumns=True)


def write_checked_rows(rows: DataFrame, out: str, read: DataFrame | None = None, arranged: bool = False) -> DataFrame:
    """Store a cleaning run and return the accepted rows of all runs.

    ``rows`` holds accepted rows (``reject_reason`` NULL) and rejected ones.  Both go to
    ``<out>/rows`` (see ``replace_sources``).  One write thus replaces all that an earlier
    run stored for a source, also when its rows have since moved from one side to
    the other.  ``read`` names in ``source`` what the run has read; a source without any rows left loses its old ones.
    ``<out>/counts`` holds the rows read, kept and rejected per stored source.
    """
    spark = rows.sparkSession
    replace_sources(rows if read is None else clear_emptied(rows, read, f"{out}/rows"), f"{out}/rows", arranged)
    stored = read_back(spark, f"{out}/rows", rows)
    counts = stored.groupBy("source").agg(
        F.count("row_idx").alias("rows_read"),
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
        F.count_if(F.col("row_idx").isNotNull() & F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    return stored.where(F.col("reject_reason").isNull()).drop("reject_reason")


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 JSON lines (one object per line), replacing ``path``."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv_per_source(df: DataFrame, path: str, by: str = "source", arranged: bool = False) -> None:
    """One CSV folder per source (``<path>/source=<value>/``), each file with a header line."""
    w = (df if arranged else clustered(df, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by)
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)


def read_csv_per_source(spark: SparkSession, path: str, schema: str) -> DataFrame:
    r = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read what was written at ``path`` with the schema of ``like`` (works for empty outputs too)."""
    return spark.read.schema(like.schema).format(fmt).load(path).select(*like.columns)


VERSION_COLUMN = "version"


def write_new_version(df: DataFrame, path: str) -> str:
    """Add ``df`` as a new version of the table at ``path`` and return the version tag.

    The rows go to ``<path>/rows/<tag>``.  When all are there, one file added to
    ``<path>/versions`` makes the version current, so ``read_latest_version``
    sees either the previous or the new table, never a mix.
    """
    tag = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/rows/{tag}")
    marker = df.sparkSession.range(1).select(F.lit(tag).alias(VERSION_COLUMN))
    marker.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return tag


def read_latest_version(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The newest complete version of a table written by ``write_new_version``; None when there is none."""
    versions = read_if_present(spark, f"{path}/versions", f"{VERSION_COLUMN} string")
    latest = versions.agg(F.max(VERSION_COLUMN)).first()[0] if versions is not None else None
    return spark.read.schema(schema).parquet(f"{path}/rows/{latest}") if latest else None
