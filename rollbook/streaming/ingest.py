"""Incremental cleaning of arriving roster files, exactly once across restarts.

Register rows arrive as Parquet files in a landing folder.  A Structured
Streaming query reads only files it has not seen (its checkpoint records them)
and, per micro-batch, cleans the rows with the same cleaner as the batch job.
Each micro-batch writes its new rows to its own ``batch_id=<n>`` folder,
replacing that folder if the batch is replayed after a failure, and skips keys
already stored by earlier batches, so a row loaded twice, or a file split over
several micro-batches, is stored once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import small_side
from rollbook.plans import register, workbook_files
from rollbook.session import cut_lineage
from rollbook.sinks.files import read_if_present
from rollbook.sources.workbooks import decode_files
from rollbook.streaming.windows import read_stream

KEY = ["source", "row_idx"]


STORED_SOURCES = "source string, batch_id int"


def _list_stored_sources(spark: SparkSession, out: str) -> None:
    """Write ``<out>/sources``, the sources of each stored batch, for a table that has rows but no such list yet."""
    if read_if_present(spark, f"{out}/sources", STORED_SOURCES) is None:
        stored = [read_if_present(spark, f"{out}/{name}", STORED_SOURCES) for name in ("clean", "rejected")]
        if tables := [t for t in stored if t is not None]:
            reduce(DataFrame.unionByName, tables).distinct().write.partitionBy("batch_id").parquet(f"{out}/sources")


def _existing_keys(spark: SparkSession, table: str, batches: list[int], sources: DataFrame) -> DataFrame:
    """Keys that ``batches`` stored for ``sources``; the folders of other batches are not read."""
    stored = spark.read.schema("source string, row_idx bigint, batch_id int").parquet(table)
    return stored.where(F.col("batch_id").isin(batches)).select(*KEY).join(sources, "source", "left_semi")


def merge_batch(spark: SparkSession, root: str, out: str):
    """The foreachBatch function: clean the batch and append keys not stored before.

    ``<out>/sources`` lists the sources of each batch, so only earlier batches with a source of this one are searched for its keys.
    """
    villages = register.stored_village_tables(spark, root)
    _list_stored_sources(spark, out)

    def process(batch: DataFrame, batch_id: int) -> None:
        roster = register.canonical_roster(spark, root, register=batch, villages=villages).persist()
        try:
            roster.select("source").distinct().write.mode("overwrite").parquet(f"{out}/sources/batch_id={batch_id}")
            listed = spark.read.schema(STORED_SOURCES).parquet(f"{out}/sources")
            sources = small_side(listed.where(F.col("batch_id") == batch_id).select("source"))
            earlier = listed.where(F.col("batch_id") < batch_id).join(sources, "source", "left_semi")
            batches = [r.batch_id for r in earlier.select("batch_id").distinct().collect()]
            kept, rejected = register.split_resolved(roster)
            for name, part in (("clean", kept), ("rejected", rejected)):
                table = f"{out}/{name}"
                new = part.join(_existing_keys(spark, table, batches, sources), KEY, "left_anti") if batches else part
                new.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        finally:
            roster.unpersist()

    return process


def ingest_roster_files(
    spark: SparkSession,
    landing: str,
    root: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean every register file that arrived since the last run; return the whole clean table.

    ``root`` holds the village code lists.  Run it again and it processes only
    new files; run it after a completed run and it adds nothing.
    """
    stream = read_stream(spark, landing, "visit_register", files_per_trigger)
    q = (
        stream.writeStream.foreachBatch(merge_batch(spark, root, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    clean = spark.read.parquet(f"{out}/clean")
    return clean.select(*register.ROSTER_COLUMNS)


WORKBOOK_ROWS = (
    "source string, row_idx bigint, national_id string, name string, age_years int, sex_code string, visit_date date, "
    "weight_kg double, height_cm double, village_id string, district_id string"
)
FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_workbook_files(
    spark: SparkSession, landing: str, root: str, out: str, checkpoint: str, files_per_trigger: int = 200
) -> DataFrame:
    """Clean every ``.xlsx`` file that arrived below ``landing`` since the last run; return all rows kept so far.

    A file's source is its path below ``landing``.  ``<out>/clean`` holds the kept rows, ``<out>/rejected`` the others with their reason, and
    ``<out>/unreadable`` each damaged file or sheet once.  The checkpoint records the files of every batch, and a batch repeated after a
    failure replaces its own folders, so each file counts once.  ``root`` holds the village code lists, which are prepared once
    for all batches; a batch types its rows once for all that it writes.
    """
    villages = [cut_lineage(table) for table in register.village_tables(spark, root)]

    def process(batch: DataFrame, batch_id: int) -> None:
        below = F.substring_index("path", f"{landing.rstrip('/').rpartition('/')[2]}/", -1)
        decoded = cut_lineage(decode_files(batch.select(below.alias("source"), "content"), first_sheet_only=True, with_header=True))
        rows = cut_lineage(workbook_files.workbook_roster(decoded, *villages).drop("input"))
        parts = {
            "clean": rows.where("kept").drop("kept"),
            "rejected": rows.where("not kept").drop("kept").withColumn("reject_reason", F.lit("unresolved_village")),
            "unreadable": decoded.where("error is not null").select("source", "sheet_idx", "sheet_name", "error"),
        }
        for name, part in parts.items():
            part.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

    arriving = (
        spark.readStream.format("binaryFile")
        .schema(FILE_COLUMNS)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.xlsx")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing)
    )
    arriving.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    stored = read_if_present(spark, f"{out}/clean", WORKBOOK_ROWS)
    return spark.createDataFrame([], WORKBOOK_ROWS) if stored is None else stored.select(*[c.split()[0] for c in WORKBOOK_ROWS.split(", ")])
