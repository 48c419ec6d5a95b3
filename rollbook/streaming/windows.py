"""Event-time reports over arriving register rows and send-log rows (Structured Streaming).

Rows may arrive in any order and any time after they were made, and none may be
lost.  A watermark would drop the late ones, or keep every window in memory for
good.  So each micro-batch is reduced on its own to one small row per window,
stored in ``<out>/batch_id=<n>`` (replaced if the batch is run again after a
failure), and the report adds up the stored rows of each window.  No state stays
in memory between batches, and a late row corrects its own window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.plans.logs import label_exchanges
from rollbook.sources.tables import SCHEMAS

SESSION_GAP_MINUTES = 30


def event_time(c: str) -> F.Column:
    """A wall-clock (no time zone) column as the instant that time windows require.

    Run with ``spark.sql.session.timeZone`` set to UTC so that windows align to
    UTC hours and days and convert back to the same wall-clock values.
    """
    return F.col(c).cast("timestamp")


def _start(w: str = "w") -> F.Column:
    return F.col(f"{w}.start").cast("timestamp_ntz")


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the table's schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def store_summaries(stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], out: str, checkpoint: str) -> DataFrame:
    """Summarise every micro-batch that has arrived since the last run; return the rows of all batches so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stream.sparkSession.read.parquet(out).drop("batch_id")


def daily_loads(register: DataFrame) -> DataFrame:
    """Rows per load day and source."""
    return register.groupBy(F.to_date("loaded_at").alias("load_day"), "source").agg(F.count(F.lit(1)).alias("rows"))


def stream_daily_load_counts(
    spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Rows and distinct source files per load day, from register files as they arrive."""
    stored = store_summaries(read_stream(spark, folder, "visit_register", files_per_trigger), daily_loads, out, checkpoint)
    per_source = stored.where(F.col("load_day").isNotNull()).groupBy("load_day", "source").agg(F.sum("rows").alias("rows"))
    return per_source.groupBy("load_day").agg(F.sum("rows").alias("rows"), F.count("source").alias("sources"))


def hourly_expiry(log: DataFrame) -> DataFrame:
    """Requests, expiries and network errors per one-hour window of send time."""
    return (
        label_exchanges(log)
        .where(F.col("kind") == "request")
        .groupBy(F.window(event_time("sent_at"), "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("expired") & ~F.col("network_error")).alias("expired"),
            F.count_if(F.col("network_error")).alias("network_errors"),
        )
        .select(_start().alias("window_start"), "requests", "expired", "network_errors")
    )


def stream_hourly_expiry_rate(
    spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Requests, expiries and network errors per hour, from log files as they arrive."""
    stored = store_summaries(read_stream(spark, folder, "response_log", files_per_trigger), hourly_expiry, out, checkpoint)
    return stored.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("requests", "expired", "network_errors")])


def sliding_errors(log: DataFrame) -> DataFrame:
    """Requests and network errors in one-hour windows sliding every 15 minutes."""
    return (
        log.where(F.col("kind") == "request")
        .groupBy(F.window(event_time("sent_at"), "1 hour", "15 minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error").isNotNull()).alias("errors"))
        .select(_start().alias("window_start"), "requests", "errors")
    )


def stream_sliding_error_rate(
    spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Share of network errors in sliding one-hour windows, from log files as they arrive."""
    stored = store_summaries(read_stream(spark, folder, "response_log", files_per_trigger), sliding_errors, out, checkpoint)
    rows = stored.groupBy("window_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return rows.withColumn("error_share", F.col("errors") / F.col("requests"))


def activity(log: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per source and clock interval of ``gap_minutes``: first and last row, rows and accepted requests.

    Rows of one interval are always less than the gap apart, so they belong to
    one session, and a source has at most one row per interval however busy it is.
    """
    accepted = (
        (F.col("kind") == "request")
        & F.coalesce(F.col("status") == 200, F.lit(False))
        & F.col("error").isNull()
        & ~F.coalesce(F.lower(F.col("body")).contains("login"), F.lit(False))
    )
    return (
        log.groupBy("source", F.window(event_time("sent_at"), f"{gap_minutes} minutes").alias("w"))
        .agg(
            F.min("sent_at").alias("first"),
            F.max("sent_at").alias("last"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(accepted).alias("accepted"),
        )
        .drop("w")
    )


def sessions(stretches: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Join stretches of activity less than ``gap_minutes`` apart into sessions, per source."""
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    in_order = Window.partitionBy("source").orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("first") >= before + gap), 1).otherwise(0)
    return (
        stretches.withColumn("_opens", opens)
        .withColumn("_session", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("source", "_session")
        .agg(
            F.min("first").alias("session_start"),
            (F.max("last") + gap).alias("session_end"),
            F.sum("rows").alias("rows"),
            F.sum("accepted").alias("accepted"),
        )
        .drop("_session")
    )


def stream_send_sessions(
    spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Send sessions per source, split by 30 minutes of silence, from log files as they arrive."""
    return sessions(store_summaries(read_stream(spark, folder, "response_log", files_per_trigger), activity, out, checkpoint))
