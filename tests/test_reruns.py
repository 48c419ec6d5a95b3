"""Jobs run again on changed input: nothing of the earlier run survives, and read errors stop the run."""

from __future__ import annotations

import datetime as dt
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from rollbook.plans import register
from rollbook.session import table_path
from rollbook.sinks import files
from rollbook.sources.tables import read_table
from rollbook.streaming import ingest, windows


def test_a_source_that_changes_sides_leaves_no_old_row(spark, scratch):
    first = spark.createDataFrame(
        [("a", 0, "lost"), ("a", 1, "lost"), ("b", 0, None), ("c d%/é", 0, None)],
        "source string, row_idx bigint, reject_reason string",
    )
    files.write_checked_rows(first, scratch)
    again = first.where("source != 'b'").withColumn(
        "reject_reason", F.when(F.col("source") != "a", F.lit("lost"))
    )
    clean = files.write_checked_rows(again, scratch)
    assert {tuple(r) for r in clean.select("source", "row_idx").collect()} == {("a", 0), ("a", 1), ("b", 0)}
    counts = {r.source: (r.rows_read, r.kept, r.rejected) for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {"a": (2, 2, 0), "b": (1, 1, 0), "c d%/é": (1, 0, 1)}


def test_files_of_a_cleaning_run_do_not_grow_with_its_sources(spark, scratch):
    rows = spark.range(3000).select(
        F.concat(F.lit("file "), F.col("id") % 600).alias("source"), F.floor(F.col("id") / 600).alias("row_idx"), F.lit(None).cast("string").alias("reject_reason")
    )
    files.write_checked_rows(rows, scratch)
    some = rows.where("source < 'file 3' and row_idx < 2")
    clean = files.write_checked_rows(some, scratch, some)
    want = rows.where("source >= 'file 3' or row_idx < 2").select("source", "row_idx")
    assert want.exceptAll(clean).isEmpty() and clean.exceptAll(want).isEmpty()
    assert len(glob.glob(f"{scratch}/rows/**/*.parquet", recursive=True)) < 300


def log_rows(spark, times):
    """Made up for the test: accepted requests of one source at the given times."""
    rows = [("a", "request", 200, t, i) for i, t in enumerate(times)]
    short = spark.createDataFrame(rows, "source string, kind string, status int, sent_at timestamp_ntz, ordinal bigint")
    return short.select(
        F.lit(1).cast("bigint").alias("run_id"), "source", "ordinal", "kind", "status",
        F.lit(None).cast("array<string>").alias("redirects"), F.lit("ok").alias("body"),
        F.lit(None).cast("string").alias("error"), "sent_at",
    )


def test_rows_months_late_count_in_their_own_windows(spark, scratch):
    start = dt.datetime(2024, 1, 1, 10)
    minutes = [0, 29, 59, 100_000, 100_029, 100_059]
    landing = f"{scratch}/landing"
    args = {"folder": landing, "files_per_trigger": 1}
    for m in reversed(minutes):  # the newest rows arrive first
        log_rows(spark, [start + dt.timedelta(minutes=m)]).coalesce(1).write.mode("append").parquet(landing)
    found = windows.stream_send_sessions(spark, out=f"{scratch}/s", checkpoint=f"{scratch}/sc", **args).collect()
    got = sorted((int((r.session_start - start).total_seconds() // 60), r.rows, r.accepted) for r in found)
    # 29 to 59 is exactly 30 minutes of silence and so opens a session.
    assert got == [(0, 2, 2), (59, 1, 1), (100_000, 2, 2), (100_059, 1, 1)]
    hourly = windows.stream_hourly_expiry_rate(spark, out=f"{scratch}/h", checkpoint=f"{scratch}/hc", **args)
    assert sorted(r.requests for r in hourly.collect()) == [1, 2, 3]
    sliding = windows.stream_sliding_error_rate(spark, out=f"{scratch}/e", checkpoint=f"{scratch}/ec", **args)
    assert sum(r.requests for r in sliding.collect()) == 4 * len(minutes)


def test_daily_counts_keep_late_files(spark, small_dir, scratch):
    rows = spark.read.parquet(table_path(small_dir, "visit_register"))
    days = [r[0] for r in rows.select(F.to_date("loaded_at").alias("d")).distinct().orderBy(F.desc("d")).limit(3).collect()]
    for day in days:
        rows.where(F.to_date("loaded_at") == day).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    got = windows.stream_daily_load_counts(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", 1)
    want = rows.where(F.to_date("loaded_at").isin(days)).groupBy(F.to_date("loaded_at")).agg(F.count("*"), F.countDistinct("source"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def stored_files(folder: str) -> int:
    return len(glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_files_of_an_ingested_batch_do_not_grow_with_its_sources(spark, small_dir, scratch):
    rows = spark.read.parquet(table_path(small_dir, "visit_register"))
    many = rows.crossJoin(spark.range(40)).withColumn("source", F.concat("source", F.col("id").cast("string"))).drop("id")
    many.coalesce(1).write.parquet(f"{scratch}/landing")
    clean = ingest.ingest_roster_files(spark, f"{scratch}/landing", small_dir, f"{scratch}/out", f"{scratch}/ck")
    assert clean.count() == 40 * register.clean_roster(spark, small_dir).count()
    assert stored_files(f"{scratch}/out/clean") <= 8 < clean.select("source").distinct().count()


def test_rows_are_moved_once_for_a_write_by_source(spark, small_dir):
    plan = register.canonical_roster(spark, small_dir, by_source=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(source") == 1 and "Exchange hashpartitioning(source" not in plan


def test_an_ingested_batch_reads_only_earlier_ones_with_its_sources(spark, small_dir, scratch):
    rows, clean = read_table(spark, small_dir, "visit_register"), register.clean_roster(spark, small_dir)
    first, second = [r.source for r in clean.groupBy("source").count().orderBy(F.desc("count"), "source").limit(2).collect()]
    process = ingest.merge_batch(spark, small_dir, scratch)
    process(rows.where(F.col("source") == first), 0)
    process(rows.where((F.col("source") == second) & (F.col("row_idx") < 9)), 1)
    for path in glob.glob(f"{scratch}/clean/batch_id=0/*.parquet") + glob.glob(f"{scratch}/rejected/batch_id=0/*.parquet"):
        with open(path, "wb") as f:
            f.write(b"not a table")  # made up for the test: reading this file would stop the batch
    process(rows.where(F.col("source") == second), 2)
    stored = spark.read.parquet(*[f"{scratch}/clean/batch_id={i}" for i in (1, 2)]).select("source", "row_idx")
    want = clean.where(F.col("source") == second).select("source", "row_idx")
    assert stored.count() == want.count() and want.exceptAll(stored).isEmpty()


def ingest_register(spark, small_dir, scratch, rows, out="out"):
    """Land ``rows`` as one more file and take in what is new; the rows stored so far."""
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    clean = ingest.ingest_roster_files(spark, f"{scratch}/landing", small_dir, f"{scratch}/{out}", f"{scratch}/ck")
    return clean.select("source", "row_idx")


def test_rows_stored_without_a_list_of_sources_are_not_stored_again(spark, small_dir, scratch):
    rows = read_table(spark, small_dir, "visit_register")
    n = ingest_register(spark, small_dir, scratch, rows.where("row_idx < 20")).count()
    shutil.copytree(f"{scratch}/out", f"{scratch}/older", ignore=shutil.ignore_patterns("sources"))
    got = ingest_register(spark, small_dir, scratch, rows, "older")
    want = register.clean_roster(spark, small_dir).select("source", "row_idx")
    assert 0 < n < got.count() and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    rejected = spark.read.parquet(f"{scratch}/older/rejected").select("source", "row_idx")
    assert 0 < rejected.count() == rejected.distinct().count()
