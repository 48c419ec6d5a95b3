"""Benchmark passages inside documents, found with DataFrame operations only.

A benchmark item is looked for in stretches of its own size, laid where a document shares a word shingle with it. Both get a
64-bit SimHash. Fingerprints within ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks, so an equality join on
blocks finds all of them; the pairs left are compared exactly by weighted shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import cut_lineage, table_path

SHINGLE = 5
SIMILARITY = 0.75
RADIUS = 23
BROADCAST_ITEMS = 20_000


def with_shingles(rows: DataFrame) -> DataFrame:
    """Add ``runs``: hashes of all runs of five lower-case words of ``text``, in order.

    A shorter text is one run; ``runs`` is null for one without words. The word hashes are a column of their own, so
    that they are computed once per text. A filter on ``runs`` would undo that, since Spark moves
    it below this column and then repeats the whole computation for every run: use outer explodes on it.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = rows.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - SHINGLE, F.lit(0)))
    runs = F.transform(starts, lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(SHINGLE))))
    return hashed.withColumn("runs", F.when(F.size("hashes") > 0, runs)).drop("hashes", "text")


def simhash(runs: str) -> Column:
    """64 bits, each the majority of that bit over the shingle hashes of an array column; repeated shingles weigh more."""
    ones = lambda b: F.aggregate(runs, F.lit(0), lambda n, x: n + F.getbit(x, b).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, b: bits.bitwiseOR(F.when(ones(b) * 2 > F.size(runs), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))),
    )


def blocks(print_: str) -> Column:
    """(number, bits) of the blocks that a fingerprint is cut into."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *(
            F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(print_, lo).bitwiseAND(F.lit((1 << hi - lo) - 1).cast("long")).alias("bits"))
            for k, (lo, hi) in enumerate(zip(edges[:-1], edges[1:]))
        )
    )


def weighted_similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays, each value weighing as often as it occurs."""
    count = lambda runs, x: F.size(F.filter(runs, lambda y: y == x))
    every = F.array_distinct(F.concat(a, b))
    total = lambda pick: F.aggregate(every, F.lit(0), lambda n, x: n + pick(count(a, x), count(b, x)))
    return total(F.least) / total(F.greatest)


def stretches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, start, found, wanted): stretches of an item's size where a document shares a shingle with it."""
    index = items.select("item_id", F.col("runs").alias("wanted"), F.posexplode_outer("runs").alias("at", "run"))
    placed = docs.select("doc_id", "text_key", "runs", F.posexplode_outer("runs").alias("place", "run")).join(F.broadcast(index), "run")
    start = F.greatest(F.col("place") - F.col("at"), F.lit(0))
    hits = placed.select("doc_id", "text_key", "item_id", start.alias("start"), F.slice("runs", start + 1, F.size("wanted")).alias("found"), "wanted")
    return hits.groupBy("doc_id", "text_key", "item_id", "start").agg(F.first("found").alias("found"), F.first("wanted").alias("wanted"))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text_key, item_id, start_word, n_words, similarity): each benchmark item that a document contains.

    ``text_key`` is the hash of the document's text. Of several stretches that match one item, the most similar is returned.
    Null texts and items without words contain nothing; an item of fewer than five words is found only in a text
    that consists of it. Items are searched in blocks of at most ``BROADCAST_ITEMS``, so what is broadcast is bounded.
    """
    items = with_shingles(benchmark.select("item_id", "text"))
    passes = -(-benchmark.count() // BROADCAST_ITEMS) or 1
    rows = with_shingles(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = reduce(DataFrame.unionByName, [stretches(rows, items.where(part == k)) for k in range(passes)])
    probes = cut_lineage(found.withColumn("print", simhash("found"))).withColumn("x", F.explode(blocks("print")))
    prints = cut_lineage(items.select("item_id", simhash("runs").alias("item_print"))).withColumn("x", F.explode(blocks("item_print")))
    near = probes.join(prints, ["item_id", "x"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    once = near.groupBy("doc_id", "text_key", "item_id", "start").agg(F.first("found").alias("found"), F.first("wanted").alias("wanted"))
    scored = once.withColumn("similarity", weighted_similarity("found", "wanted")).where(F.col("similarity") >= SIMILARITY)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("found").alias("n"))).alias("best")
    return scored.groupBy("doc_id", "text_key", "item_id").agg(best).select(
        "doc_id", "text_key", "item_id", (-F.col("best.back")).cast("long").alias("start_word"), (F.col("best.n") + SHINGLE - 1).cast("long").alias("n_words"), "best.similarity"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay as they are."""
    leaks = contaminated(docs, benchmark).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("leak_id")) & (F.xxhash64(docs["text"]) == F.col("leak_key"))
    return docs.join(leaks, same, "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    docs, items = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return contaminated(docs, items).drop("text_key")
