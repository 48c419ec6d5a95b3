"""A training mix in which every source gets the share of words that its weight asks for.

Each document has an expected number of copies: the words its source shall give, divided by those it has. The
documents of a source stand in a line, sorted by size, and their expected copies are added up from one random start. A document is
taken once for every whole number that the sum crosses at its place. All sources thus come within about one document
of their targets, and no document is taken more often than its expected copies, rounded up. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import small_side
from rollbook.session import cut_lineage, table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
ONE_COPY = 1 << 22  # expected copies are whole multiples of 1 / ONE_COPY, so that long sums stay exact
STRETCHES = 256
SOURCE = ["unnamed", "name"]


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with its source as two columns without nulls, so that documents without a source are one source, sorted last."""
    return docs.withColumn("unnamed", F.col("source").isNull()).withColumn("name", F.coalesce("source", F.lit("")))


def source_targets(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(unnamed, name, source_size, target): the words that each source of ``docs`` has and shall give.

    Sources in order of their names take the ``weights`` in turn and divide ``share`` times all words by them. No source gives more
    than ``most`` times its words; what is over goes to the others by weight. Sorted by the words that a source can give per
    weight, the full sources come first, and the highest level that any remainder leaves is the level of all others.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(*SOURCE)) - 1
    sources = named(docs).groupBy(*SOURCE).agg(F.sum("size").alias("source_size"))
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))).withColumn(
        "full", F.col("source_size") * F.lit(most)
    )
    line = Window.orderBy(F.col("full") / F.col("weight"), *SOURCE)
    before = F.coalesce(F.sum("full").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(everything) - before) / rest
    return weighted.withColumn("level", level).select(
        *SOURCE, "source_size", F.least("full", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with source_size, target and ``copies``, the number of times that the mix takes each document.

    ``docs`` has doc_id, source and size; all other columns pass through, except those named like an added one, which are replaced.
    A source is cut into short stretches of its line by size and a hash of the ID. Sums over the stretches give each one its
    start, so that no task ever sorts a whole source. The same rows and ``seed`` always give the same mix.
    """
    added = ["source_size", "target", "copies"]
    kept = F.struct(*[c for c in docs.columns if c not in added]).alias("row")
    stretch = [*SOURCE, "band", "part"]
    rows = named(docs.select(kept, "doc_id", "source", F.coalesce("size", F.lit(0)).alias("size")))
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE_COPY)).otherwise(0).cast("long")
    line = (
        rows.join(small_side(targets), SOURCE)
        .withColumn("expected", expected)
        .withColumn("band", F.floor(F.log2(F.col("size") + F.lit(1)) * 16).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(STRETCHES)).cast("int"))
    )
    earlier = Window.partitionBy(*SOURCE).orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.pmod(F.xxhash64(F.lit(seed), *SOURCE), F.lit(ONE_COPY))
    stretches = line.groupBy(*stretch).agg(F.sum("expected").alias("sum")).select(*stretch, (start + F.coalesce(F.sum("sum").over(earlier), F.lit(0))).alias("start"))
    inside = Window.partitionBy(*stretch).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.col("sum")
    crossed = F.shiftright(end, 22) - F.shiftright(end - F.col("expected"), 22)
    return line.withColumn("sum", F.sum("expected").over(inside)).join(stretches, stretch).select("row.*", "source_size", "target", crossed.cast("int").alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row of ``with_copies`` as often as it is taken."""
    return mixed.where(F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies", "copy")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of 1.5 times the corpus, with sources weighted 3, 1, 2 in turn.

    Returns doc_id, size (words), source_size, target (words of its source in the mix) and taken (words of the document in the mix, repeats
    counted). A null or empty text has no words and takes none; repeated rows are documents of their own; an empty table gives no
    rows.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    sized = cut_lineage(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    mixed = with_copies(sized, cut_lineage(source_targets(sized)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
