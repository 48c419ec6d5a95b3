"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import decontamination, language_id, packing, passages, similar
from rollbook.session import fresh_dir, table_path


def slim(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns set aside in one, so that none of their names meets one that a stage adds."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("set_aside"))


def whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``slim`` with the columns of ``docs`` back in their places."""
    return rows.select(*[F.col("text") if c == "text" else F.col(f"set_aside.`{c}`") for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = language_id.identify(slim(docs), language_id.training_model(docs))
    return whole(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the one with the least ID, of each group of similar documents; texts without words stay."""
    groups = similar.similar_groups(docs.select("doc_id", "text"))
    gone = groups.where((F.col("n_shingles") > 0) & (F.col("doc_id") > F.col("component_id"))).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that another document keeps out of the texts."""
    return whole(passages.without_passages(slim(docs)), docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return whole(decontamination.without_benchmark(slim(docs), spark.read.parquet(table_path(root, "benchmark"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
