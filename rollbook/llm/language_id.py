"""Language identification of documents that may mix languages.

Each language is a distribution over hashed character trigrams, counted over all
labelled documents. A document is a mixture of languages: expectation-maximisation
estimates the share of each, and a penalised likelihood decides how many languages the
document really has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from rollbook.llm.hashing import byte_view
from rollbook.session import ship_package, table_path

BUCKETS = 1 << 15
UNKNOWN = "und"

# Lower-case ASCII letters and all bytes of other scripts stay; everything else separates words.
_KEPT = np.full(256, 32, np.uint8)
_KEPT[97:123] = _KEPT[65:91] = np.arange(97, 123)
_KEPT[128:] = np.arange(128, 256)


def trigrams(text: np.ndarray) -> np.ndarray:
    """Buckets of the byte trigrams of one text, with runs of separators as one."""
    kept = _KEPT[text]
    x = np.concatenate([[32], kept, [32]]).astype(np.uint32)
    gap = x == 32
    x = x[np.append(True, ~(gap[1:] & gap[:-1]))]
    if len(x) < 3:
        return np.zeros(0, np.uint32)
    code = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(17)


def count_trigrams(labelled: DataFrame) -> DataFrame:
    """(lang, bucket, n) over every row of ``labelled`` (lang, text); tasks count before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            data, at = byte_view(batch.column("text"))
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                into = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                into += np.bincount(trigrams(data[at[i] : at[i + 1]]), minlength=BUCKETS)
        for lang, n in totals.items():
            seen = n.nonzero()[0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(n[seen])], names=["lang", "bucket", "n"])

    rows = labelled.select("lang", "text").mapInArrow(count, "lang string, bucket long, n long")
    return rows.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and their trigram probabilities.

    The model holds one row of ``BUCKETS`` numbers per language, whatever the size of the corpus.
    """
    counts = count_trigrams(labelled).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(names), BUCKETS), 0.5)
    where = {name: i for i, name in enumerate(names)}
    table[[where[x] for x in counts["lang"].to_pylist()], counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    return names, table / table.sum(axis=1, keepdims=True)


def fit_shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Shares of the languages (rows of ``likelihood``) in one document and its log likelihood."""
    total, shares = counts.sum(), np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(rounds if len(likelihood) > 1 else 0):
        new = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        done = np.abs(new - shares).max() < 1e-3
        shares = new
        if done:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def mixture(table: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chosen languages of one text (row numbers of ``table``), largest share first, and their shares.

    Languages join the set in order of their share for as long as the likelihood, less half the
    logarithm of the text's length for each language, still grows.
    """
    buckets, counts = np.unique(trigrams(text), return_counts=True)
    likelihood = table[:, buckets]
    shares, _ = fit_shares(likelihood, counts)
    order = np.argsort(-shares, kind="stable")
    penalty = 0.5 * np.log(counts.sum())
    best = (order[:1], np.ones(1), float(counts @ np.log(likelihood[order[0]])) - penalty)
    for k in range(2, int((shares > 0.01).sum()) + 1):
        part, value = fit_shares(likelihood[order[:k]], counts)
        if value - k * penalty <= best[2]:
            break
        best = (order[:k], part, value - k * penalty)
    ranked = np.argsort(-best[1], kind="stable")
    return best[0][ranked], best[1][ranked]


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, score (share of that language) and lang_mix (all languages found).

    A null text or one without a letter is ``und`` with score 0, as is every text when no language was learned.
    Other columns pass through unchanged and never influence the prediction.
    """
    names, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)
    added = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("lang_mix", pa.list_(pa.string()))])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = byte_view(batch.column("text"))
            out = []
            for i, text in enumerate(batch.column("text")):
                if not names or not any(map(str.isalpha, text.as_py() or "")):
                    out.append((UNKNOWN, 0.0, []))
                    continue
                chosen, shares = mixture(shared.value, data[at[i] : at[i + 1]])
                out.append((names[chosen[0]], float(shares[0]), [names[j] for j in chosen]))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), added.types)] if out else [pa.array([], t) for t in added.types]
            kept = [c for c in batch.schema.names if c not in added.names]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *added.names])

    ship_package(docs.sparkSession)
    rest = docs.drop(*added.names)
    schema = StructType([*rest.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("lang_mix", ArrayType(StringType()))])
    return rest.mapInArrow(predict, schema)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score and lang_mix.

    Languages are learned from all labelled documents but one third, chosen by the checksum of the ID and
    marked ``held_out``, on which accuracy can be measured.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    return identify(docs.select("doc_id", "text", held_out(3, 1)), training_model(docs)).drop("text")


def held_out(parts: int, part: int):
    """Whether the checksum of the document's ID puts it into the held-out part (null IDs: false)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False)).alias("held_out")


def training_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The language model learned from the labelled documents that aren't held out."""
    ship_package(docs.sparkSession)
    return learn_languages(docs.where(~held_out(3, 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()))
