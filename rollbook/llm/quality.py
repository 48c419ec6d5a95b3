"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its own features and those of the lines around it speak for either,
and neighbouring lines tend to agree. Forward-backward marginals give each line's
probability of being good; a document's score is their average, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.hashing import SPACE, byte_view, slices, word_hashes
from rollbook.session import ship_package, table_path

TRAINING_DOCUMENTS = 4000
GOOD_FROM = 0.3

_KINDS = np.zeros((4, 256), bool)  # upper case, digit, ordinary punctuation, other symbol
_KINDS[0, 65:91] = True
_KINDS[1, 48:58] = True
_KINDS[2, [*b".,;:'\"?-()"]] = True
_KINDS[3, 33:127] = True
_KINDS[3] &= ~_KINDS[:3].any(axis=0)
_KINDS[3, 97:123] = False
OWN = 9
FEATURES = 3 * OWN + 1


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each text's first line (one more at the end).

    An empty text has one empty line. The features are those of the line, of the one before and of the one after.
    """
    data, at = byte_view(column)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([at[:-1], breaks[~np.isin(breaks, at)]]), kind="stable")
    begin = np.searchsorted(starts, at[:-1]) if len(at) > 1 else np.zeros(0, np.int64)
    same = np.flatnonzero(np.diff(at[:-1]) == 0) + 1  # rows after an empty text start at the same byte
    for i in same:
        begin[i] = begin[i - 1] + 1
    begin = np.append(begin, len(starts))
    length = np.diff(np.append(starts, len(data)))

    def sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(total[places])

    edges = np.append(starts, len(data))
    size = np.maximum(length, 1)
    words, _ = word_hashes(column)
    solid = ~SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = at[:-1][at[:-1] < at[1:]]
    first[inner] = solid[inner]
    word_edges = np.concatenate([[0], np.cumsum(first)])[edges]
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[2:] |= words[2:] == words[:-2]
    count = np.diff(word_edges)
    line_hash = np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])[word_edges])
    own = np.zeros((len(starts), OWN), np.float32)
    own[:, 0] = np.log1p(length) / 8
    for k in range(4):
        own[:, 1 + k] = sums(_KINDS[k][data], edges) / size
    own[:, 5] = np.minimum(sums(solid, edges) / np.maximum(count, 1), 40) / 10
    own[:, 6] = sums(again, word_edges) / np.maximum(count, 1)
    own[1:, 7] = (line_hash[1:] == line_hash[:-1]) & (count[1:] > 0)
    own[begin[:-1], 7] = 0
    own[:, 8] = own[:, 4] > 0.1
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[begin[:-1]] = 0
    after[begin[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), length, begin


def marginals(emission: np.ndarray, begin: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of moves between the two labels.

    ``emission`` is the log odds that a line's features give; ``moves[i, j]`` the score of label j after
    label i. All texts advance together, one line a step.
    """
    count = np.diff(begin)
    order = np.argsort(-count, kind="stable")
    start, count = begin[:-1][order], count[order]
    forward, backward = np.zeros((len(emission), 2)), np.zeros((len(emission), 2))
    forward[:, 1] = emission
    steps = int(count[0]) if len(count) else 0
    active = np.searchsorted(-count, -np.arange(steps), "left")
    for t in range(1, steps):
        i = start[: active[t]] + t
        forward[i] += np.logaddexp(forward[i - 1, :1] + moves[0], forward[i - 1, 1:] + moves[1])
    for t in range(steps - 1, 0, -1):
        i = start[: active[t]] + t
        ahead = backward[i].copy()
        ahead[:, 1] += emission[i]
        backward[i - 1] = np.logaddexp(ahead[:, :1] + moves[:, 0], ahead[:, 1:] + moves[:, 1])
    both = forward + backward
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inside = np.ones(len(emission), bool)
    inside[begin[:-1]] = False
    i = np.flatnonzero(inside)
    total = np.logaddexp(both[i, 0], both[i, 1])
    ahead = backward[i].copy()
    ahead[:, 1] += emission[i]
    expected = np.exp(forward[i - 1][:, :, None] + moves[None] + ahead[:, None, :] - total[:, None, None]).sum(axis=0)
    return good, expected


def fit(features: np.ndarray, begin: np.ndarray, labels: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and label moves that make the labels likely, every line carrying its document's label."""
    y = np.repeat(labels, np.diff(begin)).astype(float)
    seen = np.zeros((2, 2))
    seen[0, 0], seen[1, 1] = (np.diff(begin) - 1)[labels == 0].sum(), (np.diff(begin) - 1)[labels == 1].sum()
    w = np.zeros(features.shape[1] + 4)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        good, expected = marginals(features @ w[:-4], begin, w[-4:].reshape(2, 2))
        slope = np.concatenate([features.T @ (y - good), (seen - expected).ravel()]) / len(y) - 1e-5 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w += 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w[:-4], w[-4:].reshape(2, 2)


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on at most ``most`` labelled documents, chosen by a hash of their ID.

    ``labels`` has doc_id and quality (0 or 1). Only line features come to the driver. Without a labelled
    document all weights are 0 and every score is one half.
    """
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                x, _, begin = line_features(batch.column("text").slice(lo, hi - lo))
                rows = [x[a:b].astype("<f4").tobytes() for a, b in zip(begin[:-1], begin[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(lo, hi - lo), pa.array(rows, pa.binary())], names=["quality", "x"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), F.col("text").cast("string"))
    rows = sample.mapInArrow(features, "quality int, x binary").toArrow()
    if not rows.num_rows:
        return np.zeros(FEATURES), np.zeros((2, 2))
    lines = [np.frombuffer(x, "<f4").reshape(-1, FEATURES) for x in rows["x"].to_pylist()]
    begin = np.concatenate([[0], np.cumsum([len(x) for x in lines])])
    return fit(np.vstack(lines), begin, rows["quality"].to_numpy())


def score_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, held_out and text become doc_id, held_out, score, predicted and n_lines.

    A null or empty text is scored as one empty line.
    """
    weights, moves = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                x, length, begin = line_features(part.column("text"))
                good, _ = marginals(x @ weights, begin, moves)
                weight = length + 1.0
                value = np.add.reduceat(good * weight, begin[:-1]) / np.add.reduceat(weight, begin[:-1])
                value = np.clip(value, 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(value), pa.array((value >= GOOD_FROM).astype(np.int32)), pa.array(np.diff(begin))],
                    names=["doc_id", "held_out", "score", "predicted", "n_lines"],
                )

    return docs.select(F.col("doc_id").cast("long"), "held_out", F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int, n_lines long"
    )


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.3) and n_lines.

    One fifth of the documents, chosen by the checksum of the ID, is held out of the training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    ship_package(spark)
    model = learn_quality(docs, labels.where(~held_out))
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")), model)
