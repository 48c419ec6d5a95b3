"""Vectors as short codes: one byte for each part of a vector, found with ball k-means.

A vector is cut into parts. Each part position has a codebook of 256 entries, and a code names the nearest entry of every part.
The parts assigned to an entry form a ball around it. An entry can only win a part from another ball if it is
closer to the ball's centre than twice the ball's radius: these are the ball's neighbours. Parts near the centre, closer than half
the way to the nearest neighbour, stay without a search. The others lie in rings, and each ring only asks the neighbours whose half
way it reaches. The result is the same as a search through all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.whole_vectors import squared_distances, whole_matrix, whole_vectors
from rollbook.operators.joins import small_side
from rollbook.session import cut_lineage, fresh_dir, ship_package, table_path

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
TASK_ROWS = 1 << 16


class Codebook:
    """The entries of one part position, with the other entries of each sorted by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = squared_distances(entries, entries)
        np.fill_diagonal(between, -1)
        self.near = np.argsort(between, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(between, self.near, axis=1)

    def nearest(self, parts: np.ndarray, ball: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (the lower one of equals) and its squared distance.

        ``ball`` names the entry that each part belongs to so far. Any entry gives the right result; a close one saves work.
        """
        code, error = ball.copy(), ((parts - self.entries[ball]) ** 2).sum(axis=1)
        if len(self.entries) == 1:
            return code, error
        loose = np.flatnonzero(4 * error >= self.gaps[ball, 0])
        loose = loose[np.argsort(ball[loose], kind="stable")]
        for members in np.split(loose, np.flatnonzero(np.diff(ball[loose])) + 1) if len(loose) else []:
            centre = ball[members[0]]
            reach = np.searchsorted(self.gaps[centre], 4 * error[members], "right")
            neighbours, inner = reach.max(), 0
            while inner < neighbours:
                outer = min(neighbours, 4 * inner + 8)
                ring = members[(reach > inner) & (reach <= outer)]
                if len(ring):
                    asked = np.sort(np.append(self.near[centre, :outer], centre))
                    distances = squared_distances(parts[ring], self.entries[asked])
                    best = distances.argmin(axis=1)
                    code[ring], error[ring] = asked[best], distances[np.arange(len(ring)), best]
                inner = outer
        return code, error


def cut(x: np.ndarray) -> list[np.ndarray]:
    """The parts of all vectors; without a remainder they are equally wide."""
    return np.array_split(x, PARTS, axis=1)


def in_bulk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``TASK_ROWS`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TASK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def assign(rows: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``rows`` with the code of the nearest entries and the error, the sum of the squared distances to them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(b) for b in books]
        for table in in_bulk(batches):
            before = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, PARTS).astype(np.int64)
            found = [book.nearest(part, before[:, i]) for i, (book, part) in enumerate(zip(codebooks, cut(whole_matrix(table["x"]))))]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            table = table.set_column(table.column_names.index("code"), "code", pa.array([row.tobytes() for row in codes], pa.binary()))
            table = table.set_column(table.column_names.index("error"), "error", pa.array(sum(error for _, error in found)))
            yield from table.to_batches(max_chunksize=10_000)

    return rows.mapInArrow(run, rows.schema)


def centred(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every entry moved to the mean of its parts, rounded down; entries without parts stay.

    Each task adds up its own parts, so what is shuffled and collected has at most one row per component of the codebooks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for table in in_bulk(batches):
            codes = np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(-1, PARTS)
            for i, part in enumerate(cut(whole_matrix(table["x"]))):
                order = np.argsort(codes[:, i], kind="stable")
                used, first = np.unique(codes[order, i], return_index=True)
                sums[i][used, :-1] += np.add.reduceat(part[order], first, axis=0)
                sums[i][used, -1] += np.diff(np.append(first, len(order)))
        flat = np.concatenate([s.ravel() for s in sums])
        place = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(flat[place])], names=["place", "total"])

    total = rows.select("x", "code").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    flat = np.zeros(sum(len(b) * (b.shape[1] + 1) for b in books), np.int64)
    flat[total["place"].to_numpy()] = total["total"].to_numpy()
    moved, at = [], 0
    for book in books:
        size = len(book) * (book.shape[1] + 1)
        sums = flat[at : at + size].reshape(len(book), -1)
        count = sums[:, -1:]
        moved.append(np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), book))
        at += size
    return moved


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``vectors`` (vec_id, label, x) as (vec_id, label, code, error), and the codebooks that decode them.

    The first entries are the parts of the vectors with the smallest IDs. Vectors that aren't as long as the first one have no
    place in the codebooks and are left out. Each round's rows are written to the shared folder, so a lost executor costs one round at most.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "vector-codes")
    first = vectors.select("vec_id", "x").orderBy("vec_id").limit(ENTRIES).toArrow().to_pylist()
    first = [row["x"] for row in first if len(row["x"]) == len(first[0]["x"])]
    width = len(first[0]) if first else 0
    books = cut(np.array(first, np.int64).reshape(len(first), width))
    rows = vectors.where(F.size("x") == width).select(
        "vec_id", "label", "x", F.lit(bytes(PARTS)).alias("code"), F.lit(0).cast("long").alias("error")
    )
    if not width:
        return rows.drop("x"), books
    for number in range(rounds):
        assign(rows, books).write.parquet(f"{folder}/{number}")
        rows = spark.read.parquet(f"{folder}/{number}")
        books = centred(rows, books)
    return assign(rows, books).drop("x"), books


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector of embeddings as four bytes, with what the code loses.

    Returns vec_id, code (hexadecimal), error (squared distance between the vector and its decoded form, in units of 1/1024),
    label_error (summed over the vectors of the same label; those without one are together) and codebooks_sha256, a digest of the
    codebooks. Null vectors and vectors with null or non-finite components are left out; an empty table gives no rows.
    """
    coded, books = compress(whole_vectors(spark.read.parquet(table_path(root, "embeddings")), SCALE))
    coded = cut_lineage(coded)
    digest = hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
    labels = small_side(cut_lineage(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
