"""Hard negatives: rows of another label that score close below a positive, for every positive of an anchor.

An anchor's positives each allow a window of scores, and the windows overlap. Their upper limits cut the scores into slots that don't.
A task keeps the best rows per slot for its block of rows, the blocks' results are merged per slot, and the answer for a window is read from its own slot
downwards. So one pass over the rows answers all windows of all anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.whole_vectors import exact, whole_matrix, whole_vectors
from rollbook.session import cut_lineage, ship_package, table_path

BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 12
SCALE = 256
FOUND = "anchor_id long, slot int, vec_id long, score long"


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores, highest first, equal ones by ID."""
    open_rows = np.arange(len(scores))
    if len(scores) > k:
        open_rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return open_rows[np.lexsort((ids[open_rows], -scores[open_rows]))[:k]]


def scores_of(anchors: np.ndarray, rows: np.ndarray, step: int = 256) -> Iterator[np.ndarray]:
    """The inner products of each anchor with all rows, one anchor at a time."""
    anchors, rows = exact(anchors, rows)
    for lo in range(0, len(anchors), step):
        yield from (anchors[lo : lo + step] @ rows.T).astype(np.int64)


def in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], list[tuple]]) -> DataFrame:
    """What ``search`` finds in every block of rows for every block of anchors.

    IDs are dealt by hash, so all blocks have about the same size, however rows are spread over labels. Only vectors of the
    same length meet.
    """
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    block, other = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (row_blocks, anchor_blocks))
    tile = ["width", "row_block", "anchor_block"]
    width = F.size("x").alias("width")
    stored = rows.select(width, block.alias("row_block"), F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchor_block"), "*")
    asking = anchors.select(width, F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("row_block"), other.alias("anchor_block"), "*")

    def run(block_rows: pa.Table, block_anchors: pa.Table) -> pa.Table:
        found = search(block_rows, block_anchors) if block_rows.num_rows and block_anchors.num_rows else []
        columns = list(zip(*found)) or [[], [], [], []]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor_id", "slot", "vec_id", "score"])

    return stored.groupBy(*tile).cogroup(asking.groupBy(*tile)).applyInArrow(run, FOUND)


def leading(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and slot; Spark also applies the limit before the shuffle."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def closest_of_label(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """(anchor_id, vec_id, score): the ``k`` best other rows of each anchor's own label."""

    def search(block: pa.Table, asking: pa.Table) -> list[tuple]:
        ids, labels, x = block["vec_id"].to_numpy(), block["label"].to_numpy(), whole_matrix(block["x"])
        anchor_ids, anchor_labels, a = asking["vec_id"].to_numpy(), asking["label"].to_numpy(), whole_matrix(asking["x"])
        out = []
        for label in np.unique(anchor_labels):
            same, members = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for anchor, scores in zip(anchor_ids[same].tolist(), scores_of(a[same], x[members])):
                others = ids[members] != anchor
                near, scores = ids[members][others], scores[others]
                out += [(anchor, 0, int(near[i]), int(scores[i])) for i in best(scores, near, k)]
        return out

    return leading(in_blocks(rows, anchors, search), k).select("anchor_id", "vec_id", "score")


def below_limits(rows: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of other labels in every slot of each anchor.

    ``anchors`` has ``limits``, the different upper limits from high to low, and ``least``, the lowest score that any window takes.
    """

    def search(block: pa.Table, asking: pa.Table) -> list[tuple]:
        ids, labels, x = block["vec_id"].to_numpy(), block["label"].to_numpy(), whole_matrix(block["x"])
        out = []
        columns = (asking[c].to_pylist() for c in ("vec_id", "label", "limits", "least"))
        for anchor, label, limits, least, scores in zip(*columns, scores_of(whole_matrix(asking["x"]), x)):
            inside = np.flatnonzero((scores <= limits[0]) & (scores >= least) & (labels != label))
            slot = np.searchsorted(-np.array(limits), -scores[inside], "right") - 1
            for number in range(len(limits)):
                members = inside[slot == number]
                out += [(anchor, number, int(ids[members[i]]), int(scores[members[i]])) for i in best(scores[members], ids[members], k)]
        return out

    return leading(in_blocks(rows, anchors, search), k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The ``negatives`` best rows of other labels for each of an anchor's ``positives`` best rows of its own label.

    Both tables have vec_id, label and x (whole numbers); scores are inner products, equal ones in order of vec_id. A negative scores
    between ``low`` and ``high`` percent of its positive, so positives below zero have none. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    ship_package(rows.sparkSession)
    window = closest_of_label(rows, anchors, positives).where("score >= 0").select(
        "anchor_id",
        F.struct(
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.expr(f"{high} * score div 100").alias("highest"),
            F.expr(f"({low} * score + 99) div 100").alias("lowest"),
        ).alias("window"),
    )
    windows = cut_lineage(window.groupBy("anchor_id").agg(F.collect_list("window").alias("windows")))
    limited = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "x",
        F.sort_array(F.array_distinct("windows.highest"), asc=False).alias("limits"),
        F.array_min("windows.lowest").alias("least"),
    )
    slots = below_limits(rows, cut_lineage(limited), negatives).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "place", "vec_id", "score"))).alias("ranked")
    )
    downwards = F.slice(F.filter("ranked", lambda r: r["score"] <= F.col("window.highest")), 1, negatives)
    return (
        slots.join(windows, "anchor_id")
        .select("anchor_id", "ranked", F.explode("windows").alias("window"))
        .select("anchor_id", "window", F.posexplode(F.filter(downwards, lambda r: r["score"] >= F.col("window.lowest"))).alias("place", "negative"))
        .select(
            "anchor_id", "window.positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("negative.vec_id").alias("negative_id"),
            "window.positive_score", F.col("negative.score").alias("negative_score"),
        )
    )


def mine_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Ten hard negatives for each of the five closest positives of every row of embeddings whose vec_id is divisible by 100.

    Rows whose vec_id is divisible by 7 stand for wrong labels and count under the next one. Rows without a label, and null vectors or vectors with null or non-finite
    components, take no part. Anchors without positives, and an empty table, give no rows.
    """
    rows = whole_vectors(spark.read.parquet(table_path(root, "embeddings")).where(F.col("label").isNotNull()), SCALE)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = cut_lineage(rows.select("vec_id", noisy.alias("label"), "x"))
    return mine(rows, rows.where(F.col("vec_id") % 100 == 0))
