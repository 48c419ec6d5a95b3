"""Documents with nearly the same words: a similarity join on sets of word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. Texts meet in tiles: those whose minimum hashes agree in one of many bands, cut into blocks when there
are many. Inside a tile, texts are ordered by size and only sizes within the threshold meet. Hashed
bitmaps then bound the overlap from above, and the pairs left are counted exactly on their sorted hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.hashing import mix, shingle_hashes, slices, word_hashes
from rollbook.llm.tiles import groups, numbers
from rollbook.operators.components import connected_components
from rollbook.session import cut_lineage, ship_package, table_path

# Three minima per band and 32 bands: a pair exactly at 0.75 shares no band once in 40 million times.
BANDS, MINIMA = 32, 3
BLOCK = 512
SKETCH = "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of the column: first row, sorted distinct shingles of all its rows, and where each row's begin."""
    for lo, hi in slices(texts):
        found, at = shingle_hashes(*word_hashes(texts.slice(lo, hi - lo)))
        sets = [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]
        yield lo, np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))


def sketch(docs: DataFrame) -> DataFrame:
    """One row per document: size and hash of its shingle set, and the key of each band of minimum hashes."""
    factors = (mix(np.arange(BANDS * MINIMA, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, found, at in shingle_sets(batch.column("text")):
                part, size = batch.slice(lo, len(at) - 1), np.diff(at)
                full = np.flatnonzero(size)
                set_id, bands = np.zeros(len(size), np.uint64), np.zeros((len(size), BANDS), np.uint64)
                if len(full):
                    set_id[full] = mix(np.add.reduceat(mix(found), at[full]) + size[full].astype(np.uint64))
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        least = np.minimum.reduceat(short * factor, at[full]).astype(np.uint64)
                        bands[full, k // MINIMA] = mix(bands[full, k // MINIMA] + least + np.uint64(k))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_key"),
                        pa.array(size.astype(np.int64)),
                        pa.array(set_id.view(np.int64), mask=size == 0),
                        pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )

    return keyed(docs).mapInArrow(hashes, SKETCH)


def tile_members(sets: DataFrame, block: int = BLOCK) -> DataFrame:
    """(tile, set_id): which shingle sets have to be compared with each other.

    Bands that gather the same sets make one tile. More than ``block`` sets are dealt into blocks, and every two
    blocks make a tile of their own, so no task ever holds a whole large group.
    """
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("who")).where("n > 1")
    distinct = shared.groupBy("n", "who").agg(F.min("band").alias("band"))
    blocks = F.ceil(F.col("n") / block).cast("int")
    member = banded.join(distinct, "band").select("band", "set_id", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id", F.lit(1)), blocks).cast("int").alias("own"))
    other = member.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return other.select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "set_id")


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """A label per sorted set: sets joined by a chain of pairs with a similarity of 0.75 or more have the same one.

    Pairs whose sets are already joined aren't counted again.
    """
    size = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    order = np.argsort(size, kind="stable")
    width = max(512, 1 << int(8 * size.max() - 1).bit_length())
    maps = np.zeros((len(sets), width // 64), np.uint64)
    if len(sets) > 2:
        for i, s in enumerate(sets):
            odd = np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
            maps[i] = np.packbits(odd.astype(bool)).view(np.uint64)
    for k, i in enumerate(order):
        rest = order[k + 1 :]
        rest = rest[: np.searchsorted(size[rest] * 3, size[i] * 4, "right")]
        rest = rest[label[rest] != label[i]]
        both = size[rest] + size[i]
        apart = np.bitwise_count(maps[rest] ^ maps[i]).sum(axis=1, dtype=np.int64)
        close = np.flatnonzero(both >= 7 * apart)
        for j in close[np.argsort(apart[close], kind="stable")]:
            other = rest[j]
            if label[other] != label[i]:
                merged = np.sort(np.concatenate([sets[i], sets[other]]))
                if 7 * int((merged[1:] == merged[:-1]).sum()) >= 3 * both[j]:
                    label[label == label[other]] = label[i]
    return label


def linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, group): shingle sets that similar pairs join, with a name for each joined group of a tile."""
    members = cut_lineage(tile_members(sets))
    wanted = members.select("set_id").distinct().join(sets, "set_id").select("set_id", "one.*")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, found, at in shingle_sets(batch.column("text")):
                rows = [found[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("set_id").slice(lo, len(rows)), pa.array(rows, pa.binary())], names=["set_id", "found"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            if tile.num_rows > 1:
                ids, label = tile["set_id"].to_numpy(), link_sets(numbers(tile["found"]))
                joined = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
                if len(joined):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[label[joined]])], names=["node", "group"])

    rows = keyed(docs).alias("d").join(wanted.alias("w"), F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_key") == F.col("w.text_key")))
    found = rows.select("w.set_id", "d.text").mapInArrow(collect, "set_id long, found binary")
    tiles = members.join(found, "set_id").select("tile", "set_id", "found")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiles.repartition(parts, "tile").sortWithinPartitions("tile", "set_id").mapInArrow(compare, "node long, group long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and text_key of every row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id that links reach, the document's own included. Equal shingle sets are compared
    once. A null text, or one without words, has no shingles, links with nothing and keeps its own ID. Rows with a null ID
    take part like others and are ignored as a least ID.
    """
    ship_package(docs.sparkSession)
    sketched = cut_lineage(sketch(docs))
    some = sketched.where(F.col("set_id").isNotNull())
    sets = some.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.first("bands").alias("bands"), F.min("doc_id").alias("least"))
    joined = linked_sets(docs, sets)
    reached = cut_lineage(connected_components(sets.select(F.col("set_id").alias("node")), joined))
    named = reached.join(sets.select(F.col("set_id").alias("node"), "least"), "node")
    least = named.groupBy("label").agg(F.min("least").alias("component_id"))
    components = named.join(least, "label").select(F.col("node").alias("set_id"), "component_id")
    return sketched.join(components, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_key"
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and the group of similar documents that it belongs to."""
    return similar_groups(spark.read.parquet(table_path(root, "documents"))).drop("text_key")
