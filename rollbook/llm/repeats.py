"""Exact removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes belongs to an anchor: the 200-byte string inside it with the least hash, the first of equals. Equal
strings have equal anchors at the same place inside them. The strings of one anchor start side by side, so one row stands for all
of them: a group with a core, the bytes that all its strings share, and the bytes that they cover together. A core that occurs once
rules out repeats, and equal covered bytes make every string a repeat. Only where equal cores have different surroundings, at the ends of a
repeat, are groups cut into shorter ones, and those into single strings, one time for each different surrounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.hashing import mix
from rollbook.llm.passages import slide
from rollbook.session import cut_lineage, ship_package, table_path

LENGTH = 400
ANCHOR = 200
GROUP = 14  # about the root of the number of strings of an anchor, which keeps the rows of both cuts few
_CODE = mix(np.arange(256, dtype=np.uint64) + np.uint64(9000))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def string_hasher(text: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the strings of ``text`` between given places."""
    if len(_powers[0]) <= len(text):
        size = 1 << len(text).bit_length()
        for k, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_CODE[np.frombuffer(text, np.uint8)] * _powers[0][: len(text)], out=sums[1:])
    return lambda start, end: mix((sums[end] - sums[start]) * _powers[1][start])


def packed(anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A group's anchor and the first and last start of its strings as one number; all lie within 200 bytes."""
    return (anchor << 16) | ((anchor - first) << 8) | (anchor - last)


def unpacked(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    anchor = groups >> 16
    return anchor, anchor - ((groups >> 8) & 255), anchor - (groups & 255)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cores, covered bytes (both hashed) and groups of all strings of the text, by anchor."""
    strings = len(text) - LENGTH + 1
    if strings < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashed, width = string_hasher(text), LENGTH - ANCHOR + 1
    places = np.arange(len(text) - ANCHOR + 1)
    hashes = hashed(places, places + ANCHOR)
    least = slide(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(slide(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    own = np.searchsorted(places, np.arange(strings))
    open_strings = np.flatnonzero(hashes[places[own]] != least)
    while len(open_strings):
        own[open_strings] += 1
        open_strings = open_strings[hashes[places[own[open_strings]]] != least[open_strings]]
    first = np.flatnonzero(np.diff(own, prepend=-1))
    last = np.append(first[1:], strings) - 1
    groups = packed(places[own[first]], first, last)
    return hashes[places[own[first]]], shaped(hashed(first, last + LENGTH), groups), groups


def shaped(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Hashes of covered bytes that also tell where the anchor and the strings lie in them."""
    return mix(hashes ^ mix((groups & 0xFFFF).astype(np.uint64)))


NAMES = ["core", "covered", "text_key", "place"]
ROWS = "core long, covered long, text_key long, place long"


def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of all texts by anchor."""
    for batch in batches:
        found = [anchors(text.as_py()) for text in batch.column("text")]
        if found:
            core, covered, groups = (np.concatenate(c) for c in zip(*found))
            keys = np.repeat(batch.column("text_key").to_numpy(), [len(f[0]) for f in found])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (core.view(np.int64), covered.view(np.int64), keys, groups)], names=NAMES)


def cut_groups(texts: DataFrame, asked: DataFrame, size: int) -> DataFrame:
    """The groups in question cut into groups of at most ``size`` strings, at the same places relative to their anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, asked_groups in zip(batch.column("text"), batch.column("asked")):
                hashed = string_hasher(text.as_py())
                cores, groups = (asked_groups.values.field(c).to_numpy() for c in ("core", "place"))
                anchor, first, last = unpacked(groups)
                near, far = (anchor - last) // size, (anchor - first) // size
                row = np.repeat(np.arange(len(groups)), far - near + 1)
                number = np.arange(len(row)) - np.repeat(np.cumsum(far - near + 1) - far - 1, far - near + 1)
                anchor, first, last = anchor[row], first[row], last[row]
                start = anchor - size * number
                first, last = np.maximum(first, start - size + 1), np.minimum(last, start)
                pieces = packed(anchor, first, last)
                core = mix(hashed(start, start - size + 1 + LENGTH) ^ mix(cores.view(np.uint64)[row] + number.astype(np.uint64)))
                out.append((core.view(np.int64), shaped(hashed(first, last + LENGTH), pieces).view(np.int64), pieces))
            if out:
                core, covered, groups = (np.concatenate(c) for c in zip(*out))
                keys = np.repeat(batch.column("text_key").to_numpy(), [len(f[0]) for f in out])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (core, covered, keys, groups)], names=NAMES)

    return texts.join(asked, "text_key").mapInArrow(run, ROWS)


def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the bytes of all strings of the given groups."""
    for batch in batches:
        out = []
        for doc_id, value, groups in zip(*(batch.column(c) for c in ("doc_id", "text", "groups"))):
            text = value.as_py()
            _, first, last = unpacked(np.array(groups.as_py() or [], np.int64))
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, last + LENGTH, -1)
            away = np.cumsum(change)[:-1] > 0
            kept = np.frombuffer(text, np.uint8)[~away].tobytes()
            runs = int((np.diff(away.astype(np.int8), prepend=0) == 1).sum())
            out.append((doc_id.as_py(), len(text), int(away.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        if out:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=RESULT)


RESULT = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]


def with_repeated_core(rows: DataFrame) -> DataFrame:
    """The groups whose core occurs at two different places. One window per core, so that the rows are made and shuffled once."""
    place, core = F.struct("text_key", "place"), Window.partitionBy("core")
    spread = rows.withColumn("a", F.min(place).over(core)).withColumn("b", F.max(place).over(core))
    return spread.where("a < b").drop("a", "b").distinct()


def judge(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(text_key, place) of the groups in which every string is a repeat, and (text_key, asked) of those to be cut further."""
    surroundings = rows.groupBy("core", "covered").agg(F.min(F.struct("text_key", "place")).alias("one"), F.count("*").alias("n"))
    whole = rows.join(surroundings.where("n > 1").select("core", "covered"), ["core", "covered"]).select("text_key", "place")
    several = surroundings.groupBy("core").count().where("count > 1").select("core")
    asked = surroundings.join(several, "core").groupBy("one.text_key").agg(F.collect_list(F.struct("core", "one.place")).alias("asked"))
    return whole, asked


def repeated_groups(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(text_key, groups): the groups of strings that all start elsewhere too."""
    marked = docs.where(F.octet_length("text") >= LENGTH).select("text_key", "text").mapInArrow(mark, ROWS)
    whole, asked = judge(cut_lineage(with_repeated_core(marked)))
    whole_short, asked_short = judge(cut_lineage(with_repeated_core(cut_groups(texts, asked, GROUP))))
    single = with_repeated_core(cut_groups(texts, asked_short, 1)).select("text_key", "place")
    return whole.unionByName(whole_short).unionByName(single).groupBy("text_key").agg(F.collect_list("place").alias("groups"))


def find_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every document (doc_id, text, text_key); see ``remove_repeats``.

    A text of at least ``LENGTH`` bytes that several documents have goes as a whole, and a shorter one stays, so these documents are
    answered without a look at their strings.
    """
    texts = docs.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    alone = texts.where("copies = 1").join(repeated_groups(docs, texts), "text_key", "left").select("doc_id", "text", "groups")
    left = alone.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")
    size = F.octet_length("text").cast("long")
    goes = size >= LENGTH
    kept = F.when(goes, F.lit(b"")).otherwise(F.col("text"))
    copied = docs.groupBy("text_key").count().where("count > 1").select("text_key")
    copies = docs.select(
        "doc_id", "text_key", size.alias("n_bytes"), F.when(goes, size).otherwise(0).alias("n_removed"), goes.cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"), kept.cast("string").alias("text"),
    )
    return left.unionByName(copies.join(copied, "text_key").select(*RESULT))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left without every byte covered by a 400-byte string that also starts elsewhere.

    Returns doc_id, n_bytes (of the input), n_removed, n_spans (removed runs), kept_sha256 and text, the remaining text (a character that a
    cut has split is left out of it). Strings are judged on the input and may overlap; matches never cross documents. A null text
    counts as empty, and texts under 400 bytes stay whole.
    """
    ship_package(spark)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = spark.read.parquet(table_path(root, "documents")).select(F.col("doc_id").cast("long"), text.alias("text"))
    return find_repeats(docs.withColumn("text_key", F.xxhash64("text")))
