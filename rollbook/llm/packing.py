"""Packing of tokenised documents into fixed-length training sequences (sum-of-squares rule)."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import cut_lineage, ship_package, table_path

LENGTH = 2048
PIECES_PER_TASK = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# What the split pattern of a tokenizer says when white space always separates words and
# letters never share a token with punctuation.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters of western European languages, then ASCII punctuation other than the apostrophe.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class TokenCoder(dict):
    """Token IDs of a text as little-endian 32-bit numbers.

    Where the tokenizer treats every word alone and in lower case, each distinct word is tokenised once
    and kept; any other tokenizer, and any text that spells one of the tokenizer's added tokens, is taken as a whole.
    Both ways give the same IDs.
    """

    KEPT_WORDS = 700_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        spec = json.loads(self.tokenizer.to_str())
        self.added = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)", re.I)
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        lower = {"type": "Lowercase"} in (spec["normalizer"] or {}).get("normalizers", [])
        self.by_word = lower and splits[0].get("pattern") == {"Regex": WORD_PATTERN}
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, chunk: str) -> bytes:
        plain = PLAIN.fullmatch(chunk)
        self[chunk] = ids = self.part(plain[1].lower()) + self.part(plain[2]) if plain else self.whole(chunk)
        return ids

    def part(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            found = self.tokenizer.model.tokenize(self.as_bytes.pre_tokenize_str(word)[0][0]) if word else ()
            self.words[word] = ids = b"".join([t.id.to_bytes(4, "little") for t in found])
        return ids

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or self.added.search(text):
            return self.whole(text)
        for kept in (self, self.words):
            if len(kept) > self.KEPT_WORDS:
                kept.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def load_coder(path: str) -> TokenCoder:
    return TokenCoder(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of each document: its token IDs followed by ID 0, cut only where longer than ``length``."""
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = coder.encode(text.as_py() or "") + bytes(4)
                for k, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((doc_id, k, start // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def place_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each size, placed in the given order.

    ``open_bins[g]`` counts the open sequences with ``g`` free places. Each piece goes where
    the sum of the squares of these counts becomes smallest; starting a new sequence is
    one of the choices. Ties go to the tightest fit.
    """
    open_bins = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, made = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, size in enumerate(sizes.tolist()):
        gap = capacity
        if size < capacity:
            fits = open_bins[size:capacity]
            change = np.where(fits > 0, 2 * (open_bins[: capacity - size] - fits + 1), never)
            if fits[0]:
                change[0] = 1 - 2 * fits[0]
            best = int(change.argmin())
            if change[best] <= 2 * open_bins[capacity - size] + 1:
                gap = best + size
        if gap == capacity:
            number, made = made, made + 1
        else:
            number = waiting[gap].pop()
            open_bins[gap] -= 1
        bins[i], offsets[i] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            open_bins[gap - size] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = LENGTH, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Pieces are dealt by hash to tasks of about ``pieces_per_task`` rows, each of which packs its own
    sequences, longest pieces first; a task leaves only a few sequences partly filled. Ties are ordered
    by a hash of the piece, so a repeated task gives the same sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([("length", "descending"), *((c, "ascending") for c in ("dealt", "doc_id", "piece", "ids_crc32"))]).combine_chunks()
        bins, offsets = place_sizes(rows["length"].to_numpy(), length)
        first = TaskContext.get().partitionId() << 40
        out = rows.drop_columns("dealt").append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
        yield from out.to_batches(max_chunksize=100_000)

    tasks = -(-pieces.count() // pieces_per_task) or 1
    dealt = pieces.withColumn("dealt", F.xxhash64("doc_id", "piece", "ids_crc32"))
    return dealt.repartition(tasks, "dealt").mapInArrow(pack, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of at most ``length`` tokens.

    A null or empty text is one piece holding only the closing ID 0. Repeated rows and null IDs
    are packed like any other row; no rows give no sequences. Pieces (numbers only, no
    texts) are checkpointed between the two steps, so a lost executor doesn't cost a second tokenisation.
    """
    ship_package(docs.sparkSession)
    return pack_pieces(cut_lineage(cut_pieces(docs, tokenizer_path, length)), length)


def default_tokenizer() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    return pack_documents(spark.read.parquet(table_path(root, "documents")), default_tokenizer())
