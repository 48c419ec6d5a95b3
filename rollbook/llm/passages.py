"""Near-duplicate passages between documents, found through compact windows.

A text is a row of five-word shingles, each with several random hash values. For one hash function, the
shingle with the least value stands for every stretch of text in which it is the least: the nodes of
a Cartesian tree, each with the widest such stretch (its compact window). Passages that resemble each other share these
shingles under most hash functions. Windows are joined on them, and where windows of several
functions overlap, the two stretches are fetched and compared shingle by shingle. Where too many texts share the
windows to compare all of them, every string of 50 words is looked up by its own hash as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.hashing import mix, shingle_hashes, slices, word_hashes
from rollbook.llm.tiles import groups, numbers
from rollbook.session import cut_lineage, ship_package, table_path

SHINGLE = 5
PASSAGE_WORDS = 50
HASHES, SHARED = 6, 2
SIMILARITY = 0.75
REACH = (1 << 14) - 1
AROUND = (-40, -30, -20, -10, 10, 20, 30, 40)  # any 50 words around a window hold at least three of these places
PLACE_SETS = np.packbits(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).repeat(8, axis=1), axis=1).view(np.uint64).reshape(16, 16)
FEW = 8
STRING = -1  # the side of a row that stands for one string of 50 words
WINDOW = ["key", "near", "text_key", "place", "run"]
PAIR = ["a", "place", "run", "b", "b_place", "b_run"]
FOUND = ["text_key", "start_word", "n_words", "kept_key", "kept_word", "similarity"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slide(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    done, size = x, 1
    while 2 * size <= width:
        done, size = best(done[:-size], done[size:]), 2 * size
    return best(done[: len(x) - width + 1], done[width - size :][: len(x) - width + 1])


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First place, last place, left end and right end of each least value whose window has at least ``width`` values.

    Zeros separate texts; no window crosses one. A place has such a window just when it is the least of some stretch of that
    width, and the nearest smaller values on both sides are then such places too, so one pass over these few places is enough.
    A value that occurs again has a window at every place, which ends before the next one. Only places at most a shingle apart
    share a window: the text between them repeats one word or short phrase.
    """
    if len(values) < width:
        return (np.zeros(0, np.int64),) * 4
    least = slide(values, width, np.minimum)
    edge = np.zeros(width - 1, values.dtype)
    places = np.flatnonzero(slide(np.concatenate([edge, least, edge]), width, np.maximum) == values)
    where, value = places.tolist(), values[places].tolist()
    left, right, stack = [-1] * len(where), [len(values)] * len(where), []
    real, last = values[places] > 0, places.copy()
    for i, v in enumerate(value):
        while stack and (value[stack[-1]] > v or value[stack[-1]] == v and where[i] - last[stack[-1]] > SHINGLE):
            right[stack.pop()] = where[i]
        if stack and v and value[stack[-1]] == v:
            real[i], last[stack[-1]] = False, where[i]
            continue
        if stack:
            left[i] = where[stack[-1]]
        stack.append(i)
    return places[real], last[real], np.array(left, np.int64)[real] + 1, np.array(right, np.int64)[real] - 1


def windows(docs: DataFrame) -> DataFrame:
    """(key, near, text_key, place, run) for every compact window of every text.

    ``place`` packs the shingle's position, how far the window reaches to both sides (a longer reach is covered by
    the windows nested in it) and the number of the hash function. ``run`` is the distance from the first to the last place
    of a repeated word or phrase, else 0; the reach to the right counts from the last. ``near`` holds a byte
    of the shingle at each place of ``AROUND``, or 0 beyond the text. It tells passages apart that share a sentence.
    """
    width = PASSAGE_WORDS - SHINGLE + 1
    factors = mix(np.arange(HASHES, dtype=np.uint64) + np.uint64(500)) | np.uint64(1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = batch.column("text"), batch.column("text_key").to_numpy(zero_copy_only=False)
            for lo, hi in slices(texts):
                found, at = shingle_hashes(*word_hashes(texts.slice(lo, hi - lo)), SHINGLE)
                row = np.repeat(np.arange(hi - lo), np.diff(at))
                spot = np.arange(len(found)) + row + 1
                values = np.zeros(len(found) + hi - lo + 1, np.uint64)
                back = np.zeros(len(values), np.int64)
                back[spot] = np.arange(len(found))
                for k, factor in enumerate(factors):
                    values[spot] = np.maximum(found * factor, np.uint64(1))
                    place, last, left, right = compact_windows(values, width)
                    i = back[place]
                    packed = (i - at[row[i]]) << 32 | np.minimum(place - left, REACH) << 18 | np.minimum(right - last, REACH) << 4 | k
                    near = np.zeros((len(i), len(AROUND)), np.uint8)
                    for n, away in enumerate(AROUND):
                        aside = i + away + (last - place if away > 0 else 0)
                        within = np.flatnonzero((aside >= at[row[i]]) & (aside < at[row[i] + 1]))
                        near[within, n] = found[aside[within]] >> np.uint64(56)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mix(found[i] + np.uint64(k)).view(np.int64)), pa.array(near.view(np.int64).ravel()), pa.array(keys[lo + row[i]]), pa.array(packed), pa.array(last - place)],
                        names=WINDOW,
                    )

    return docs.select("text_key", "text").mapInArrow(find, ", ".join(f"{c} long" for c in WINDOW))


def alike_around(key: np.ndarray, near: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of windows to compare: for every set of places around it, a window meets the least text of its key that agrees with it there.

    So whatever text shares a stretch with a window, one that agrees at the same places or more is met. The work grows with the windows,
    not with their pairs, however many texts have the key.
    """
    order = np.lexsort((text, key))
    group, around = mix(key[order].view(np.uint64)), near[order].view(np.uint64)
    pairs = np.zeros(0, np.int64)
    for sets in PLACE_SETS:
        met = []
        for places in sets:
            agree = mix(group ^ (around & places))
            by_hash = np.argsort(agree)
            agree = agree[by_hash]
            begin = np.flatnonzero(np.append(True, agree[1:] != agree[:-1]))
            least = np.repeat(np.minimum.reduceat(by_hash, begin), np.diff(np.append(begin, len(agree))))
            other = by_hash != least
            met.append(by_hash[other] * len(order) + least[other])
        pairs = np.sort(np.concatenate([pairs, *met]))
        pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return order[pairs // len(order)], order[pairs % len(order)]


def partners(batches: Iterator[pa.RecordBatch], tell_common: bool = False) -> Iterator[pa.RecordBatch]:
    """Pairs of windows to compare, from windows sorted by key.

    In a key of a few windows all are compared with each other, in a larger one those that ``alike_around`` names. With ``tell_common``,
    each window of a larger key that several texts have is also paired with itself.
    """

    def meet(rows: np.ndarray) -> pa.RecordBatch:
        key, near, text = rows[:3]
        edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))
        size = np.diff(edges)
        few = np.repeat(size <= FEW, size)
        mine, other = [], []
        for d in range(1, FEW):
            i = np.flatnonzero(few[d:] & (key[d:] == key[:-d]))
            mine.append(i)
            other.append(i + d)
        several = np.minimum.reduceat(text, edges[:-1]) < np.maximum.reduceat(text, edges[:-1])
        many = np.flatnonzero(~few & np.repeat(several, size))
        if len(many):
            one, two = alike_around(key[many], near[many], text[many])
            mine.append(many[one])
            other.append(many[two])
        i, j = np.concatenate(mine), np.concatenate(other)
        apart = text[i] != text[j]
        i, j = i[apart], j[apart]
        a, b = np.where(text[i] < text[j], (i, j), (j, i))
        if tell_common:
            a, b = np.append(a, many), np.append(b, many)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows[2:, a], *rows[2:, b])], names=PAIR)

    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in WINDOW])
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        if last or held and held[0][0, 0] != rows[0, 0]:
            yield meet(np.concatenate([*held, rows[:, :last]], axis=1))
            held = []
        held.append(rows[:, last:])
    if held:
        yield meet(np.concatenate(held, axis=1))


def common_stretches(place: np.ndarray, run: np.ndarray) -> list[tuple[int, int]]:
    """First and last shingle of the stretches of a text in which the strings of 50 words have too few windows that are compared with all others.

    ``place`` and ``run`` describe the text's windows of larger keys. A string has one window for each hash function, and two texts that share it
    meet for certain if ``SHARED`` of these windows have small keys.
    """
    width = PASSAGE_WORDS - SHINGLE + 1
    at, last = place >> 32, (place >> 32) + run
    first = np.maximum(at - np.minimum(place >> 18 & REACH, width - 1), 0)
    end = last + np.minimum((place >> 4 & REACH) - width + 1, 0) + 1
    change = np.zeros((HASHES, int(max(first.max(), end.max())) + 2), np.int32)
    np.add.at(change, (place & 15, first), 1)
    np.add.at(change, (place & 15, np.maximum(end, first)), -1)
    common = (np.cumsum(change, axis=1) > 0).sum(axis=0) > HASHES - SHARED
    edges = np.flatnonzero(np.diff(common.astype(np.int8), prepend=0, append=0))
    return [(lo, hi + width - 2) for lo, hi in edges.reshape(-1, 2).tolist()]


def meeting_stretches(found: DataFrame, parts: int) -> DataFrame:
    """(a, b, a_from, a_to, b_from, b_to): stretches of two texts (``a`` the smaller key) where windows of several hash functions overlap.

    Which windows of a key are compared is told in ``partners``. Rows in which ``a`` equals ``b`` are the ``common_stretches`` of that text.
    """
    dealt = found.repartition(parts, "key").sortWithinPartitions("key", "text_key", "place")
    pairs = dealt.mapInArrow(lambda batches: partners(batches, tell_common=True), ", ".join(f"{c} long" for c in PAIR))
    hits = pairs.groupBy("a", "b").agg(F.collect_set(F.struct("place", "run", "b_place", "b_run")).alias("hits"))

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            a, b, hits = (batch.column(c) for c in ("a", "b", "hits"))
            ends, place, run = hits.offsets.to_numpy(), *(hits.values.field(c).to_numpy() for c in ("place", "run"))
            for i in np.flatnonzero(a.to_numpy() == b.to_numpy()).tolist():
                own, part = a[i].as_py(), slice(ends[i], ends[i + 1])
                out += [(own, own, lo, hi, lo, hi) for lo, hi in common_stretches(place[part], run[part])]
            different = batch.filter(pc.not_equal(a, b))
            for a, b, hit in zip(*(different.column(c).to_pylist() for c in ("a", "b", "hits"))):
                spans = []
                for h in hit:
                    p, q = h["place"], h["b_place"]
                    before, after = min(p >> 18 & REACH, q >> 18 & REACH), min(p >> 4 & REACH, q >> 4 & REACH)
                    if h["run"] or h["b_run"]:  # a passage may begin or end within the repeated phrase
                        before, after = before + SHINGLE, after + SHINGLE
                    p_last, q_last = (p >> 32) + h["run"], (q >> 32) + h["b_run"]
                    spans.append((max(0, (p >> 32) - before), p_last + after, max(0, (q >> 32) - before), q_last + after, {p & 15}))
                spans.sort(key=lambda s: s[:4])
                merged = [spans[0]]
                for s in spans[1:]:
                    m = merged[-1]
                    if s[0] <= m[1]:
                        merged[-1] = (m[0], max(m[1], s[1]), min(m[2], s[2]), max(m[3], s[3]), m[4] | s[4])
                    else:
                        merged.append(s)
                out += [(a, b, *m[:4]) for m in merged if len(m[4]) >= SHARED]
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "a_from", "a_to", "b_from", "b_to"])

    return hits.where(F.size("hits") >= SHARED).mapInArrow(overlap, "a long, b long, a_from long, a_to long, b_from long, b_to long")


def longest_part(ours: np.ndarray, theirs: np.ndarray) -> tuple[int, int]:
    """First and last index of the longest part of a row of shared shingles that reaches ``SIMILARITY``.

    ``ours`` and ``theirs`` are their places in both texts. The similarity s = same / (left + right - same) is at least S just when
    (1 + S) * same - S * (left + right) >= 0, a sum over shared shingles and the gaps between them.
    """
    gaps = np.diff(ours) - 1 + np.abs(np.diff(theirs) - 1)
    total = np.cumsum(1 - SIMILARITY - SIMILARITY * np.append(0, gaps))
    highest = np.maximum.accumulate(total[::-1])
    end = len(ours) - 1 - np.searchsorted(highest, total - (1 - SIMILARITY) - 1e-9)
    first = int(np.argmax(ours[end] - ours))
    return first, int(end[first])


def matching_runs(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Passages of ``b`` that are also in ``a``: first and last shingle in ``b``, first shingle in ``a`` and similarity.

    Shared shingles with few others between them form a passage. If its similarity is too low, its longest parts that are similar enough are taken.
    """
    order = np.argsort(a, kind="stable")
    at = order[np.minimum(np.searchsorted(a[order], b), len(a) - 1)]
    shared = np.flatnonzero(a[at] == b)
    for i in shared[np.append(False, np.diff(at[shared] - shared) != 0)] if len(shared) else ():
        ahead = at[i - 1] - (i - 1)  # a shingle that occurs twice belongs where the passage so far goes on
        while a[i - 1 + ahead] == b[i - 1] and i < len(b) and 0 <= i + ahead < len(a) and a[i + ahead] == b[i] and at[i] != i + ahead:
            at[i] = i + ahead
            i += 1
    out = []

    def pieces(places: np.ndarray, gap: int) -> list[np.ndarray]:
        return np.split(places, np.flatnonzero((np.diff(places) > gap + 1) | (np.abs(np.diff(at[places] - places)) > 2 * gap)) + 1)

    rest = [p for p in pieces(shared, 2 * SHINGLE) if len(p)]
    while rest:
        run = rest.pop()
        lo, hi = run[0], run[-1]
        if hi - lo + SHINGLE < PASSAGE_WORDS:
            continue
        left, right = np.unique(a[at[run].min() : at[run].max() + 1]), np.unique(b[lo : hi + 1])
        same = len(np.intersect1d(left, right, assume_unique=True))
        alike = same / (len(left) + len(right) - same)
        if alike >= SIMILARITY:
            out.append((int(lo), int(hi), int(at[lo]), alike))
            continue
        first, last = longest_part(run, at[run])
        if last - first + 1 == len(run):  # shingles that occur twice make it less similar than its gaps say
            cut = int(np.argmax(np.diff(run) - 1 + np.abs(np.diff(at[run]) - 1))) + 1
            rest += [run[:cut], run[cut:]]
        elif run[last] - run[first] + SHINGLE >= PASSAGE_WORDS:
            rest += [part for part in (run[:first], run[first : last + 1], run[last + 1 :]) if len(part)]
    return out


def equal_strings(rows: pa.RecordBatch, least: tuple[int, int, int] | None) -> tuple[pa.RecordBatch, tuple[int, int, int]]:
    """Strings that a text with a smaller key has too, from rows sorted by string (``pair``), text and place; their similarity is left open.

    ``least`` is the last string of the rows before, with the first text and place that have it; the next such value is returned too.
    """
    string, text, place = (rows.column(c).to_numpy() for c in ("pair", "text_key", "lo"))
    if least:
        string, text, place = (np.append(x, y) for x, y in zip(least, (string, text, place)))
    new = np.append(True, string[1:] != string[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    again = np.flatnonzero(text != text[first])
    kept = first[again]
    columns = [text[again], place[again], np.full(len(again), PASSAGE_WORDS), text[kept], place[kept]]
    out = pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.nulls(len(again), pa.float64())], names=FOUND)
    return out, (int(string[-1]), int(text[first[-1]]), int(place[first[-1]]))


def joined_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's passages once, with the single strings that no other passage covers joined to passages of similarity 1."""
    for rows in groups(batches, "text_key"):
        passages = rows.group_by(FOUND).aggregate([]).select(FOUND)
        single = passages.column("similarity").is_null()
        whole, strings = passages.filter(pc.invert(single)), passages.filter(single)
        if strings.num_rows:
            start, kept, kept_at = (strings.column(c).to_numpy() for c in ("start_word", "kept_key", "kept_word"))
            lo, n = (whole.column(c).to_numpy() for c in ("start_word", "n_words"))
            change = np.zeros(int(max(start.max() + PASSAGE_WORDS, (lo + n).max(initial=0))) + 1, np.int64)
            np.add.at(change, lo, 1)
            np.add.at(change, lo + n, -1)
            covered = np.append(0, np.cumsum(np.cumsum(change) > 0))
            left = np.flatnonzero(covered[start + PASSAGE_WORDS] - covered[start] < PASSAGE_WORDS)
            left = left[np.lexsort((start[left], kept_at[left] - start[left], kept[left]))]
            start, kept, kept_at = start[left], kept[left], kept_at[left]
            goes_on = (np.diff(start) == 1) & (np.diff(kept_at) == 1) & (np.diff(kept) == 0)
            first = np.flatnonzero(np.append(True, ~goes_on)[: len(start)])
            size = np.diff(np.append(first, len(start))) + PASSAGE_WORDS - 1
            own = np.full(len(first), rows.column("text_key")[0].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (own, start[first], size, kept[first], kept_at[first], np.ones(len(first)))], names=FOUND)
        yield from whole.to_batches()


def repeated_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Passages that another text has too, and the texts they refer to.

    The first table has text_key, start_word, n_words, kept_key, kept_word and similarity: a passage of the text
    ``text_key`` that also stands in ``kept_key``, where it may stay. The second has text_key, the least doc_id with that text (``first_id``) and the
    number of rows (``copies``). Equal texts are searched once. Texts of fewer than 50 words, and null texts, have no passages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key")).where(F.col("text").isNotNull())
    texts = cut_lineage(docs.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    pairs = cut_lineage(meeting_stretches(windows(docs), parts).withColumn("pair", F.xxhash64("a", "b", "a_from")))
    sides = pairs.select(
        "a", "b", "pair", F.explode(F.array(F.struct(F.when(F.col("a") == F.col("b"), STRING).otherwise(0).alias("side"), F.col("a").alias("text_key"), F.col("a_from").alias("lo"), F.col("a_to").alias("hi")),
                                  F.struct(F.lit(1).alias("side"), F.col("b").alias("text_key"), F.col("b_from").alias("lo"), F.col("b_to").alias("hi")))).alias("x")
    )
    sides = sides.where((F.col("x.side") != 1) | (F.col("a") != F.col("b")))
    asked = sides.groupBy("x.text_key").agg(F.collect_list(F.struct("pair", "x.side", "x.lo", "x.hi")).alias("asked")).join(texts, "text_key")

    names, types = ["pair", "side", "text_key", "lo", "found"], [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, wanted, keys = batch.column("text"), batch.column("asked"), batch.column("text_key").to_pylist()
            for lo, hi in slices(column):
                words, word_at = word_hashes(column.slice(lo, hi - lo))
                found, at = shingle_hashes(words, word_at, SHINGLE)
                common: list[tuple[int, int, np.ndarray]] = []
                for i in range(lo, hi):
                    own, asked = found[at[i - lo] : at[i - lo + 1]], wanted[i].as_py()
                    rows = [(x["pair"], x["side"], keys[i], x["lo"], own[max(0, x["lo"]) : x["hi"] + 1].tobytes()) for x in asked if x["side"] != STRING]
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    for x in asked:
                        if x["side"] == STRING:
                            part = words[word_at[i - lo] + x["lo"] : min(word_at[i - lo] + x["hi"] + SHINGLE, word_at[i - lo + 1])]
                            if len(part) >= PASSAGE_WORDS:
                                common.append((keys[i], x["lo"], part))
                if common:
                    own_keys, starts, parts_of = zip(*common)
                    strings, begin = shingle_hashes(np.concatenate(parts_of), np.cumsum([0, *map(len, parts_of)]), PASSAGE_WORDS)
                    n = np.diff(begin)
                    place = np.arange(len(strings)) + np.repeat(np.array(starts) - begin[:-1], n)
                    columns = [strings.view(np.int64), np.full(len(strings), STRING), np.repeat(np.array(own_keys), n), place]
                    yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(columns, types)), pa.nulls(len(strings), pa.binary())], names=names)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        least, rest = None, []
        for batch in batches:  # the strings come first
            n = int(np.count_nonzero(batch.column("side").to_numpy() == STRING))
            if n:
                equal, least = equal_strings(batch.slice(0, n), least)
                yield equal
            if n < batch.num_rows:
                rest = [batch.slice(n)]
                break
        for pair in groups(chain(rest, batches), "pair"):
            rows = dict(zip(pair["side"].to_pylist(), zip(pair["text_key"].to_pylist(), pair["lo"].to_pylist(), numbers(pair["found"]))))
            if len(rows) == 2:
                (kept, kept_lo, a), (key, lo, b) = rows[0], rows[1]
                out += [(key, lo + s, e - s + SHINGLE, kept, kept_lo + k, alike) for s, e, k, alike in matching_runs(a, b)]
        columns = list(zip(*out)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.float64() if n == "similarity" else pa.int64()) for c, n in zip(columns, FOUND)], names=FOUND
        )

    one = docs.alias("d").join(asked.alias("q"), (F.col("d.text_key") == F.col("q.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("q.first_id")))
    stretches = one.select("d.text_key", "d.text", "q.asked").mapInArrow(fetch, "pair long, side int, text_key long, lo long, found binary")
    schema = "text_key long, start_word long, n_words long, kept_key long, kept_word long, similarity double"
    order = [F.col("side") != STRING, "pair", "side", "text_key", "lo"]
    checked = stretches.repartition(parts, "pair").sortWithinPartitions(*order).mapInArrow(verify, schema)
    return cut_lineage(checked.repartition(parts, "text_key").sortWithinPartitions("text_key").mapInArrow(joined_strings, schema)), texts


def passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated passage of at least 50 words: doc_id, start_word, n_words, kept_doc_id, kept_word and similarity.

    The same passage stands in ``kept_doc_id``. A document whose whole text equals that of another with a smaller ID is one
    passage from its first word to its last.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    found, texts = repeated_passages(docs)
    named = found.join(texts.select(F.col("text_key").alias("kept_key"), F.col("first_id").alias("kept_doc_id")), "kept_key")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_count().alias("words")).join(texts.where("copies > 1"), "text_key", "left")
    copy = (F.col("doc_id") > F.col("first_id")) & (F.col("words") >= PASSAGE_WORDS)
    rows = rows.withColumn("copy", F.coalesce(copy, F.lit(False)))
    columns = ["doc_id", "start_word", "n_words", "kept_doc_id", "kept_word", "similarity"]
    whole = rows.where("copy").select("doc_id", F.lit(0).cast("long").alias("start_word"), F.col("words").alias("n_words"), F.col("first_id").alias("kept_doc_id"), F.lit(0).cast("long").alias("kept_word"), F.lit(1.0).alias("similarity"))
    return rows.where("not copy").join(named, "text_key").select(*columns).unionByName(whole.select(*columns))


def word_count():
    """Number of words of ``text`` (runs of characters other than ASCII white space)."""
    return F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (with doc_id and text) without the passages that another document keeps; all other text and columns stay.

    Of equal texts of 50 words or more, the one with the least ID keeps its text and the others become empty.
    """
    found, texts = repeated_passages(docs)
    spans = found.groupBy("text_key").agg(F.collect_list(F.struct("start_word", "n_words")).alias("cut_spans"))
    repeated = texts.where("copies > 1").select("text_key", "first_id")

    def cut(spans: list, text: str) -> str:
        gone = np.zeros(max(s["start_word"] + s["n_words"] for s in spans) + 1, bool)
        for s in spans:
            gone[s["start_word"] : s["start_word"] + s["n_words"]] = True
        out, kept_from = [], 0
        for i, word in enumerate(WORD.finditer(text)):
            if i < len(gone) and gone[i]:
                if kept_from is not None:
                    out.append(text[kept_from : word.start()])
                    kept_from = None
            elif kept_from is None:
                kept_from = word.start()
        return "".join([*out, text[kept_from:] if kept_from is not None else ""]).rstrip()

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [c for c in batch.schema.names if c != "cut_spans"]
            for lo, hi in slices(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                texts = [cut(s.as_py(), t.as_py()) if s.is_valid else t.as_py() for s, t in zip(part.column("cut_spans"), part.column("text"))]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else part.column(c) for c in kept], names=kept)

    keyed = docs.withColumn("text_key", F.xxhash64("text")).join(repeated, "text_key", "left").join(spans, "text_key", "left")
    copy = (F.col("doc_id") > F.col("first_id")) & (word_count() >= PASSAGE_WORDS)
    ready = keyed.withColumn("text", F.when(copy, F.lit("")).otherwise(F.col("text"))).withColumn("cut_spans", F.when(F.col("text") != "", F.col("cut_spans")))
    return ready.select(*docs.columns, "cut_spans").mapInArrow(cut_all, docs.schema)
