"""Corpus jobs on small rows made up for these tests, against brute force or an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm import decontamination, language_id, main_text, neighbours, packing, passages, quality, repeats, sharding, similar
from rollbook.llm.hashing import shingle_hashes, word_hashes

DOCS = "doc_id long, text string, lang string, source string, label string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, a near copy, a shared passage, null, empty and blank texts, a null and a repeated ID, one long text."""
    base, passage = words(1, 120), " ".join(words(2, 70))
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), f"{' '.join(words(3, 90))} {passage} {' '.join(words(4, 90))}",
        f"{passage}\n{' '.join(words(5, 150))}", None, "", " \n\t", "one two", "one two", "é ß 日本 🙂", " ".join(words(6, 9000)),
    ]
    rows = [(i, t, "xx", None, "extra") for i, t in enumerate(texts)] + [(None, "text without an id", None, None, None), (8, "one two", "xx", None, "extra")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_groups(corpus, nothing):
    rows = {(r.doc_id, r.text_key): r for r in similar.similar_groups(corpus).collect()}
    group = {r.doc_id: r.component_id for r in rows.values()}
    assert [group[i] for i in (0, 1, 2)] == [0, 0, 0]
    assert (group[8], group[9]) == (8, 8)
    assert all(group[i] == i for i in (3, 4, 5, 6, 7, 10, 11))
    assert {r.doc_id: r.n_shingles for r in rows.values()}[11] == 8996
    assert similar.similar_groups(nothing).count() == 0


def test_passages_are_cut_once(corpus, nothing):
    passage = " ".join(words(2, 70))
    out = passages.without_passages(corpus)
    assert out.schema == corpus.schema and out.count() == corpus.count()
    texts = {r.doc_id: r.text for r in out.collect()}
    assert sum(passage in (texts[i] or "") for i in (3, 4)) == 1
    assert " ".join(words(3, 90)) in texts[3] and " ".join(words(5, 150)) in texts[4]
    assert texts[5] is None and texts[11] == " ".join(words(6, 9000))
    assert passages.without_passages(nothing).count() == 0


def test_every_copy_of_a_passage_is_cut(spark):
    """A passage twice in a row, and a repeated phrase of different length, each against a text that ends with it."""
    rows, shared = [], []
    for k in range(12):
        passage = words(100 + k, 50) if k < 8 else words(100 + k, k - 7) * 60
        shared.append([" ".join(passage[i : i + 10]) for i in range(0, 50, 10)])
        rows.append((2 * k, " ".join([*words(200 + k, 60), *passage, *passage, *words(300 + k, 60)])))
        rows.append((2 * k + 1, " ".join([*words(400 + k, 60), *passage])))
    left = {r.doc_id: r.text for r in passages.without_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, parts in enumerate(shared):
        assert [sum(part in left[i] for i in (2 * k, 2 * k + 1)) for part in parts] == [1] * 5, k


@pytest.mark.parametrize("common_first", [True, False])
def test_passages_that_share_a_sentence(spark, common_first):
    """100 pairs share a passage of 55 words each; 30 of these words, at its start or end, stand in all 200 texts."""
    common, rows = words(1000, 30), []
    for k in range(100):
        own = words(2000 + k, 25)
        passage = [*common, *own] if common_first else [*own, *common]
        rows += [(2 * k + i, " ".join([*words(3000 + 2 * k + i, 60), *passage, *words(4000 + 2 * k + i, 60)])) for i in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found, texts = passages.repeated_passages(docs)
    ids = {r.text_key: r.first_id for r in texts.collect()}
    pairs = {tuple(sorted((ids[r.text_key], ids[r.kept_key]))) for r in found.collect()}
    assert pairs == {(2 * k, 2 * k + 1) for k in range(100)}


def test_passages_that_hardly_exceed_a_common_text(spark):
    """50 pairs share 52 words each; 46 of these, too few for a passage, stand in all 100 texts, so that nothing around a window tells the pairs apart."""
    common, rows = words(1000, 46), []
    for k in range(50):
        own = words(2000 + k, 6)
        passage = [*common, *own] if k % 2 else [*own, *common]
        rows += [(2 * k + i, " ".join([*words(3000 + 2 * k + i, 60), *passage, *words(4000 + 2 * k + i, 60)])) for i in (0, 1)]
    found, texts = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    ids = {r.text_key: r.first_id for r in texts.collect()}
    pairs = sorted((*sorted((ids[r.text_key], ids[r.kept_key])), r.start_word, r.n_words) for r in found.collect())
    assert pairs == [(2 * k, 2 * k + 1, 60, 52) for k in range(50)]


def test_no_text_of_a_common_key_is_passed_over():
    """Of 300 texts with one key, every two that agree at three places around it are compared, or one that agrees there too is."""
    near = np.random.default_rng(5).integers(0, 6, (300, 8)).astype(np.uint8)
    rows = [(1, int(n), 1000 + text, text, 0) for text, n in enumerate(near.view(np.int64).ravel())]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=passages.WINDOW)
    met = {(r[x] - 1000, r[y] - 1000) for out in passages.partners(iter([batch])) for r in out.to_pylist() for x, y in (("a", "b"), ("b", "a"))}
    for one in range(300):
        others = near[[two for two in range(300) if (one, two) in met]] == near[one]
        for two in range(one):
            same = near[one] == near[two]
            assert same.sum() < 3 or (others | ~same).all(axis=1).any()


def test_windows_of_a_key_in_several_batches():
    """However its rows are dealt into batches, a key's windows meet the least text and the first one with the same surroundings."""
    rows = [(1, near, text, 10 * text, 0) for near in range(4) for text in range(near, 40, 4)] + [(2, 0, 7, 1, 0), (3, 0, 8, 1, 0)]
    for size in (1, 3, len(rows)):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part)], names=passages.WINDOW) for part in parts]
        pairs = {(r["a"], r["b"]) for out in passages.partners(iter(batches)) for r in out.to_pylist()}
        assert {(text % 4, text) for text in range(4, 40)} | {(0, text) for text in range(1, 40)} <= pairs
        assert all(a < b < 40 for a, b in pairs)


def test_similar_part_of_an_edited_stretch():
    """80 words with one change, then 80 with every eighth word replaced: the first part is similar enough, the whole is not."""
    text = words(7, 160)
    edited = [w if i != 40 and (i < 80 or i % 8) else f"new{i}" for i, w in enumerate(text)]
    a, b = (shingle_hashes(*word_hashes(pa.array([" ".join(t)])))[0] for t in (text, edited))
    for one, other in ((a, b), (b, a), (a[::-1], b[::-1])):
        [(start, end, kept, alike)] = passages.matching_runs(one, other)
        assert alike >= passages.SIMILARITY and end - start >= 75 and start == kept
    assert passages.matching_runs(a, a) == [(0, 155, 0, 1.0)]


def test_benchmark_items_are_found(spark, corpus, nothing):
    items = spark.createDataFrame([(1, " ".join(words(2, 70)[10:50])), (2, " ".join(words(99, 30))), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(corpus, items).collect()
    assert sorted((r.doc_id, r.item_id, r.start_word, r.n_words) for r in found) == [(3, 1, 100, 40), (4, 1, 10, 40)]
    assert decontamination.without_benchmark(corpus, items).count() == corpus.count() - 2
    assert decontamination.contaminated(nothing, items).count() == 0


def test_packing_round_trip(corpus, nothing):
    coder = packing.TokenCoder(packing.default_tokenizer())
    rows = packing.pack_documents(corpus, packing.default_tokenizer()).collect()
    pieces = sorted((r.doc_id, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 11)
    ids = coder.whole(" ".join(words(6, 9000))) + bytes(4)
    assert pieces == [(11, s // 4, len(ids[s : s + 8192]) // 4, zlib.crc32(ids[s : s + 8192])) for s in range(0, len(ids), 8192)]
    filled: dict[int, list] = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.LENGTH
    for text in ["it's We'll", "a\tb c\x1cd", "<|endoftext|> hi", "ΑΣ ΣΑ", "x_y--z", "３4½", "\r\nÀß"]:
        assert coder.encode(text) == coder.whole(text)
    assert packing.pack_documents(nothing, packing.default_tokenizer()).count() == 0


def test_shards(corpus, nothing):
    sized = sharding.with_slots(corpus, 64)
    slot_map = sharding.assign_slots(sharding.slot_sizes(sized), 4)
    placed = sharding.place_rows(sized, slot_map).collect()
    assert len(placed) == corpus.count()
    for shard in range(4):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    before = {r.virtual_slot: r.shard for r in slot_map.collect()}
    after = {r.virtual_slot: r.shard for r in sharding.add_shard(slot_map, 4).collect()}
    assert all(after[s] in (before[s], 4) for s in before)
    assert sharding.assign_slots(sharding.slot_sizes(sharding.with_slots(nothing)), 4).count() == 0


def test_repeated_strings(spark):
    rng = random.Random(3)
    block = "".join(rng.choices("abcdef é", k=500))
    texts = [block, f"x{block[:450]}y", None, "", "short", block + "z" + block[100:], "".join(rng.choices("ab", k=900)), "q" * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    raw = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for t in raw:
        for i in range(len(t) - 399):
            starts[t[i : i + 400]] = starts.get(t[i : i + 400], 0) + 1
    want = {}
    for t in raw:
        gone = [any(starts[t[s : s + 400]] > 1 for s in range(max(0, i - 399), min(i, len(t) - 400) + 1)) for i in range(len(t))]
        want[hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest(), len(t)] = sum(gone)
    assert {(r.kept_sha256, r.n_bytes): r.n_removed for r in repeats.find_repeats(docs).collect()} == want


def test_centroids_are_learned_in_little_memory():
    sample = np.random.default_rng(1).normal(size=(20_000, 4))
    tracemalloc.start()
    centroids = neighbours.Centroids.learn(sample, 1000, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(centroids.centres) == 1000 and peak < 60 << 20


def test_neighbours_equal_a_full_search(spark):
    """All lists read: a vector shared by 1,500 rows, whole-row copies, and queries on both."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 6))
    x[500:2000] = x[500]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    vectors = spark.createDataFrame(rows + rows[:700], "vec_id long, embedding array<double>").repartition(5)
    found = neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), ratio=1e3).collect()
    expected = []
    for q in range(0, 4000, 100):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [int(i) for i in np.lexsort((np.arange(4000), d)) if i != q][:10]
        expected += [(q, rank + 1, i, float(d[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_neighbours_of_few_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(300)] + [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(300, 330)]
    rows += [(400, None), (401, [0.0] * 4), (402, [float("nan")] * 4), (None, [1.0] * 4), (403, [None, 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id in (0, 300, 400)")).collect()
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 300), key=lambda r: r["rank"])] == list(range(301, 311))
    assert {r.query_id for r in found} == {0, 300}
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_page_text():
    page = """<body><div class="menu"><a href="x">Home</a></div><header>Site</header><article><h1>Title</h1><p>First, with commas, and
    &amp; more text.<p>Second<br>line</p><div class="comments"><p>A reader's view, long enough to count, surely.</p></div></article>
    <footer>&copy;</footer><script>var t = "</p>";</script></body>"""
    assert main_text.main_text(page) == "Title First, with commas, and & more text. Second line"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


def test_learned_jobs_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    told = language_id.identify_languages(spark, root).where("held_out").join(docs, "doc_id")
    assert told.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = quality.score_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_documents_without_a_language(spark, corpus):
    model = language_id.learn_languages(spark.createDataFrame([("aa", "the cat sat on the mat"), ("bb", "der hund und die katze")], "lang string, text string"))
    told = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(corpus, model).collect()}
    assert told[5] == told[6] == told[7] == ("und", 0.0)
    assert told[0][0] in ("aa", "bb")
