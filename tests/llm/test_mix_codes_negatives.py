"""The training mix, vector codes and hard negatives, against brute force over small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import compression, mixing, negatives

DOCS = "doc_id long, source string, text string, copies string, row string"
VECTORS = "vec_id long, embedding array<float>, label int, x string, code string"


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents():
    """Sources of very different sizes, one of them null; null, empty and blank texts; ties; one long text; clashing columns."""
    rng = random.Random(3)
    rows = [(i, source, " ".join(["word"] * rng.choice([1, 7, 7, 30, 200])), "c", "r") for i, source in enumerate(["b"] * 600 + ["a"] * 90 + [None] * 60 + ["é"] * 2)]
    return rows + [(900, "a", None, None, None), (901, "a", "", None, None), (902, "b", " \n\t", None, None), (903, "b", "x y z" * 3000, None, None), (904, "empty", "", None, None)]


def expected_targets(sizes: dict) -> dict:
    """Share words by weight, cut what a source cannot give, and share again until nothing is cut."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_sources = [s for s in order if s not in full]
        level = (left - sum(full.values())) / sum(weight[s] for s in open_sources)
        over = [s for s in open_sources if weight[s] * level > 2 * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in open_sources}
        full |= {s: 2 * sizes[s] for s in over}


def test_mix_reaches_the_targets(spark, documents, tmp_path):
    root = write(spark, str(tmp_path), "documents", documents, DOCS)
    rows = mixing.mix_documents(spark, root).collect()
    size = {i: len((text or "").replace("\n", " ").replace("\t", " ").split(" ")) if (text or "").strip(" \n\t") else 0 for i, _, text, *_ in documents}
    source = {i: s for i, s, *_ in documents}
    assert {r.doc_id: r.size for r in rows} == size and len(rows) == len(documents)
    sizes = defaultdict(int)
    for i, n in size.items():
        sizes[source[i]] += n
    targets, taken = expected_targets(sizes), defaultdict(int)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and math.isclose(r.target, targets[source[r.doc_id]], rel_tol=1e-12)
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source[r.doc_id]] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(n for i, n in size.items() if source[i] == s) + 0.02 * target
    assert sorted(mixing.mix_documents(spark, root).collect(), key=str) == sorted(rows, key=str)


def test_mix_takes_every_document_equally_often(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit(5).alias("size"), F.lit("kept").alias("row"))
    targets = mixing.source_targets(docs, share=1.3)
    mixed = mixing.with_copies(docs, targets)
    assert mixed.columns == [*docs.columns, "source_size", "target", "copies"]
    assert {(r.copies, r["count"]) for r in mixed.groupBy("copies").count().collect()} == {(1, 1400), (2, 600)}
    again = mixing.repeated(mixed)
    assert again.count() == 2600 and again.select("row").distinct().collect()[0][0] == "kept"
    assert mixing.with_copies(docs.limit(0), targets).count() == 0


@pytest.fixture(scope="module")
def vectors():
    """Clusters with copies and ties, wrong vectors, a missing label, and columns with clashing names."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    rows = []
    for i in range(1500):
        vector = (centres[i % 12] + rng.normal(size=8) * 0.3).astype(np.float32).tolist()
        if i % 10 == 3 and i > 10:
            vector = rows[i - 7][1]
        rows.append((i, vector, None if i % 97 == 5 else int(rng.integers(10)), "x", "code"))
    bad = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return rows + [(2000 + i, v, 1, None, None) for i, v in enumerate(bad)] + [(2100, [0.0] * 8, 1, None, None)]


def sound(vectors, scale):
    kept = [(i, v, label) for i, v, label, *_ in vectors if v and all(x is not None and math.isfinite(x) for x in v)]
    return kept, np.array([[math.floor(scale * x) for x in v] for _, v, _ in kept])


def test_codes_equal_a_full_search(spark, vectors, tmp_path):
    kept, x = sound(vectors, 1024)
    books = [x[:256, 2 * p : 2 * p + 2].copy() for p in range(4)]

    def search():
        found = [((x[:, None, 2 * p : 2 * p + 2] - books[p]) ** 2).sum(axis=2) for p in range(4)]
        return np.stack([d.argmin(axis=1) for d in found], axis=1), sum(d.min(axis=1) for d in found)

    for _ in range(4):
        codes, _ = search()
        for p in range(4):
            for entry in np.unique(codes[:, p]):
                members = x[codes[:, p] == entry, 2 * p : 2 * p + 2]
                books[p][entry] = members.sum(axis=0) // len(members)
    codes, error = search()
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error):
        by_label[label] += int(e)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    expected = {(i, bytes(c.astype(np.uint8)).hex(), int(e), by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, error)}
    root = write(spark, str(tmp_path), "embeddings", vectors, VECTORS)
    assert {tuple(r) for r in compression.compress_vectors(spark, root).collect()} == expected


def test_balls_leave_out_most_entries():
    """On clustered parts, nearly all parts stay in the core of their ball, and the others ask few entries."""
    rng = np.random.default_rng(1)
    entries = rng.integers(-(10**6), 10**6, (256, 16))
    own = rng.integers(0, 256, 5000)
    book = compression.Codebook(entries)
    parts = entries[own] + rng.integers(-1000, 1000, (5000, 16))
    code, error = book.nearest(parts, own)
    assert (code == own).all() and (4 * error < book.gaps[own, 0]).mean() > 0.99
    assert (book.nearest(parts, np.zeros(5000, np.int64))[0] == own).all()


@pytest.mark.parametrize("blocks", [(1 << 14, 1 << 12), (200, 4)])
def test_negatives_equal_a_full_search(spark, vectors, tmp_path, monkeypatch, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", blocks[1])
    kept, x = sound([v for v in vectors if v[2] is not None], 256)
    ids = [i for i, *_ in kept]
    labels = [(label + 1) % 10 if i % 7 == 0 else label for i, _, label in kept]
    expected = set()
    for a, anchor in enumerate(ids):
        if anchor % 100:
            continue
        ranked = sorted((-int(s), i, label) for s, i, label in zip(x @ x[a], ids, labels) if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == labels[a]][:5]:
            window = [r for r in ranked if r[2] != labels[a] and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            expected |= {(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(window, 1)}
    root = write(spark, str(tmp_path), "embeddings", vectors, VECTORS)
    rows = [tuple(r) for r in negatives.mine_negatives(spark, root).collect()]
    assert len(rows) == len(expected) > 100 and set(rows) == expected


def test_nothing_in_nothing_out(spark, tmp_path):
    root = write(spark, str(tmp_path), "embeddings", [], VECTORS)
    write(spark, root, "documents", [], DOCS)
    assert compression.compress_vectors(spark, root).count() == 0
    assert negatives.mine_negatives(spark, root).count() == 0
    assert mixing.mix_documents(spark, root).count() == 0
