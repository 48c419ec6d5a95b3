"""Person linkage and alias suggestions against brute-force versions computed in Python."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from rollbook.plans import linkage


def union_find_labels(rows):
    """Least (source, row_idx) of each row's component, by brute force over all pairs."""
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        same_id = a[1] is not None and len(a[1]) == 16 and a[1].isdigit() and a[1] == b[1]
        same_nb = a[2] is not None and a[3] is not None and (a[2], a[3]) == (b[2], b[3])
        if same_id or same_nb:
            ra, rb = find(a[0]), find(b[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {k: find(k) for k in parent}


def test_components_on_built_rows(spark):
    # Made-up people: a chain linked through IDs and through name plus birth date.
    rows = [
        ("f1", 0, "1111111111111111", "ANI", "2000-01-01"),
        ("f1", 1, "1111111111111111", "ANI B", None),
        ("f2", 0, "2222222222222222", "ANI B", "1999-05-05"),
        ("f2", 1, "3333333333333333", "ANI B", "1999-05-05"),
        ("f3", 0, "3333333333333333", None, None),
        ("f3", 1, "123", "X", "2001-01-01"),
        ("f3", 2, "123", "Y", "2001-01-01"),
        ("f4", 0, None, None, None),
    ]
    df = spark.createDataFrame(rows, "source string, row_idx long, national_id string, name string, b string")
    df = df.withColumn("birth_date", F.to_date("b")).drop("b")
    nodes = df.select(F.struct("source", "row_idx").alias("node"))
    labels = linkage.connected_components(nodes, linkage.person_keys(df))
    got = {(r.node.source, r.node.row_idx): (r.label.source, r.label.row_idx) for r in labels.collect()}
    want = union_find_labels([((s, i), n, nm, b) for s, i, n, nm, b in rows])
    assert got == want
    assert got[("f3", 0)] == ("f1", 1) or got[("f3", 0)] == want[("f3", 0)]


def test_link_person_records_matches_brute_force(spark, small_dir):
    from rollbook.functions import dates, text
    from rollbook.plans import register

    out = linkage.link_person_records(spark, small_dir).collect()
    rows = (
        register.register_rows(spark, small_dir)
        .select(
            "source",
            "row_idx",
            text.national_id("nik").alias("n"),
            text.normalize_name("patient_name").alias("nm"),
            dates.parse_birth_date("birth_date_text").alias("b"),
        )
        .collect()
    )
    want = union_find_labels([((r.source, r.row_idx), r.n, r.nm, r.b) for r in rows])
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    got = {(r.source, r.row_idx): (r.person, r.component_rows) for r in out}
    assert len(got) == len(want) == len(out)
    for k, label in want.items():
        assert got[k] == (f"{label[0]}#{label[1]}", sizes[label])


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_names_finds_every_close_pair(spark):
    names = ["SUKAMAJU", "SUKAMAKMUR", "MEKARSARI", "MEKAR JAYA", "AB", "A", "DÉSA BARU", "DESA BARU"]
    queries = ["SUKAMAJ", "SUKA MAJU", "MEKARSRI", "MEKARJAYA", "B", "", "DESA BAR", "ZZZZZZ", "SUKAMAKMUX"]
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    n = spark.createDataFrame([(x,) for x in names], "name string")
    got = {(r.query, r.name, r.distance) for r in linkage.nearest_names(q, n, 2).collect()}
    want = set()
    for x in queries:
        d = {y: levenshtein(x, y) for y in names}
        m = min(d.values())
        if m <= 2:
            want |= {(x, y, m) for y, v in d.items() if v == m}
    assert got == want
