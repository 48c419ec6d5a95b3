"""Master records, restored IDs and entry progress against plain Python over the same typed rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.functions import dates, text
from rollbook.plans import linkage, register
from rollbook.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def typed_rows(spark, root):
    lines = register.data_lines(read_table(spark, root, "visit_register"))
    return lines.select(
        "source",
        "row_idx",
        "program",
        text.national_id("nik").alias("nid"),
        text.normalize_name("patient_name").alias("name"),
        text.sex_code("sex_text").alias("sex"),
        dates.parse_birth_date("birth_date_text").alias("birth"),
        dates.parse_visit_date("visit_date_text").alias("visit"),
    ).collect()


def usual(values):
    counts = Counter(v for v in values if v is not None)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def test_person_table(spark, root):
    person = {(r.source, r.row_idx): r.person for r in linkage.link_person_records(spark, root).collect()}
    village = {(r.source, r.row_idx): r.village_id for r in register.lookup_village_hierarchy(spark, root).collect()}
    members = defaultdict(list)
    for r in typed_rows(spark, root):
        members[person[r.source, r.row_idx]].append(r)
    want = {}
    for p, rows in members.items():
        ids = [r.nid for r in rows if r.nid and len(r.nid) == 16]
        visits = [r.visit for r in rows if r.visit]
        want[p] = (
            usual(ids), usual(r.name for r in rows), usual(r.sex for r in rows), usual(r.birth for r in rows),
            usual(village[r.source, r.row_idx] for r in rows), len(set(ids)), len(rows), len({r.source for r in rows}),
            min(visits, default=None), max(visits, default=None),
        )
    assert {r.person: tuple(r)[1:] for r in linkage.build_person_table(spark, root).collect()} == want


def test_restored_ids(spark, root):
    rows = typed_rows(spark, root)
    by_name = defaultdict(set)
    for r in rows:
        if r.name is not None and r.nid and len(r.nid) == 16:
            by_name[r.name].add((r.birth, r.nid))
    want = {}
    for r in rows:
        if not r.nid or len(r.nid) != 16:
            near = {i for b, i in by_name.get(r.name, ()) if (b and b == r.birth) or r.nid in {i[:k] + i[k + 1 :] for k in range(16)}}
            want[r.source, r.row_idx] = (r.nid, min(near) if len(near) == 1 else None, len(near))
    got = {(r.source, r.row_idx): (r.national_id, r.restored_id, r.candidates) for r in linkage.restore_national_ids(spark, root).collect()}
    assert got == want


def test_repeat_visits_are_linked_as_one_node(spark, monkeypatch):
    """Made-up people: 20 visits recorded alike, one of the same person without an ID, and two rows that nothing links."""
    rows = [("a", i, "1111111111111111", "ANI", "2000-01-01") for i in range(20)]
    rows += [("b", 0, None, "ANI", "2000-01-01"), ("b", 1, "123", "ANI", None), ("b", 2, None, None, None)]
    df = spark.createDataFrame(rows, "source string, row_idx long, national_id string, name string, b string").withColumn("birth_date", F.to_date("b"))
    nodes, real = [], linkage.connected_components
    monkeypatch.setattr(linkage, "connected_components", lambda n, e: nodes.append(n.count()) or real(n, e))
    got = {(r.source, r.row_idx): (tuple(r["first"]), r.person_rows) for r in linkage.with_person(df).collect()}
    assert got == {r[:2]: (("a", 0), 21) for r in rows[:21]} | {("b", 1): (("b", 1), 1), ("b", 2): (("b", 2), 1)}
    assert nodes == [2]
