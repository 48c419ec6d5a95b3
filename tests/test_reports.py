"""Queries with no exact statement, against brute-force versions, round trips and properties."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.plans import estimates, register


def test_review_sample_is_the_k_smallest_priorities_per_source(spark, small_dir):
    got = register.sample_rows_for_review(spark, small_dir, k=5, seed=7).collect()
    pri = register.clean_roster(spark, small_dir).select(
        "source", "row_idx", F.xxhash64(F.lit(7), "source", "row_idx").alias("p")
    )
    per_source = defaultdict(list)
    for r in pri.collect():
        per_source[r.source].append((r.p, r.row_idx))
    want = {(s, i) for s, rows in per_source.items() for _, i in sorted(rows)[:5]}
    assert {(r.source, r.row_idx) for r in got} == want


def test_approximate_distinct_persons_are_close_to_exact(spark, small_dir):
    got = {r.village_id: r.persons for r in register.approx_distinct_persons_per_village(spark, small_dir).collect()}
    keys = register.village_keys(spark, small_dir).select("village_id", text.national_id("nik").alias("nid"))
    exact = defaultdict(set)
    for r in keys.where(F.col("village_id").isNotNull() & F.col("nid").isNotNull()).collect():
        exact[r.village_id].add(r.nid)
    assert set(got) == set(exact)
    for v, ids in exact.items():
        assert abs(got[v] - len(ids)) <= max(2, 0.06 * len(ids)), v


def test_age_quantiles_equal_the_inverted_cdf(spark, small_dir):
    got = {r.district_id: (r.n, r.p50, r.p90) for r in register.approx_age_quantiles_by_district(spark, small_dir).collect()}
    k = register.village_keys(spark, small_dir).select("district_id", numeric.first_integer("age_text").alias("age"))
    ages = defaultdict(list)
    for r in k.where(F.col("district_id").isNotNull() & F.col("age").isNotNull()).collect():
        ages[r.district_id].append(r.age)
    assert set(got) == set(ages)
    for d, a in ages.items():
        p50, p90 = np.percentile(a, [50, 90], method="inverted_cdf")
        assert got[d] == (len(a), int(p50), int(p90)), d


def _id_checks(nid: str, birth: dt.date | None, sex: str | None):
    day, month, yy = int(nid[6:8]), int(nid[8:10]), int(nid[10:12])
    real_day = day - 40 if day > 40 else day
    try:
        # 2000 + yy is a leap year exactly when some year ending in yy is one.
        dt.date(2000 + yy, month, real_day)
        ok = True
    except ValueError:
        ok = False
    sex_ok = None if sex is None else ((day > 40) == (sex == "2"))
    birth_ok = None if birth is None else (real_day, month, yy) == (birth.day, birth.month, birth.year % 100)
    return ok, sex_ok, birth_ok


def test_national_id_checks_match_python(spark, small_dir):
    got = {(r.source, r.row_idx): (r.id_date_ok, r.sex_agrees, r.birth_agrees) for r in register.validate_national_ids(spark, small_dir).collect()}
    rows = register.register_rows(spark, small_dir).select(
        "source",
        "row_idx",
        text.national_id("nik").alias("nid"),
        dates.parse_birth_date("birth_date_text").alias("b"),
        text.sex_code("sex_text").alias("sex"),
    )
    want = {
        (r.source, r.row_idx): _id_checks(r.nid, r.b, r.sex)
        for r in rows.collect()
        if r.nid is not None and len(r.nid) == 16
    }
    assert got == want


def test_imputed_ages_never_change_observations(spark, small_dir):
    rows = estimates.impute_from_ranges(spark, small_dir, seed=17, lo=10, hi=50).collect()
    again = {(r.source, r.row_idx): r.age_est for r in estimates.impute_from_ranges(spark, small_dir, seed=17, lo=10, hi=50).collect()}
    for r in rows:
        if r.age_years is not None:
            assert (r.age_est, r.age_imputed) == (r.age_years, False)
        else:
            assert r.age_imputed and 10 <= r.age_est <= 50
        assert again[(r.source, r.row_idx)] == r.age_est


def test_synthetic_roster_is_obviously_synthetic(spark, small_dir):
    rows = estimates.synthetic_roster(spark, small_dir).collect()
    assert len(rows) == register.register_rows(spark, small_dir).count()
    for r in rows:
        assert r.national_id == "0" * 16 and r.name == f"Peserta-{r.row_idx}"
        assert r.sex_code in ("1", "2") and 45 <= r.weight_kg <= 85 and 145 <= r.height_cm <= 185
        assert r.phone.startswith("0800") and 10 <= len(r.phone) <= 12
        assert r.visit_date.year == 2025


def test_sex_estimates_fill_only_missing_codes(spark, small_dir):
    rows = estimates.infer_sex_from_name(spark, small_dir, min_support=3, min_confidence=0.8).collect()
    assert len({(r.source, r.row_idx) for r in rows}) == len(rows)
    for r in rows:
        if r.sex_code is not None:
            assert (r.sex_est, r.sex_imputed, r.confidence) == (r.sex_code, False, None)
        elif r.sex_imputed:
            assert r.sex_est in ("1", "2") and r.confidence >= 0.8
        else:
            assert r.sex_est is None


def test_source_quality_report_agrees_with_the_canonical_roster(spark, odd_dir):
    got = {r.source: tuple(r)[1:] for r in register.source_quality_report(spark, odd_dir).collect()}
    want = defaultdict(lambda: [0] * 7)
    for r in register.canonical_roster(spark, odd_dir).collect():
        w = want[r.source]
        w[0] += 1
        w[1] += r.national_id is not None and len(r.national_id) == 16
        w[2] += r.name is not None
        w[3] += r.visit_date is not None
        w[4] += r.birth_date is not None
        w[5] += r.weight_kg is not None and r.height_cm is not None and r.weight_kg >= 20 and r.height_cm >= 100
        w[6] += r.village_id is not None
    assert got == {s: tuple(v) for s, v in want.items()}
