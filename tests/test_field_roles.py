"""Learned column binding: held-out accuracy on sheets whose columns the rules bind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from rollbook.plans import field_roles as R
from rollbook.sources.tables import read_table


@pytest.fixture(scope="module")
def profiled(spark):
    root = os.path.join(data_root(), "sf0.01")
    cells = read_table(spark, root, "sheet_cells")
    layouts = R.sheet_layouts(cells)
    columns = R.column_labels(layouts).cache()
    features = R.column_features(cells, layouts).cache()
    return columns, features


def test_hidden_bindings_are_recovered(profiled):
    columns, features = profiled
    complete = columns.groupBy(*R.SHEET).agg(F.bool_and(F.col("role").isNotNull()).alias("complete"))
    # A quarter of the fully bound sheets is held out: their columns lose every role and
    # their five fields are all to be found; the model is trained on the other sheets only.
    held = complete.where(F.col("complete") & (F.pmod(F.xxhash64(*R.SHEET), F.lit(4)) == 0)).select(*R.SHEET)
    truth = columns.join(held, R.SHEET).where(F.col("role") != R.OTHER).select(*R.SHEET, F.col("role").alias("field"), "pos")
    train_cols = columns.join(held, R.SHEET, "left_anti")
    model, priors = R.train(features, train_cols)
    hidden = columns.join(held, R.SHEET).select(
        *R.SHEET, "pos", "label", F.lit(None).cast("string").alias("role"),
        F.array(*[F.lit(f) for f in R.FIELDS]).alias("missing"),
    )
    probs = R.classify(features.join(held, R.SHEET, "left_semi"), model, priors)
    found = R.learned_bindings(hidden, probs, min_probability=0.0)
    scored = truth.join(found.select(*R.SHEET, "field", F.col("pos").alias("found_pos")), [*R.SHEET, "field"], "left")
    per_field = {
        r.field: (r.right, r.n)
        for r in scored.groupBy("field")
        .agg(F.count_if(F.col("pos") == F.col("found_pos")).alias("right"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(per_field) == set(R.FIELDS)
    for field, (right, n) in per_field.items():
        assert n >= 5, field
        assert right / n >= 0.9, (field, right, n)


def test_other_columns_stay_unbound(profiled):
    columns, features = profiled
    model, priors = R.train(features, columns)
    others = columns.where(F.col("role") == R.OTHER).select(*R.SHEET, "pos")
    probs = R.classify(features.join(others, [*R.SHEET, "pos"], "left_semi"), model, priors)
    best = probs.groupBy(*R.SHEET, "pos").agg(F.max_by("role", "probability").alias("role"))
    share = best.agg(F.avg((F.col("role") == R.OTHER).cast("double"))).first()[0]
    assert share >= 0.9


def test_learned_gender_column_binds_sex(spark):
    rows = R.learn_header_field_roles(spark, os.path.join(data_root(), "sf0.01")).collect()
    gender = [r for r in rows if (r.label or "").strip().upper() == "GENDER"]
    assert gender and all(r.field == "sex" for r in gender)
    assert all(0.5 <= r.probability <= 1.0 for r in rows)
