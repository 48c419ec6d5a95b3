"""Learned column binding: which roster field an unmatched header label denotes.

The label rules bind most columns, but sheets also carry free labels the rules
do not know (``GENDER`` where the rules expect ``JK``).  The columns the rules
do bind are a labelled sample of what each field's cells look like, so the job
learns a multinomial naive Bayes model of cell content per field and applies it
to the unbound columns of sheets that lack a field.

A cell contributes two features: its *shape* (digit runs by length, letter runs
by length, punctuation kept, e.g. ``31/02/1981`` is ``d/d/y``) and, for short
values, the value itself (``L``, ``PEREMPUAN``).  Columns of fully bound sheets
that no rule binds form an ``other`` class, so a column that looks like none of
the fields stays unbound.  Every step is an aggregation or a join over
per-column feature counts; no column or sheet is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import text
from rollbook.operators import layout as L
from rollbook.operators.joins import small_side
from rollbook.session import cut_lineage
from rollbook.sources.tables import read_table

SHEET = L.SHEET
OTHER = "other"
FIELDS = tuple(L.FIELD_RULES)
# Values at most this long are features in their own right, besides their shape.
SHORT_VALUE = 12


def cell_shape(c: Column) -> Column:
    """Shape of a cell: digit runs as '#' (5+), 'y' (3-4) or 'd' (1-2), letter runs as
    'w' (2+) or 'c' (1), white space collapsed, punctuation kept."""
    u = F.upper(text.strip(c))
    s = F.regexp_replace(u, "[0-9]{5,}", "#")
    s = F.regexp_replace(s, "[0-9]{3,4}", "y")
    s = F.regexp_replace(s, "[0-9]{1,2}", "d")
    s = F.regexp_replace(s, "[A-Z]{2,}", "w")
    s = F.regexp_replace(s, "[A-Z]", "c")
    return text.collapse_spaces(s)


def cell_features(c: Column) -> Column:
    """Features of one cell: its shape and, when short, its upper-cased value (none for blanks)."""
    u = F.upper(text.strip(c))
    feats = F.array(
        F.concat(F.lit("s:"), cell_shape(c)),
        F.when(F.length(u) <= SHORT_VALUE, F.concat(F.lit("v:"), u)),
    )
    return F.when(~text.is_blank(c), F.filter(feats, lambda x: x.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )


def sheet_layouts(cells: DataFrame) -> DataFrame:
    """Detected header and rule-bound field positions per readable sheet."""
    return L.bind_fields(L.detect_header(cells)).where(F.col("headers").isNotNull())


def column_labels(layouts: DataFrame) -> DataFrame:
    """One row per header column: ``source, sheet_idx, pos, label, role`` where ``role`` is the
    field a rule binds to the column, ``other`` for unbound columns of fully bound sheets,
    and NULL for unbound columns of sheets lacking a field."""
    bound = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_pos").alias("pos")) for f in FIELDS])
    complete = F.size(F.filter(bound, lambda b: b["pos"].isNull())) == 0
    cols = layouts.select(
        *SHEET, bound.alias("_bound"), complete.alias("complete"), F.posexplode("headers").alias("_p", "label")
    ).withColumn("pos", (F.col("_p") + 1).cast("int"))
    role = F.filter("_bound", lambda b: b["pos"] == F.col("pos"))
    return cols.select(
        *SHEET,
        "pos",
        "label",
        F.coalesce(F.get(role, 0)["field"], F.when(F.col("complete"), F.lit(OTHER))).alias("role"),
        F.filter("_bound", lambda b: b["pos"].isNull()).alias("_missing"),
    ).withColumn("missing", F.transform("_missing", lambda b: b["field"])).drop("_missing")


def column_features(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Feature counts of every column's data cells: ``source, sheet_idx, pos, feature, n``.

    ``layouts`` holds readable sheets only, so the join keeps only their rows.

    Each data cell is visited once; the counts are combined map-side, so the
    shuffle carries at most one row per distinct (column, feature) per task.
    """
    rows = cells.where(F.col("error").isNull()).join(small_side(layouts.select(*SHEET, "header_row")), SHEET)
    data = rows.where(F.col("row_idx") > F.col("header_row"))
    exploded = data.select(*SHEET, F.posexplode("cells").alias("_p", "_cell")).select(
        *SHEET, (F.col("_p") + 1).cast("int").alias("pos"), F.explode(cell_features(F.col("_cell"))).alias("feature")
    )
    return exploded.groupBy(*SHEET, "pos", "feature").agg(F.count(F.lit(1)).alias("n"))


def train(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(model, priors): Laplace-smoothed ``log P(feature | class)`` and ``log P(class)``.

    ``model`` has ``role, feature, logp`` plus each class's ``unseen`` log-probability
    for features it never showed; ``priors`` has ``role, log_prior, unseen``.
    """
    labelled = labels.where(F.col("role").isNotNull()).select(*SHEET, "pos", "role")
    counts = features.join(labelled, [*SHEET, "pos"]).groupBy("role", "feature").agg(F.sum("n").alias("n"))
    vocabulary = counts.select("feature").distinct().count()
    totals = counts.groupBy("role").agg(F.sum("n").alias("total"))
    n_cols = labelled.groupBy("role").agg(F.count(F.lit(1)).alias("cols"))
    all_cols = labelled.count()
    priors = totals.join(n_cols, "role").select(
        "role",
        F.log(F.col("cols") / F.lit(all_cols)).alias("log_prior"),
        (-F.log(F.col("total") + F.lit(vocabulary))).alias("unseen"),
    )
    model = counts.join(totals, "role").select(
        "role", "feature", (F.log(F.col("n") + 1) - F.log(F.col("total") + F.lit(vocabulary))).alias("logp")
    )
    return model, priors


def classify(features: DataFrame, model: DataFrame, priors: DataFrame) -> DataFrame:
    """Class probabilities of each column: ``source, sheet_idx, pos, role, probability, cells``.

    The score of a class is its log prior plus the mean per-cell-feature log
    likelihood, so long columns are not over-confident; probabilities are the
    softmax of the scores over the classes.  A feature a class never showed
    scores that class's ``unseen`` value, so only features the model knows are
    joined: ``sum(n * logp) = unseen * N + sum over known features of n * (logp - unseen)``.
    """
    column = [*SHEET, "pos"]
    known = features.join(small_side(model), "feature").join(F.broadcast(priors.select("role", "unseen")), "role")
    partial = known.groupBy(*column, "role").agg(
        F.sum(F.col("n") * (F.col("logp") - F.col("unseen"))).alias("_known")
    )
    totals = features.groupBy(*column).agg(F.sum("n").alias("cells"))
    classes = F.array(*[F.lit(c) for c in (*FIELDS, OTHER)])
    per_class = (
        totals.select(*column, "cells", F.explode(classes).alias("role"))
        .join(F.broadcast(priors), "role")
        .join(partial, [*column, "role"], "left")
    )
    score = F.col("log_prior") + F.col("unseen") + F.coalesce(F.col("_known"), F.lit(0.0)) / F.col("cells")
    col = Window.partitionBy(*column)
    scored = per_class.select(*column, "role", "cells", score.alias("_score"))
    expd = F.exp(F.col("_score") - F.max("_score").over(col))
    return scored.select(*column, "role", (expd / F.sum(expd).over(col)).alias("probability"), "cells")


def learned_bindings(columns: DataFrame, probabilities: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """For each field a sheet lacks, the unbound column most likely to hold it.

    A column is a candidate for a field only when that field is its most likely
    class and its probability reaches ``min_probability``; of several candidates
    the most probable (then leftmost) wins.
    """
    col = Window.partitionBy(*SHEET, "pos").orderBy(F.col("probability").desc(), F.col("role"))
    best = probabilities.withColumn("_r", F.row_number().over(col)).where(F.col("_r") == 1).drop("_r")
    open_cols = columns.where(F.col("role").isNull()).select(*SHEET, "pos", "label", F.explode("missing").alias("field"))
    cand = open_cols.join(best, [*SHEET, "pos"]).where(
        (F.col("role") == F.col("field")) & (F.col("probability") >= min_probability)
    )
    per_field = Window.partitionBy(*SHEET, "field").orderBy(F.col("probability").desc(), F.col("pos"))
    return (
        cand.withColumn("_r", F.row_number().over(per_field))
        .where(F.col("_r") == 1)
        .select(*SHEET, "field", "pos", "label", "probability", "cells")
    )


def learn_header_field_roles(spark: SparkSession, root: str, min_probability: float = 0.5) -> DataFrame:
    """Bind the unmatched header labels of sheets lacking a field, learned from the bound ones.

    Returns ``source, sheet_idx, field, pos, label, probability, cells``: one row
    per (sheet, missing field) that a column could be bound to.
    """
    cells = read_table(spark, root, "sheet_cells")
    # Both tables are small (one row per sheet, one per column and feature) and are
    # read several times, so each is computed once and staged.
    layouts = cut_lineage(sheet_layouts(cells))
    columns = column_labels(layouts)
    features = cut_lineage(column_features(cells, layouts))
    model, priors = train(features, columns)
    open_features = features.join(columns.where(F.col("role").isNull()).select(*SHEET, "pos"), [*SHEET, "pos"], "left_semi")
    return learned_bindings(columns, classify(open_features, model, priors), min_probability)
