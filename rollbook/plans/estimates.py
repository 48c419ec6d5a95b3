"""Estimates and synthetic rows, always kept apart from observations.

Every estimate goes to its own ``*_est`` column with an ``*_imputed`` flag; the
observed column is never changed.  Seeded values come from a hash of the seed
and the row key, so they are identical on every run and under any partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.operators.joins import small_side
from rollbook.plans import register
from rollbook.sources.tables import read_table

# Default weight (kg) and height (cm) by sex code; other or unknown codes use FALLBACK_VITALS.
VITALS_BY_SEX = {"1": (55.0, 160.0)}
FALLBACK_VITALS = (65.0, 170.0)


def estimate_birth_dates(spark: SparkSession, root: str, as_of: _dt.date = register.DEFAULT_AS_OF) -> DataFrame:
    """Observed birth date, else 1 July of (as-of year - age) when the age is 1-150, flagged."""
    rows = register.register_rows(spark, root).select(
        "source",
        "row_idx",
        dates.parse_birth_date("birth_date_text").alias("birth_date"),
        numeric.first_integer("age_text").alias("_age"),
    )
    guess = F.when(F.col("_age").between(1, 150), F.make_date(F.lit(as_of.year) - F.col("_age"), F.lit(7), F.lit(1)))
    est = F.coalesce(F.col("birth_date"), guess)
    return rows.select(
        "source",
        "row_idx",
        "birth_date",
        est.alias("birth_date_est"),
        (F.col("birth_date").isNull() & est.isNotNull()).alias("birth_date_imputed"),
    )


def impute_vitals_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Missing weight/height (height 0 counts as missing) filled with a per-sex constant, flagged."""
    rows = register.register_rows(spark, root).select(
        "source",
        "row_idx",
        numeric.extract_weight("exam_text").alias("weight_kg"),
        numeric.extract_height("exam_text").alias("height_cm"),
        text.sex_code("sex_text").alias("_sex"),
    )
    kg = F.coalesce(
        text.lookup_literal({k: v[0] for k, v in VITALS_BY_SEX.items()}, F.col("_sex")), F.lit(FALLBACK_VITALS[0])
    )
    cm = F.coalesce(
        text.lookup_literal({k: v[1] for k, v in VITALS_BY_SEX.items()}, F.col("_sex")), F.lit(FALLBACK_VITALS[1])
    )
    height_obs = F.when(F.col("height_cm") != 0, F.col("height_cm"))
    return rows.select(
        "source",
        "row_idx",
        "weight_kg",
        "height_cm",
        F.coalesce("weight_kg", kg).alias("weight_est"),
        F.coalesce(height_obs, cm).alias("height_est"),
        F.col("weight_kg").isNull().alias("weight_imputed"),
        height_obs.isNull().alias("height_imputed"),
    )


def impute_from_ranges(spark: SparkSession, root: str, seed: int = 17, lo: int = 10, hi: int = 50) -> DataFrame:
    """Missing age filled with a seeded whole number in [lo, hi] per row, flagged."""
    rows = register.register_rows(spark, root).select(
        "source", "row_idx", numeric.first_integer("age_text").alias("age_years")
    )
    draw = numeric.seeded_int(seed, lo, hi, "source", "row_idx", F.lit("age"))
    return rows.select(
        "source",
        "row_idx",
        "age_years",
        F.coalesce("age_years", draw).alias("age_est"),
        F.col("age_years").isNull().alias("age_imputed"),
    )


def synthetic_roster(spark: SparkSession, root: str, seed: int = 11, year: int = 2025) -> DataFrame:
    """A stand-in roster for tests: one synthetic row per register row, nothing observed reused.

    Names are numbered, IDs are all zeros and phones use the dummy 0800 prefix, so
    no synthetic row can be mistaken for a real person.
    """
    keys = register.register_rows(spark, root).select("source", "row_idx")

    def draw(lo: int, hi: int, field: str):
        return numeric.seeded_int(seed, lo, hi, "source", "row_idx", F.lit(field))

    days = (_dt.date(year + 1, 1, 1) - _dt.date(year, 1, 1)).days
    n_digits = draw(6, 8, "phone_len")
    digits = F.lpad(
        F.pmod(F.xxhash64(F.lit(seed), "source", "row_idx", F.lit("phone")), F.pow(F.lit(10), n_digits).cast("bigint")).cast(
            "string"
        ),
        n_digits,
        "0",
    )
    return keys.select(
        "source",
        "row_idx",
        F.concat(F.lit("Peserta-"), F.col("row_idx").cast("string")).alias("name"),
        F.lit("0" * 16).alias("national_id"),
        draw(1, 2, "sex").cast("string").alias("sex_code"),
        draw(45, 85, "weight").cast("double").alias("weight_kg"),
        draw(145, 185, "height").cast("double").alias("height_cm"),
        F.date_add(F.make_date(F.lit(year), F.lit(1), F.lit(1)), draw(0, days - 1, "visit")).alias("visit_date"),
        F.concat(F.lit("0800"), digits).alias("phone"),
    )


def first_name_token(name_col) -> F.Column:
    """First word of a normalised name, the feature the sex model learns from."""
    return F.element_at(F.split(name_col, " +"), 1)


def sex_name_model(rows: DataFrame, min_support: int = 3) -> DataFrame:
    """Per first-name token: rows with a known sex, and the smoothed share coded female.

    A two-level aggregate (token, code), so a very common token is combined on
    the map side before any shuffle.
    """
    known = rows.where(F.col("sex_code").isNotNull() & F.col("token").isNotNull())
    return (
        known.groupBy("token")
        .agg(F.count(F.lit(1)).alias("support"), F.count_if(F.col("sex_code") == "2").alias("female"))
        .where(F.col("support") >= min_support)
        .select("token", "support", ((F.col("female") + 1) / (F.col("support") + 2)).alias("p_female"))
    )


def infer_sex_from_name(spark: SparkSession, root: str, min_support: int = 3, min_confidence: float = 0.8) -> DataFrame:
    """Estimate missing sex codes from first names learned from rows with a known code.

    Output keeps the observed ``sex_code`` and adds ``sex_est`` (observed, else the
    estimate when the name's token is confident enough), ``sex_imputed`` and the
    estimate's ``confidence``.
    """
    lines = register.data_lines(read_table(spark, root, "visit_register"), ["patient_name", "sex_text"])
    rows = lines.select(
        "source",
        "row_idx",
        text.normalize_name("patient_name").alias("name"),
        text.sex_code("sex_text").alias("sex_code"),
    ).withColumn("token", first_name_token(F.col("name")))
    model = sex_name_model(rows, min_support)
    scored = rows.join(small_side(model), "token", "left")
    guess = F.when(F.col("p_female") >= min_confidence, F.lit("2")).when(
        F.col("p_female") <= 1 - min_confidence, F.lit("1")
    )
    conf = F.when(guess.isNotNull(), F.greatest("p_female", 1 - F.col("p_female")))
    est = F.coalesce("sex_code", guess)
    return scored.select(
        "source",
        "row_idx",
        "name",
        "sex_code",
        est.alias("sex_est"),
        (F.col("sex_code").isNull() & est.isNotNull()).alias("sex_imputed"),
        F.when(F.col("sex_code").isNull(), conf).alias("confidence"),
    )
