"""Numeric expressions: ages, decimals typed with commas, vitals in free text, BMI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import col

# Weight ("BB") and height ("TB") mentions in examination text: the two letters,
# optional spaces between and after them, one ':' (or ';') or space, optional
# spaces, then a run of digits, dots and commas.  Case is ignored.
WEIGHT_PATTERN = r"(?i)B\s*B\s*[:; ]\s*([0-9.,]+)"
HEIGHT_PATTERN = r"(?i)T\s*B\s*[:; ]\s*([0-9.,]+)"
# A whole mention with its optional unit, as removed from the residual notes.
MENTION_PATTERN = r"(?i)B\s*B\s*[:; ]\s*[0-9.,]+(\s*KG)?|T\s*B\s*[:; ]\s*[0-9.,]+(\s*CM)?"


def first_integer(c: Column | str, zero_is_missing: bool = True) -> Column:
    """First run of ASCII digits as an int; NULL when none, too large, or (by default) 0."""
    run = F.regexp_extract(col(c), r"([0-9]+)", 1)
    value = F.when(run != F.lit(""), run.try_cast("int"))
    if zero_is_missing:
        value = F.when(value != F.lit(0), value)
    return value


def parse_decimal(c: Column | str) -> Column:
    """A number typed with a decimal comma: trailing dots and commas dropped, comma to dot.

    Anything that is then not a decimal gives NULL ("1.234,5" is ambiguous and gives NULL).
    """
    run = F.regexp_replace(col(c), r"[.,]+\z", "")
    run = F.translate(run, ",", ".")
    return F.when(run.rlike(r"^[0-9]*\.?[0-9]+\z"), run.try_cast("double"))


def extract_weight(c: Column | str) -> Column:
    """First weight (kg) mentioned in examination text, NULL when absent or unreadable."""
    return parse_decimal(F.regexp_extract(col(c), WEIGHT_PATTERN, 1))


def extract_height(c: Column | str) -> Column:
    """First height (cm) mentioned in examination text, NULL when absent or unreadable."""
    return parse_decimal(F.regexp_extract(col(c), HEIGHT_PATTERN, 1))


def bmi(weight_kg: Column | str, height_cm: Column | str, digits: int | None = 1) -> Column:
    """Body-mass index kg / m^2; rounded half to even when ``digits`` is set.

    NULL when either input is NULL or the height is not positive.
    """
    w, h = col(weight_kg), col(height_cm)
    raw = F.when(h > 0, w / F.pow(h / F.lit(100.0), F.lit(2.0)))
    return raw if digits is None else F.bround(raw, digits)


def residual_exam_text(c: Column | str) -> Column:
    """Examination text without its weight/height mentions, trimmed of separators; NULL if empty."""
    rest = F.regexp_replace(col(c), MENTION_PATTERN, "")
    rest = F.btrim(rest, F.lit(" ,.-\n\t"))
    return F.when(rest != F.lit(""), rest)


def seeded_unit(seed: int, *parts: Column | str) -> Column:
    """A value in [0, 1) that depends only on the seed and the given columns.

    Built from ``xxhash64`` so it is the same on every run and under any partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[col(p) for p in parts])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def seeded_int(seed: int, lo: int, hi: int, *parts: Column | str) -> Column:
    """A whole number in [lo, hi] drawn uniformly per row from a seeded hash of ``parts``."""
    h = F.xxhash64(F.lit(seed), *[col(p) for p in parts])
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")
