"""Golden cases for the column expressions: one input, one expected value each.

Names, IDs and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text


def values(spark, fn, inputs, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(inputs)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_name(spark):
    got = values(spark, text.normalize_name, ["  budi\tsantoso\n", None, "nan", "NaN ", " Siti ", "   "])
    assert got == ["BUDI SANTOSO", None, None, None, "SITI", None]


def test_national_id_keeps_every_digit(spark):
    got = values(spark, text.national_id, ["'9999-0000 0000.0001", "1234567890123456.0", "0012345678901234", "nan", None, "-"])
    assert got == ["9999000000000001", "1234567890123456", "0012345678901234", None, None, None]


def test_is_16_digits(spark):
    assert values(spark, text.is_16_digits, ["1234567890123456", "123456789012345", None]) == [True, False, None]


def test_clean_phone(spark):
    assert values(spark, text.clean_phone, ["+62 (000) 12-34", "0812-000", "-", None]) == ["+620001234", "0812000", None, None]
    intl = values(spark, lambda c: text.clean_phone(c, international=True), ["0812 000"])
    assert intl == ["+62812000"]


@pytest.mark.parametrize(
    "spelling,code",
    [
        ("perempuan", "2"),
        ("Pria", "1"),
        (" L ", "1"),
        ("LAKI - LAKI", "1"),
        ("laki2", "1"),
        ("W", "2"),
        ("2", "2"),
        ("X", None),
        ("", None),
        (None, None),
    ],
)
def test_sex_code(spark, spelling, code):
    assert values(spark, text.sex_code, [spelling]) == [code]


def test_sex_from_marks(spark):
    df = spark.createDataFrame([("v", "v"), ("v", None), (None, "v"), (None, " ")], "l string, p string")
    got = [r[0] for r in df.select(text.sex_from_marks("l", "p")).collect()]
    assert got == ["2", "1", "2", None]


def test_scrub_and_escape(spark):
    assert values(spark, text.scrub_control, ["a\r\nb", "x\ty"]) == ["a  b", "x y"]
    assert values(spark, text.escape_formula, ["=1+1", "+1", " =SUM(A1)", None]) == ["'=1+1", "+1", "' =SUM(A1)", None]


def test_vitals_from_exam_text(spark):
    cases = [
        ("BB: 55,5 kg TB: 160 cm, batuk", 55.5, 160.0),
        ("b b 60 t b : 170", 60.0, 170.0),
        ("BB55 TB=160", None, None),
        ("bb;55  tb;160", 55.0, 160.0),
        ("BB: 55,5, TB: 160", 55.5, 160.0),
        (None, None, None),
    ]
    w = values(spark, numeric.extract_weight, [c[0] for c in cases])
    h = values(spark, numeric.extract_height, [c[0] for c in cases])
    assert w == [c[1] for c in cases]
    assert h == [c[2] for c in cases]


def test_residual_notes(spark):
    assert values(spark, numeric.residual_exam_text, ["BB: 55,5 kg TB: 160 cm, batuk", "BB 50 TB 150"]) == ["batuk", None]


def test_first_integer(spark):
    assert values(spark, numeric.first_integer, ["45 thn 3 bln", "-", "0", "8 bulan", None]) == [45, None, None, 8, None]


def test_parse_decimal(spark):
    assert values(spark, numeric.parse_decimal, ["55,5", "3", "1.234,5", "60.", "abc"]) == [55.5, 3.0, None, 60.0, None]


def test_bmi_rounds_half_to_even(spark):
    df = spark.createDataFrame([(55.0, 160.0), (81.0, 200.0), (50.0, 0.0), (None, 160.0)], "w double, h double")
    assert [r[0] for r in df.select(numeric.bmi("w", "h")).collect()] == [21.5, 20.2, None, None]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2018-02-24", dt.date(2018, 2, 24)),
        ("08/04/2014", dt.date(2014, 4, 8)),
        ("Medan, 12/06/2010", dt.date(2010, 6, 12)),
        ("DELITUA, 29 MEI 2019", dt.date(2019, 5, 29)),
        ("17 AGUSTUS 2015", dt.date(2015, 8, 17)),
        ("3 Ags 2001", dt.date(2001, 8, 3)),
        ("31/02/2020", None),
        ("12 FOO 2019", None),
        ("junk", None),
        (None, None),
    ],
)
def test_parse_birth_date(spark, raw, expected):
    assert values(spark, dates.parse_birth_date, [raw]) == [expected]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-03-05 10:11:12", dt.date(2024, 3, 5)),
        ("5/3/2024", dt.date(2024, 3, 5)),
        ("05-03-2024", dt.date(2024, 3, 5)),
        ("31/02/2024", None),
        ("2024-13-01", None),
        ("x", None),
    ],
)
def test_parse_visit_date(spark, raw, expected):
    assert values(spark, dates.parse_visit_date, [raw]) == [expected]


def test_exact_age(spark):
    df = spark.createDataFrame(
        [
            (dt.date(2000, 10, 10), dt.date(2025, 10, 10)),
            (dt.date(2000, 10, 11), dt.date(2025, 10, 10)),
            (dt.date(2000, 2, 29), dt.date(2025, 2, 28)),
        ],
        "b date, a date",
    )
    got = [(r.age.years, r.age.months) for r in df.select(dates.exact_age("b", "a").alias("age")).collect()]
    assert got == [(25, 0), (24, 11), (24, 11)]


def test_format_date(spark):
    assert values(spark, dates.format_date, [dt.date(2020, 1, 2), None], "date") == ["2020-01-02", None]
    assert values(spark, lambda c: dates.format_date(c, day_first=True), [dt.date(2020, 1, 2)], "date") == ["02-01-2020"]


def test_seeded_draws_are_stable_and_in_range(spark):
    df = spark.range(2000).withColumn("x", numeric.seeded_int(7, 10, 50, "id"))
    a = [r.x for r in df.orderBy("id").collect()]
    b = [r.x for r in df.repartition(5).orderBy("id").collect()]
    assert a == b
    assert min(a) == 10 and max(a) == 50


def test_month_name_date_after_another_word(spark):
    row = spark.createDataFrame([("No 12 Gang 1990 3 MEI 2001",)], "t string").select(dates.parse_birth_date("t").alias("d")).first()
    assert str(row.d) == "2001-05-03"


def test_impossible_dates_are_null(spark):
    parts = [(2024, 2, 29), (2023, 2, 29), (5, 1, 9), (0, 1, 1), (10000, 1, 1), (2024, 0, 1), (2024, None, 1), (2024, 1, 0)]
    rows = spark.createDataFrame(parts, "y int, m int, d int").select(dates.safe_date(F.col("y"), F.col("m"), F.col("d")).alias("x")).collect()
    assert [str(r.x) for r in rows] == ["2024-02-29", "None", "0005-01-09", *["None"] * 5]
