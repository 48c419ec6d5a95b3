"""The sheet cleaner on small built workbooks of every layout, and its bookkeeping on the odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rollbook.plans import sheet_cleaning
from rollbook.sources.tables import SCHEMAS

# All names, IDs and places below are made up for the test.


def sheet(source, rows, sheet_idx=0, name="S1"):
    return [(source, sheet_idx, name, i, cells, None) for i, cells in enumerate(rows)]


FIXED = sheet(
    "up/p1/school_fixed/a.xlsx",
    [["DAFTAR"], [], [], [], [],
     ["NO", "NAMA SISWA", "NIK", "JK", "TGL LAHIR", "ALAMAT"],
     ["1", " ani  ", "1234567890123456.0", "Perempuan", "Kota, 23/03/1969", "JL. A\tNO. 1"],
     [None, None, None, None, None, None],
     ["NO", "NAMA SISWA", "NIK", "JK", "TGL LAHIR", "ALAMAT"],
     ["2", "BUDI", "'2234567890123456", "l", "29 MEI 2019", None]],
)
FIXED_NO_ID = sheet(
    "up/p1/school_fixed/b.xlsx",
    [[], [], [], [], [], ["NO", "NAMA", "JK", "TGL LAHIR"], ["1", "CICI", "P", "01/01/2000"]],
)
FLOATING = sheet(
    "up/p1/school_floating/c.xlsx",
    [["REKAP"], [None], ["REKAP"], ["NAMA", "NIK", "TANGGAL LAHIR", "JK"], ["DEDI", "3234567890123456", "1990-02-03", "PRIA"]],
)
MERGED = sheet(
    "up/p1/school_merged/d.xlsx",
    [["DAFTAR"], [None], [None], [None], [None], [None], [None],
     ["NO", "NAMA", "NIK", "TEMPAT/", "JENIS", None, "NO"],
     [None, "PESERTA", None, "TGL LAHIR", "KELAMIN", None, "HP"],
     [None, None, None, None, "L", "P", None],
     [None, None, None, None, None, None, None],
     ["1", "2", "3", "4", "5", "6", "7"],
     ["1", "EKA", "4234567890123456", "Kota, 15/03/2005", "v", None, "0812-345"],
     ["2", "FANI", "5234567890123456", "02/02/2002", None, "v", None]],
)
TWO_LEVEL = sheet(
    "up/p1/school_two_level/e.xlsx",
    [["DAFTAR"], [], [], [],
     ["IDENTITAS", None, None, "KELAHIRAN", None, "Unnamed: 5"],
     ["NO", "NAMA", "NIK", "TEMPAT", "TANGGAL", "KET"],
     ["1", "GITA", "6234567890123456", "Kota", "31/02/1993", None]],
)
ID_FIRST_ROW = ["7234567890123456", "HANI", "45 thn"] + [None] * 9 + ["P", "timur", None, None, "batuk", "BB: 50,5 kg TB: 150 cm"]
ID_FIRST = sheet(
    "up/p1/register_id_first/f.xlsx",
    [["NIK", "NAMA", "UMUR"] + [None] * 9 + ["L/P", "DESA", None, None, "KET", "O"],
     ID_FIRST_ROW,
     ["8234567890123456", "IWAN", "x"] + [None] * 9 + ["L", "nowhere", None, None, None, None]],
)
# A file with an all-digit age keeps only such rows: ORI ("x") is dropped.
ID_FIRST_AGED = sheet(
    "up/p1/register_id_first/f2.xlsx",
    [["1334567890123456", "NUR", "30"] + [None] * 9 + ["W", "Ujung"],
     ["1434567890123456", "ORI", "x"] + [None] * 9 + ["L", "Ujung"]],
)
MINIMAL = sheet(
    "up/p1/register_minimal/g.xlsx",
    [["1", "9234567890123456", None, "JONO", None, None, "1980-05-06"]],
)
UNREADABLE = [("up/p1/school_fixed/z.xlsx", 0, "S1", 0, None, "unreadable sheet: BadZipFile")]
NO_PROGRAM = sheet("up/p1/misc/h.xlsx", [["NAMA", "NIK", "TGL LAHIR"], ["KIKI", "1", "01/01/2001"]])

CONFIG = [
    ("school_fixed", "school_fixed", 5, 6, "1", "71", "7104", "12", "5", "2", "1", "4121", "41212001"),
    ("school_floating", "school_floating", None, None, "1", "71", "7104", "12", "5", "2", "1", "4121", "41212001"),
    ("school_merged", "school_merged", 7, 12, "1", "71", "7104", "12", "5", "2", "1", "4121", "41212001"),
    ("school_two_level", "school_two_level", 4, 6, "1", "71", "7104", "12", "5", "2", "1", None, None),
    ("register_id_first", "register_id_first", None, 0, "2", "71", "7104", "12", "5", "2", "1", None, None),
    ("register_minimal", "register_minimal", None, 0, "2", "71", "7104", "12", "5", "2", "1", "4177", "41772001"),
]
VILLAGES = [
    (0, "4121", "Lanbugen", "41212001", "Sekolah"),
    (1, "4177", "Musum", "41772001", "Ujung"),
    (2, "4177", "Musum", "41772002", " TIMUR RAYA "),
]
ALIASES = [("timur", "timur raya")]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("sheets"))
    cells = FIXED + FIXED_NO_ID + FLOATING + MERGED + TWO_LEVEL + ID_FIRST + ID_FIRST_AGED + MINIMAL + UNREADABLE + NO_PROGRAM
    tables = {
        "sheet_cells": cells,
        "program_config": CONFIG,
        "village_codes": VILLAGES,
        "village_aliases": ALIASES,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(root, f"{name}.parquet"))
    out = os.path.join(root, "out")
    clean = sheet_cleaning.clean_sheet_rosters(spark, root, out)
    return root, out, {(r.source.split("/")[-1], r.row_idx): r for r in clean.collect()}


def test_every_layout_is_bound_and_cleaned(built):
    _, _, got = built
    assert set(got) == {
        ("a.xlsx", 6),
        ("a.xlsx", 9),
        ("c.xlsx", 4),
        ("d.xlsx", 12),
        ("d.xlsx", 13),
        ("f.xlsx", 1),
        ("f2.xlsx", 0),
        ("g.xlsx", 0),
    }
    a = got[("a.xlsx", 6)]
    assert (a.national_id, a.name, a.sex_code, a.birth_date) == ("1234567890123456", "ANI", "2", dt.date(1969, 3, 23))
    assert a.address == "JL. A NO. 1"
    assert (a.village_id, a.district_id, a.district_name, a.village_from) == ("41212001", "4121", "Lanbugen", "program_default")
    b = got[("a.xlsx", 9)]
    assert (b.national_id, b.sex_code, b.birth_date) == ("2234567890123456", "1", dt.date(2019, 5, 29))
    d = got[("c.xlsx", 4)]
    assert (d.name, d.sex_code, d.birth_date) == ("DEDI", "1", dt.date(1990, 2, 3))
    e, f = got[("d.xlsx", 12)], got[("d.xlsx", 13)]
    assert (e.name, e.sex_code, e.birth_date, e.phone) == ("EKA", "1", dt.date(2005, 3, 15), "0812345")
    assert (f.name, f.sex_code, f.birth_date, f.phone) == ("FANI", "2", dt.date(2002, 2, 2), None)
    h = got[("f.xlsx", 1)]
    assert (h.national_id, h.name, h.age_years, h.sex_code) == ("7234567890123456", "HANI", 45, "2")
    assert (h.weight_kg, h.height_cm, h.notes) == (50.5, 150.0, "batuk")
    assert (h.village_id, h.district_id, h.village_from) == ("41772002", "4177", "lookup")
    n = got[("f2.xlsx", 0)]
    assert (n.name, n.age_years, n.sex_code, n.village_id) == ("NUR", 30, "2", "41772001")
    j = got[("g.xlsx", 0)]
    assert (j.name, j.birth_date, j.village_id, j.district_name) == ("JONO", dt.date(1980, 5, 6), "41772001", "Musum")


def test_rejects_and_skipped_sheets(spark, built):
    _, out, _ = built
    rejected = {(r.source.split("/")[2], r.row_idx, r.reject_reason) for r in spark.read.parquet(f"{out}/rows").where("reject_reason IS NOT NULL").collect()}
    # The two-level program has no default village; IWAN's village matches none.  No age in
    # IWAN's file is all digits, so the age filter keeps both of its rows.
    assert rejected == {("school_two_level", 6, "no_village"), ("register_id_first", 2, "unresolved_village")}
    skipped = {(r.source.split("/")[2], r.skip_reason) for r in spark.read.parquet(f"{out}/skipped_sheets").collect()}
    assert skipped == {("school_fixed", "missing_columns"), ("school_fixed", "unreadable"), ("misc", "no_program")}
    missing = spark.read.parquet(f"{out}/skipped_sheets").where(F.col("skip_reason") == "missing_columns").first().missing
    assert missing == ["nik"]


def test_counts_reconcile_with_outputs(spark, built):
    _, out, got = built
    counts = spark.read.parquet(f"{out}/counts")
    total = counts.agg(F.sum("rows_read"), F.sum("kept"), F.sum("rejected")).first()
    n_rejected = spark.read.parquet(f"{out}/rows").where("reject_reason IS NOT NULL").count()
    assert (total[0], total[1], total[2]) == (len(got) + n_rejected, len(got), n_rejected)


def test_odd_tables_keep_every_row_accounted(spark, odd_dir, tmp_path):
    out = str(tmp_path / "out")
    clean = sheet_cleaning.clean_sheet_rosters(spark, odd_dir, out)
    kept = clean.count()
    rejected = spark.read.schema("source string, reject_reason string").parquet(f"{out}/rows").where("reject_reason IS NOT NULL").count()
    read = spark.read.schema("source string, rows_read bigint").parquet(f"{out}/counts").agg(F.sum("rows_read")).first()[0] or 0
    assert kept + rejected == read
    assert clean.select("source", "sheet_idx", "row_idx").distinct().count() == kept


def test_summary_accounts_for_every_sheet_and_row(spark, built):
    root, out, got = built
    summary = {(r.program, r.status): (r.sheets, r.data_rows, r.located_rows) for r in sheet_cleaning.sheet_cleaning_summary(spark, root).collect()}
    n_rejected = spark.read.parquet(f"{out}/rows").where("reject_reason IS NOT NULL").count()
    assert sum(v[1] for v in summary.values()) == len(got) + n_rejected
    assert sum(v[2] for v in summary.values()) == len(got)
    assert summary[("school_fixed", "missing_columns")] == (1, 0, 0)
    assert summary[("school_fixed", "unreadable")] == (1, 0, 0)
    assert summary[(None, "no_program")] == (1, 0, 0)
    assert summary[("school_two_level", "cleaned")] == (1, 1, 0)
    assert summary[("register_id_first", "cleaned")] == (2, 3, 2)
