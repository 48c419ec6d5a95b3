"""Uploaded workbook files: what each kind of cell means, columns in any order, and files that come back damaged.

All people, IDs and files are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import io
import zipfile
from collections import defaultdict

import pytest

from rollbook.operators import lookup
from rollbook.plans import register, workbook_files
from rollbook.sinks import files

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STYLES = (
    f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode="0.0&quot; days&quot;"/>'
    '</numFmts><cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="22"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)
STRINGS = f"<sst {MAIN}><si><r><t>99</t></r><r><t> 52</t></r><rPh><t>reading</t></rPh></si><si><t></t></si></sst>"


def book(cells: str, settings: str = "") -> bytes:
    """A workbook whose only row holds ``cells``."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {rel}>{settings}<sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/worksheets/s.xml", f'<worksheet {MAIN}><sheetData><row r="1">{cells}<c r="Z1"><v>7</v></c></row></sheetData></worksheet>')
    return out.getvalue()


LABELS = ["NIK", "Nama Pasien", "UMUR", "Jenis Kelamin", "Tanggal", "HASIL PEMERIKSAAN", "Desa"]
PERSON = ["0012345678901234", " budi\n", "45 thn", "L", "15/03/2023", "BB: 60,5 TB: 170", "UJUNG"]


def uploads(spark, folder, contents: dict) -> str:
    spark.createDataFrame(list(contents.items()), "source string, content binary").write.mode("overwrite").parquet(f"{folder}/workbook_files.parquet")
    spark.createDataFrame([(0, "41", "Satu", "4101", "Ujung")], "entry_idx long, district_id string, district_name string, village_id string, village_name string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/village_codes.parquet")
    spark.createDataFrame([("ujng", "ujung")], "alias string, village_name string").write.mode("overwrite").parquet(f"{folder}/village_aliases.parquet")
    return folder


def test_visits_that_several_files_report(spark, odd_dir):
    groups = defaultdict(list)
    for r in register.clean_roster(spark, odd_dir).collect():
        if r.national_id and len(r.national_id) == 16 and r.visit_date:
            groups[r.national_id, r.visit_date].append(r)
    want = {
        (*key, len({r.source for r in rows}), len(rows), tuple(sorted({r.name for r in rows if r.name})), tuple(sorted({r.village_id for r in rows})))
        for key, rows in groups.items()
        if len({r.source for r in rows}) > 1
    }
    got = register.visits_in_several_files(spark, odd_dir).collect()
    assert {(*r[:4], tuple(r.names), tuple(r.villages)) for r in got} == want and want


def test_small_villages_are_counted_exactly(spark, odd_dir):
    persons = defaultdict(set)
    for r in register.clean_roster(spark, odd_dir).where("national_id is not null").collect():
        persons[r.village_id].add(r.national_id)
    for r in register.approx_distinct_persons_per_village(spark, odd_dir).collect():
        exact = len(persons[r.village_id])
        assert r.persons == exact if exact <= 100 else abs(r.persons - exact) <= 0.05 * exact


def test_a_source_without_rows_loses_its_old_ones(spark, scratch):
    rows = spark.createDataFrame([("a", 0, None), ("b", 0, None), ("c", 0, None)], "source string, row_idx bigint, reject_reason string")
    files.write_checked_rows(rows, scratch, rows)
    clean = files.write_checked_rows(rows.where("source = 'a'"), scratch, rows.where("source != 'c'"))
    assert {r.source for r in clean.collect()} == {"a", "c"}
    counts = {r.source: (r.rows_read, r.kept, r.rejected) for r in spark.read.parquet(f"{scratch}/counts").collect()}
    assert counts == {"a": (1, 1, 0), "b": (0, 0, 0), "c": (1, 1, 0)}


def test_the_written_district_decides_between_villages_of_one_name(spark):
    schema = "entry_idx long, district_id string, district_name string, village_id string, village_name string"
    entries = [(0, "1", "Satu", "11", " ujung "), (1, "2", "Dua", "21", "Ujung"), (2, "2", "Dua", "22", "UJUNG"), (3, "1", "Satu", "12", "Timur"), (4, "3", "Tiga", "", "Timur")]
    aliases = spark.createDataFrame([("ujng", "ujung")], "alias string, village_name string")
    rows = [("ujung", "1"), ("UJNG", "2"), ("Ujung", "3"), ("ujung", None), ("timur", None), ("barat", "1")]
    found = lookup.lookup_within(spark.createDataFrame(rows, "v string, d string"), "v", "d", spark.createDataFrame(entries, schema), aliases)
    assert {(r.v, r.d): (r.state, r.village_id, r.district_id, r.districts) for r in found.collect()} == {
        ("ujung", "1"): ("matched", "11", "1", ["1", "2"]),
        ("UJNG", "2"): ("matched", "22", "2", ["1", "2"]),
        ("Ujung", "3"): ("other_district", None, None, ["1", "2"]),
        ("ujung", None): ("ambiguous", None, None, ["1", "2"]),
        ("timur", None): ("matched", "12", "1", ["1"]),
        ("barat", "1"): ("unknown", None, None, []),
    }
