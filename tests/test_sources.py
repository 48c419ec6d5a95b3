"""Code-list, hierarchy and file-series readers on files the tests write."""

from __future__ import annotations

import json
import os
from rollbook.sources.code_lists import read_village_table, scan_code_list, scan_village_hierarchy

# All codes, names and people below are made up for the test.


def test_code_lists_keep_file_order_and_skip_non_arrays(spark, scratch):
    folder = os.path.join(scratch, "codes")
    os.makedirs(folder)
    with open(os.path.join(folder, "districts.json"), "w", encoding="utf-8") as f:
        json.dump([{"value": "", "text": ""}, {"value": "4121", "text": "Kota Satu"}, {"value": "4122", "text": "Dua"}], f, indent=2)
    with open(os.path.join(folder, "error.json"), "w", encoding="utf-8") as f:
        f.write("<html>login</html>")
    rows = scan_code_list(spark, folder).orderBy("entry_idx").collect()
    assert [(r.entry_idx, r.code, r.name) for r in rows] == [(0, "", ""), (1, "4121", "Kota Satu"), (2, "4122", "Dua")]
    assert all(r.file.endswith("districts.json") for r in rows)


def test_village_hierarchy_and_its_json_lines(spark, scratch):
    src = os.path.join(scratch, "hier.json")
    entries = [
        {"kecamatan_id": "1", "kecamatan_nama": "Satu", "kelurahan_id": "11", "kelurahan_nama": "Ujung"},
        {"kecamatan_id": "1", "kecamatan_nama": "Satu", "kelurahan_id": "12", "kelurahan_nama": "Timur"},
    ]
    with open(src, "w", encoding="utf-8") as f:
        json.dump(entries, f, indent=2)
    h = scan_village_hierarchy(spark, src)
    assert [(r.entry_idx, r.village_id, r.village_name) for r in h.orderBy("entry_idx").collect()] == [(0, "11", "Ujung"), (1, "12", "Timur")]
    out = os.path.join(scratch, "table")
    h.drop("file", "entry_idx").write.json(out)
    back = read_village_table(spark, out)
    assert sorted(r.village_id for r in back.collect()) == ["11", "12"]
