"""Uploaded workbook files: scan every sheet, and clean the rosters that they hold.

Each file is read once, inside the task that holds it.  Columns are found by their labels, so
files may order them as they like, and every input column stays with its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.operators import lookup
from rollbook.plans import register
from rollbook.session import cut_lineage, fresh_dir
from rollbook.sinks import files
from rollbook.sources.tables import read_table
from rollbook.sources.workbooks import decode_files

# Programs that also keep visits of people from villages outside the code list.
OPEN_PROGRAMS = ("insured_visits", "examinations")

WORKBOOK_ROSTER_COLUMNS = [
    "source",
    "row_idx",
    "input",
    "national_id",
    "name",
    "age_years",
    "sex_code",
    "visit_date",
    "weight_kg",
    "height_cm",
    "village_id",
    "district_id",
    "kept",
]


def scan_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """One row of cell texts per filled row of every sheet of the uploaded files.

    ``readable`` is false in the one row that stands for a damaged sheet or file.
    """
    rows = decode_files(read_table(spark, root, "workbook_files"))
    return rows.select("source", "sheet_idx", "sheet_name", "row_idx", "cells", F.col("error").isNull().alias("readable"))


def program_of(source: Column | str) -> Column:
    """The folder that holds a file names its program."""
    return F.regexp_extract(text.col(source), r"([^/]+)/[^/]*$", 1)


def labelled(label: str) -> Column:
    """The cell under a header label (outer white space and case ignored, the leftmost of equals); NULL when there is none."""
    place = F.array_position(F.transform("header", lambda h: F.upper(text.strip(h))), label.upper())
    return F.get("cells", (place - 1).cast("int"))


def input_columns() -> Column:
    """Every column with a label, left to right, as pairs of label and cell."""
    pairs = F.transform("header", lambda h, i: F.struct(h.alias("label"), F.get("cells", i).alias("value")))
    return F.filter(pairs, lambda p: ~text.is_blank(p["label"]))


def workbook_roster(rows: DataFrame, dimension: DataFrame, aliases: DataFrame) -> DataFrame:
    """Type the rows below the header of decoded first sheets and look up their villages (see ``register.village_tables``).

    ``kept`` is true where the village is known or the program also takes visitors from elsewhere.
    """
    has_exam = F.exists("header", lambda h: F.upper(text.strip(h)) == "HASIL PEMERIKSAAN")
    raw = rows.where(F.col("error").isNull() & (F.col("row_idx") > 0)).select(
        "source",
        "row_idx",
        input_columns().alias("input"),
        labelled("NIK").alias("nik"),
        labelled("Nama Pasien").alias("patient_name"),
        labelled("UMUR").alias("age_text"),
        labelled("Jenis Kelamin").alias("sex_text"),
        labelled("Tanggal").alias("date_text"),
        F.when(has_exam, labelled("HASIL PEMERIKSAAN")).otherwise(labelled("O")).alias("exam_text"),
        labelled("Desa").alias("village_text"),
    )
    typed = raw.select(
        "source",
        "row_idx",
        "input",
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name").alias("name"),
        numeric.first_integer("age_text").alias("age_years"),
        text.sex_code("sex_text").alias("sex_code"),
        dates.parse_visit_date("date_text").alias("visit_date"),
        numeric.extract_weight("exam_text").alias("weight_kg"),
        numeric.extract_height("exam_text").alias("height_cm"),
        "village_text",
    )
    located = lookup.lookup_hierarchy(typed, "village_text", dimension, aliases)
    kept = F.col("village_id").isNotNull() | program_of("source").isin(*OPEN_PROGRAMS)
    return located.withColumn("kept", kept).select(*WORKBOOK_ROSTER_COLUMNS)


def clean_workbook_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the first sheet of every uploaded file into ``out`` and return all rows, kept or not.

    ``<out>/rows`` holds the rows by source, with ``unresolved_village`` as ``reject_reason`` of those that aren't
    kept, ``<out>/counts`` the rows read, kept and rejected per source, and ``<out>/unreadable`` the files and
    sheets that could not be read.  ``out`` defaults to a new folder under the shared scratch folder.
    """
    out = out or fresh_dir(spark, "clean_workbook_files")
    uploads = read_table(spark, root, "workbook_files")
    decoded = cut_lineage(decode_files(uploads, first_sheet_only=True, with_header=True))
    decoded.where(F.col("error").isNotNull()).select("source", "sheet_idx", "sheet_name", "error").write.mode("overwrite").parquet(f"{out}/unreadable")
    rows = workbook_roster(decoded, *register.village_tables(spark, root)).withColumn("reject_reason", F.when(~F.col("kept"), F.lit("unresolved_village")))
    files.write_checked_rows(rows, out, decoded.where(F.col("error").isNull()))
    return files.read_back(spark, f"{out}/rows", rows).where(F.col("row_idx").isNotNull()).select(*WORKBOOK_ROSTER_COLUMNS)
