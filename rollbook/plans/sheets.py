"""Jobs over irregular roster sheets (``sheet_cells``): layouts, bindings and projections.

School rosters put their header on a fixed row, on a row found by keyword, over
several merged rows, or on two levels; registers have no header at all.  The
jobs below resolve each sheet's layout as data (one row per sheet), bind roster
fields to columns by label rules, and project data rows into named columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.operators import layout as L
from rollbook.operators import lookup
from rollbook.operators.joins import small_side
from rollbook.plans import register
from rollbook.session import cut_lineage, fresh_dir
from rollbook.sinks import files
from rollbook.sources.tables import read_table

SHEET = L.SHEET

# Columns of ID-first headerless registers, by 0-based cell position.
ID_FIRST_POSITIONS = {
    "nik_raw": 0,
    "name_raw": 1,
    "age_raw": 2,
    "sex_raw": 12,
    "village_raw": 13,
    "notes_raw": 16,
    "exam_raw": 17,
}
# Columns of age-first headerless registers, by 0-based cell position.
AGE_FIRST_POSITIONS = {
    "age_raw": 0,
    "nik_raw": 1,
    "name_raw": 9,
    "sex_raw": 11,
    "village_raw": 12,
    "exam_raw": 14,
    "notes_raw": 15,
}
# Columns of minimal headerless registers, by 0-based cell position.
MINIMAL_POSITIONS = {"nik_raw": 1, "name_raw": 3, "birth_raw": 6}
HEADERLESS_POSITIONS = {
    "register_id_first": ID_FIRST_POSITIONS,
    "register_age_first": AGE_FIRST_POSITIONS,
    "register_minimal": MINIMAL_POSITIONS,
}


def cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_cells")


def fixed_header_layout(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Header labels at row ``n`` and the data start, for every readable sheet having that row."""
    return L.header_at(cells(spark, root), n)


def detect_header_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each readable sheet's header row (first keyword row among the top 12, else 5) and labels."""
    return L.detect_header(cells(spark, root))


def flatten_two_level_header(spark: SparkSession, root: str, top: int = 4, bottom: int = 5) -> DataFrame:
    """One label per column of the two-row header of each readable sheet."""
    return L.flatten_header(cells(spark, root), top, bottom)


def merge_header_rows(spark: SparkSession, root: str, first: int = 7, last: int = 10) -> DataFrame:
    """One label per column of the header merged over rows ``first``..``last``."""
    return L.merge_header_rows(cells(spark, root), first, last)


def bound_layout(spark: SparkSession, root: str) -> DataFrame:
    """Detected header row and each roster field's bound position, per readable sheet."""
    return L.bind_fields(L.detect_header(cells(spark, root)))


def resolve_roster_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per readable sheet and roster field: the 1-based position of the leftmost matching label."""
    b = bound_layout(spark, root)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_pos").alias("pos")) for f in L.FIELD_RULES])
    return b.select(*SHEET, F.inline(pairs))


def sheets_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Readable sheets lacking a required field (name, nik, birth), with the missing names."""
    b = bound_layout(spark, root)
    return b.select(*SHEET, L.missing_fields().alias("missing")).where(F.size("missing") > 0)


def project_rows(c: DataFrame, layout: DataFrame) -> DataFrame:
    """Data rows of fully bound sheets as named raw columns (rows blank in name, nik and birth dropped)."""
    bound = layout.where(F.size(L.missing_fields()) == 0).select(
        *SHEET, "header_row", "name_pos", "nik_pos", "birth_pos", "address_pos", "sex_pos"
    )
    rows = L.readable_rows(c).join(small_side(bound), SHEET)
    rows = rows.where(F.col("row_idx") > F.col("header_row"))
    out = rows.select(
        "source",
        "sheet_idx",
        "sheet_name",
        "row_idx",
        L.cell_at("name_pos").alias("name_raw"),
        L.cell_at("nik_pos").alias("nik_raw"),
        L.cell_at("birth_pos").alias("birth_raw"),
        L.cell_at("address_pos").alias("address_raw"),
        L.cell_at("sex_pos").alias("sex_raw"),
    )
    return out.where(~text.all_blank("name_raw", "nik_raw", "birth_raw"))


def project_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Named raw columns of every data row of header-resolved sheets."""
    c = cells(spark, root)
    return project_rows(c, L.bind_fields(L.detect_header(c))).drop("sheet_name")


def unreadable_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Sheets that could not be read, with the error, so a scan can skip and list them."""
    return L.error_sheets(cells(spark, root))


def sex_from_tick_marks(spark: SparkSession, root: str, start_row: int = 12, male_pos: int = 4, female_pos: int = 5) -> DataFrame:
    """Sex codes from the L/P tick columns of merged-header school sheets."""
    rows = L.readable_rows(cells(spark, root)).where(
        F.col("source").contains("/school_merged/") & (F.col("row_idx") >= start_row)
    )
    return rows.select(
        "source",
        "sheet_idx",
        "row_idx",
        text.sex_from_marks(F.get("cells", male_pos), F.get("cells", female_pos)).alias("sex_code"),
    )


def headerless_rows(c: DataFrame, folder: str, positions: dict[str, int]) -> DataFrame:
    """Rows of headerless registers under ``folder`` picked by position, junk header lines dropped."""
    rows = L.readable_rows(c).where(F.col("source").contains(f"/{folder}/"))
    first = F.upper(text.strip(F.get("cells", 0)))
    rows = rows.where(~F.coalesce(first == "NIK", F.lit(False)))
    return rows.select(
        "source", "sheet_idx", "row_idx", *[F.get("cells", p).alias(name) for name, p in positions.items()]
    )


def project_headerless_registers(spark: SparkSession, root: str) -> DataFrame:
    """Named raw columns of ID-first headerless register rows."""
    return headerless_rows(cells(spark, root), "register_id_first", ID_FIRST_POSITIONS)


def numeric_age_filter(rows: DataFrame, age: str = "age_raw", by: str = "source") -> DataFrame:
    """Keep rows whose age cell is all digits, unless the group has none, then keep all."""
    hit = F.coalesce(text.strip(age).rlike(r"^[0-9]+\z"), F.lit(False))
    flagged = rows.withColumn("_hit", hit)
    any_hit = flagged.groupBy(by).agg(F.bool_or("_hit").alias("_any"))
    return flagged.join(small_side(any_hit), by).where(F.col("_hit") | ~F.col("_any")).drop("_hit", "_any")


def clean_register_rows(rows: DataFrame, dim: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalise positional register columns and resolve their villages (NULL when unknown)."""
    typed = rows.select(
        "source",
        "sheet_idx",
        "row_idx",
        text.national_id("nik_raw").alias("national_id"),
        text.normalize_name("name_raw", tokens=("NAN",)).alias("name"),
        numeric.first_integer("age_raw").alias("age_years"),
        text.sex_code("sex_raw").alias("sex_code"),
        numeric.extract_weight("exam_raw").alias("weight_kg"),
        numeric.extract_height("exam_raw").alias("height_cm"),
        "village_raw",
    )
    return lookup.lookup_hierarchy(typed, "village_raw", dim, aliases)


HEADERLESS_COLUMNS = [
    "source",
    "row_idx",
    "national_id",
    "name",
    "age_years",
    "sex_code",
    "weight_kg",
    "height_cm",
    "village_id",
    "district_id",
]


def headerless_clean(spark: SparkSession, root: str) -> DataFrame:
    """ID-first register rows normalised and looked up (village may be NULL)."""
    rows = numeric_age_filter(project_headerless_registers(spark, root))
    dim, aliases = register.village_tables(spark, root)
    return clean_register_rows(rows, dim, aliases)


def clean_headerless_registers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean ID-first registers end to end; write all rows by source, rejected ones with a reason."""
    out = out or fresh_dir(spark, "headerless")
    reason = F.when(F.col("village_id").isNull(), F.lit("unresolved_village"))
    rows = headerless_clean(spark, root).withColumn("reject_reason", reason)
    return files.write_checked_rows(rows, out, cells(spark, root)).select(*HEADERLESS_COLUMNS)


def union_sheet_rosters(spark: SparkSession, root: str) -> DataFrame:
    """All cleaned rows of all usable school sheets as one roster; fails when no sheet is usable."""
    c = cells(spark, root)
    layout = L.bind_fields(L.detect_header(c))
    if layout.where(F.size(L.missing_fields()) == 0).limit(1).count() == 0:
        raise ValueError("no sheet has all of the required roster columns")
    rows = project_rows(c, layout)
    return rows.select(
        "source",
        "sheet_idx",
        "sheet_name",
        "row_idx",
        text.national_id("nik_raw").alias("national_id"),
        text.normalize_name("name_raw").alias("name"),
        dates.parse_birth_date("birth_raw").alias("birth_date"),
        text.sex_code("sex_raw").alias("sex_code"),
    )


def sheet_layout_report(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet: readable, detected header row, missing required fields and data rows projected."""
    c = cells(spark, root)
    layout = L.bind_fields(L.detect_header(c))
    counts = project_rows(c, layout).groupBy(*SHEET).agg(F.count(F.lit(1)).alias("_n"))
    return (
        L.all_sheets(c)
        .join(layout.select(*SHEET, "header_row", L.missing_fields().alias("missing")), SHEET, "left")
        .join(counts, SHEET, "left")
        .select(
            *SHEET,
            "readable",
            "header_row",
            "missing",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("data_rows"),
        )
    )

