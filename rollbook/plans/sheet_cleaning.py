"""The sheet cleaner: every irregular roster sheet to the typed clean roster.

Each cleaning program names a layout in ``program_config`` and owns a folder of
workbooks; a sheet belongs to the program whose name is a folder of its path.
A layout says how a sheet's columns are found:

* ``header_row``  -- labels on the program's header row (fixed or shuffled order);
* ``detected``    -- labels on the first of the top rows holding a roster keyword;
* ``merged``      -- labels merged over several rows, sex in two tick columns;
* ``two_level``   -- a group row over a label row, merged group labels filled rightwards;
* ``positions``   -- no header: columns at fixed positions.

Labels are bound to roster fields by the same rules for every header kind.  The
whole job stays in DataFrames: the top rows of all sheets are reduced once to a
*binding* table with one row per sheet (header row, data start and the 1-based
cell position of every field), and the data rows are projected through a join
with that table.  No sheet is ever collected and no plan is built per sheet.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.operators import layout as L
from rollbook.operators import lookup
from rollbook.operators.joins import small_side
from rollbook.plans import register
from rollbook.plans.sheets import AGE_FIRST_POSITIONS, ID_FIRST_POSITIONS, MINIMAL_POSITIONS
from rollbook.session import cut_lineage, fresh_dir
from rollbook.sinks import files
from rollbook.sources.tables import read_table

SHEET = L.SHEET


@dataclass(frozen=True)
class SheetLayout:
    """How the sheets of one layout give their columns.

    ``positions`` (0-based) are used by headerless layouts; ``header_rows`` is
    the number of rows a merged header spans from the program's header row;
    ``tick_marks`` are the 0-based (male, female) tick columns; ``age_filter``
    keeps only rows with an all-digit age when a file has any.
    """

    kind: str
    positions: dict[str, int] = field(default_factory=dict)
    header_rows: int = 1
    tick_marks: tuple[int, int] | None = None
    age_filter: bool = False


LAYOUTS: dict[str, SheetLayout] = {
    "school_fixed": SheetLayout("header_row"),
    "school_floating": SheetLayout("detected"),
    "school_merged": SheetLayout("merged", header_rows=4, tick_marks=(4, 5)),
    "school_two_level": SheetLayout("two_level", header_rows=2),
    "register_id_first": SheetLayout("positions", ID_FIRST_POSITIONS, age_filter=True),
    "register_age_first": SheetLayout("positions", AGE_FIRST_POSITIONS, age_filter=True),
    "register_minimal": SheetLayout("positions", MINIMAL_POSITIONS),
}

# Rows scanned for a keyword header, and the row taken when none is found.
SCAN_ROWS = 12
FALLBACK_ROW = 5

# Label rules beyond the five required-field rules: a phone column.
EXTRA_RULES = {"phone": lambda u: F.coalesce(u.contains("HP") | u.contains("TELP"), F.lit(False))}

# Raw fields a sheet can provide, each bound to a 1-based cell position.
RAW_FIELDS = ("name", "nik", "birth", "address", "sex", "phone", "age", "village", "notes", "exam", "male", "female")
POSITION_FIELDS = {
    "name_raw": "name",
    "nik_raw": "nik",
    "birth_raw": "birth",
    "age_raw": "age",
    "sex_raw": "sex",
    "village_raw": "village",
    "notes_raw": "notes",
    "exam_raw": "exam",
}

CLEAN_COLUMNS = [
    "source",
    "sheet_idx",
    "sheet_name",
    "row_idx",
    "program",
    "national_id",
    "name",
    "sex_code",
    "birth_date",
    "age_years",
    "address",
    "phone",
    "weight_kg",
    "height_cm",
    "notes",
    "village_raw",
    "village_id",
    "district_id",
    "district_name",
    "village_from",
]


# --------------------------------------------------------------------------- programs


def layout_table(spark: SparkSession) -> DataFrame:
    """The known layouts as a small table: kind, merged header height, tick columns, age filter
    and the 1-based position of every field of headerless layouts (NULL when not positional)."""
    rows = []
    for name, spec in LAYOUTS.items():
        pos = {f: None for f in RAW_FIELDS}
        for raw, p in spec.positions.items():
            pos[POSITION_FIELDS[raw]] = p + 1
        if spec.tick_marks:
            pos["male"], pos["female"] = spec.tick_marks[0] + 1, spec.tick_marks[1] + 1
        rows.append((name, spec.kind, spec.header_rows, spec.age_filter, *[pos[f] for f in RAW_FIELDS]))
    schema = "layout string, kind string, header_rows int, age_filter boolean, " + ", ".join(
        f"fixed_{f} int" for f in RAW_FIELDS
    )
    return spark.createDataFrame(rows, schema)


def source_programs(rows: DataFrame, config: DataFrame) -> DataFrame:
    """The program of every source in ``rows``: the program named by the deepest folder of its path.

    Only distinct source paths are split, so the work grows with the number of
    files, not rows.  Sources under no program's folder get no row.
    """
    cfg = small_side(config.select("program", "layout", "header_row", "data_start", "default_district_id", "default_village_id"))
    segments = rows.select("source").distinct().select(
        "source", F.posexplode(F.split("source", "/")).alias("_depth", "program")
    )
    matched = segments.join(cfg, "program")
    best = F.max_by(
        F.struct("program", "layout", "header_row", "data_start", "default_district_id", "default_village_id"),
        "_depth",
    )
    return matched.groupBy("source").agg(best.alias("p")).select("source", "p.*")


# --------------------------------------------------------------------------- layouts


def top_rows(readable: DataFrame, sheets: DataFrame) -> DataFrame:
    """The header area of each of ``sheets`` (readable ones): rows above both the keyword scan
    limit and the data start.

    This is the only pass over the sheet rows before projection, and it keeps at
    most a dozen rows per sheet, so the result is staged in the shared folder and
    every header kind is derived from the staged copy.
    """
    limit = F.greatest(F.lit(SCAN_ROWS), F.coalesce(F.col("data_start"), F.lit(0)))
    joined = readable.join(small_side(sheets.select(*SHEET, "data_start")), SHEET)
    return cut_lineage(
        joined.where(F.col("row_idx") < limit).select(*SHEET, "sheet_name", "row_idx", "cells", "error")
    )


def relative_rows(top: DataFrame, sheets: DataFrame, kind: str) -> DataFrame:
    """Header-area rows of sheets of one header kind, indexed from the program's header row."""
    s = sheets.where(F.col("kind") == kind).select(*SHEET, "header_row", "header_rows")
    rel = top.join(s, SHEET).withColumn("row_idx", F.col("row_idx") - F.col("header_row"))
    return rel.where((F.col("row_idx") >= 0) & (F.col("row_idx") < F.col("header_rows"))).select(
        *SHEET, "sheet_name", "row_idx", "cells", "error"
    )


def sheet_headers(top: DataFrame, sheets: DataFrame) -> DataFrame:
    """Per sheet with a header: ``source, sheet_idx, header_row, data_start, headers``.

    Fixed-row, merged and two-level headers start at the program's header row and
    data at its data start; a detected header starts where the keyword is found
    and data on the next row.
    """
    fixed = relative_rows(top, sheets, "header_row").select(*SHEET, L.strip_cells(F.col("cells")).alias("headers"))
    tallest = max(spec.header_rows for spec in LAYOUTS.values())
    merged = L.labels_to_headers(L.merge_header_rows(relative_rows(top, sheets, "merged"), 0, tallest - 1))
    two_level = L.labels_to_headers(L.flatten_header(relative_rows(top, sheets, "two_level"), 0, 1))
    configured = (
        fixed.unionByName(merged)
        .unionByName(two_level)
        .join(sheets.select(*SHEET, "header_row", "data_start"), SHEET)
        .select(*SHEET, F.col("header_row").cast("bigint").alias("header_row"), F.col("data_start").cast("bigint").alias("data_start"), "headers")
    )
    floating = sheets.where(F.col("kind") == "detected").select(*SHEET)
    detected = L.detect_header(top.join(floating, SHEET), scan_rows=SCAN_ROWS, fallback=FALLBACK_ROW).select(
        *SHEET, "header_row", (F.col("header_row") + 1).alias("data_start"), "headers"
    )
    return configured.unionByName(detected)


def sheet_bindings(spark: SparkSession, cells: DataFrame, config: DataFrame) -> DataFrame:
    """One row per sheet: program, layout facts, data start, missing fields and field positions.

    ``skip_reason`` is set for sheets that cannot be cleaned: unreadable, under
    no program's folder, of an unknown layout, or lacking a required column.
    """
    # One pass over the cells gives one row per sheet, staged once; the programs
    # come from its sources, and every later step joins these small tables.
    everything = cut_lineage(
        cells.groupBy(*SHEET).agg((F.count("error") == 0).alias("readable"), F.min("sheet_name").alias("sheet_name"))
    )
    programs = source_programs(everything, config)
    layouts = layout_table(spark)
    sheets = cut_lineage(
        everything.join(small_side(programs), "source", "left").join(F.broadcast(layouts), "layout", "left")
    )
    usable = sheets.where(F.col("readable") & F.col("kind").isNotNull())
    with_header = usable.where(F.col("kind") != "positions")
    # Header areas end before the larger of the keyword scan limit and the latest
    # configured data start; bounding the rows first keeps the join to the top rows.
    latest_start = config.agg(F.max("data_start")).first()[0] or 0
    bound_rows = max(SCAN_ROWS, int(latest_start))
    top = top_rows(cells.where(F.col("error").isNull() & (F.col("row_idx") < bound_rows)), with_header)
    rules = {**L.FIELD_RULES, **EXTRA_RULES}
    bound = L.bind_fields(sheet_headers(top, with_header), rules).select(
        *SHEET,
        F.col("header_row").alias("_found_header_row"),
        F.col("data_start").alias("_header_data_start"),
        "headers",
        *[F.col(f"{f}_pos").alias(f"_bound_{f}") for f in rules],
    )
    joined = sheets.join(bound, SHEET, "left")
    positional = F.col("kind") == "positions"

    def pos(f: str) -> Column:
        if f in rules:
            return F.when(positional, F.col(f"fixed_{f}")).otherwise(F.col(f"_bound_{f}"))
        return F.col(f"fixed_{f}")

    missing = F.when(
        ~positional,
        F.filter(
            F.array(*[F.when(F.col(f"_bound_{f}").isNull(), F.lit(f)) for f in L.REQUIRED_FIELDS]),
            lambda x: x.isNotNull(),
        ),
    ).otherwise(F.array().cast("array<string>"))
    reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("program").isNull(), "no_program")
        .when(F.col("kind").isNull(), "unknown_layout")
        .when(~positional & F.col("headers").isNull(), "no_header_row")
        .when(F.size(missing) > 0, "missing_columns")
    )
    data_start = F.when(positional, F.coalesce(F.col("data_start"), F.lit(0)).cast("bigint")).otherwise(
        F.col("_header_data_start")
    )
    return joined.select(
        *SHEET,
        "sheet_name",
        "program",
        "layout",
        "kind",
        "age_filter",
        "default_district_id",
        "default_village_id",
        F.when(~positional, F.col("_found_header_row")).alias("header_row"),
        data_start.alias("data_start"),
        F.when(F.col("readable") & F.col("kind").isNotNull(), missing).alias("missing"),
        reason.alias("skip_reason"),
        *[pos(f).alias(f"{f}_pos") for f in RAW_FIELDS],
    )


# --------------------------------------------------------------------------- rows


def sheet_data_rows(cells: DataFrame, bindings: DataFrame) -> DataFrame:
    """Raw field cells of every data row of every usable sheet.

    Repeated header lines (ID cell or first cell reading 'NIK') and rows blank in
    every identifying cell are dropped.  ``_age_hit`` marks an all-digit age cell
    and ``age_filter`` the layouts whose files keep only such rows when they have
    any; ``age_filtered`` applies that rule.
    """
    usable = bindings.where(F.col("skip_reason").isNull()).drop("sheet_name", "missing", "skip_reason", "header_row")
    rows = cells.where(F.col("error").isNull()).join(small_side(usable), SHEET)
    rows = rows.where(F.col("row_idx") >= F.col("data_start"))
    projected = rows.select(
        *SHEET,
        "sheet_name",
        "row_idx",
        "program",
        "age_filter",
        "default_district_id",
        "default_village_id",
        (F.col("village_pos").isNotNull()).alias("has_village"),
        F.get("cells", 0).alias("_first"),
        *[L.cell_at(f"{f}_pos").alias(f"{f}_raw") for f in RAW_FIELDS],
    )
    header_line = F.coalesce(F.upper(text.strip("nik_raw")) == "NIK", F.lit(False)) | F.coalesce(
        F.upper(text.strip("_first")) == "NIK", F.lit(False)
    )
    kept = projected.where(~header_line & ~text.all_blank("name_raw", "nik_raw", "birth_raw", "age_raw"))
    hit = F.coalesce(text.strip("age_raw").rlike(r"^[0-9]+\z"), F.lit(False))
    return kept.withColumn("_age_hit", hit).drop("_first")


def age_filtered(rows: DataFrame) -> DataFrame:
    """Rows of age-filtered layouts only where the age is all digits, unless the file has no such row."""
    any_hit = rows.where(F.col("age_filter")).groupBy("source").agg(F.bool_or("_age_hit").alias("_any_hit"))
    return (
        rows.join(small_side(any_hit), "source", "left")
        .where(~F.col("age_filter") | F.col("_age_hit") | ~F.coalesce(F.col("_any_hit"), F.lit(False)))
        .drop("_age_hit", "_any_hit", "age_filter")
    )


def typed_sheet_rows(rows: DataFrame) -> DataFrame:
    """Normalise the raw cells of sheet rows into roster fields (no lookups)."""
    notes = F.concat_ws(
        " | ",
        F.when(~text.is_blank("notes_raw") & (F.upper(text.strip("notes_raw")) != "NAN"), text.strip(text.scrub_control("notes_raw"))),
        numeric.residual_exam_text("exam_raw"),
    )
    return rows.select(
        *SHEET,
        "sheet_name",
        "row_idx",
        "program",
        "has_village",
        "default_district_id",
        "default_village_id",
        "age_filter",
        "_age_hit",
        text.national_id("nik_raw").alias("national_id"),
        text.normalize_name("name_raw").alias("name"),
        F.coalesce(text.sex_code("sex_raw"), text.sex_from_marks("male_raw", "female_raw")).alias("sex_code"),
        dates.parse_birth_date("birth_raw").alias("birth_date"),
        numeric.first_integer("age_raw").alias("age_years"),
        text.blank_to_null(text.strip(text.scrub_control("address_raw"))).alias("address"),
        text.clean_phone("phone_raw").alias("phone"),
        numeric.extract_weight("exam_raw").alias("weight_kg"),
        numeric.extract_height("exam_raw").alias("height_cm"),
        F.when(notes != "", notes).alias("notes"),
        "village_raw",
    )


def village_by_id(village_codes: DataFrame) -> DataFrame:
    """District of each village id (latest entry wins), for programs with a default village."""
    usable = village_codes.where(text.strip("village_id") != "")
    best = F.max_by(F.struct("district_id", "district_name"), "entry_idx")
    return usable.groupBy(text.strip("village_id").alias("_vid")).agg(best.alias("_d")).select(
        "_vid", F.col("_d.district_name").alias("_default_district_name")
    )


def resolve_sheet_villages(typed: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Village of each row: looked up from its village cell when the layout has one,
    else the program's default village.  ``village_from`` says which."""
    dim, aliases = register.village_tables(spark, root)
    looked = lookup.lookup_hierarchy(typed, "village_raw", dim, aliases)
    by_id = small_side(village_by_id(read_table(spark, root, "village_codes")))
    with_default = looked.join(by_id, F.col("default_village_id") == F.col("_vid"), "left")
    from_cell = F.col("has_village")
    return with_default.select(
        *[c for c in typed.columns if c not in ("has_village", "default_district_id", "default_village_id")],
        F.when(from_cell, F.col("village_id")).otherwise(F.col("default_village_id")).alias("village_id"),
        F.when(from_cell, F.col("district_id")).otherwise(F.col("default_district_id")).alias("district_id"),
        F.when(from_cell, F.col("district_name")).otherwise(F.col("_default_district_name")).alias("district_name"),
        F.when(from_cell, F.lit("lookup")).otherwise(F.lit("program_default")).alias("village_from"),
    )


AGE_FLAGS = ["age_filter", "_age_hit"]


def unfiltered_roster(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(roster with the age flags, bindings), before ``age_filtered``."""
    cells = read_table(spark, root, "sheet_cells")
    config = read_table(spark, root, "program_config")
    bindings = cut_lineage(sheet_bindings(spark, cells, config))
    typed = typed_sheet_rows(sheet_data_rows(cells, bindings))
    return resolve_sheet_villages(typed, spark, root).select(*CLEAN_COLUMNS, *AGE_FLAGS), bindings


def sheet_roster(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(roster, bindings): every data row of every usable sheet typed and located, and the
    per-sheet binding table.  ``village_id`` is NULL where the village is unknown."""
    roster, bindings = unfiltered_roster(spark, root)
    return age_filtered(roster).select(*CLEAN_COLUMNS), bindings


def clean_sheet_rosters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean every roster sheet into ``out`` and return the clean rows.

    Writes, under ``out``: ``rows`` (replacing only the sources
    of this run; ``reject_reason`` is NULL when the village is known, else
    ``unresolved_village`` for a village cell that matches no village, or
    ``no_village`` when the program has no default), ``skipped_sheets``
    (sheets left out and why) and ``counts`` (per source: rows read, kept and
    rejected).  ``out`` defaults to a new folder under the shared scratch folder.
    """
    out = out or fresh_dir(spark, "clean_sheet_rosters")
    roster, bindings = unfiltered_roster(spark, root)
    # The age rule needs per-file totals; applying it to the staged rows avoids
    # computing the projection twice.
    staged = age_filtered(cut_lineage(roster)).select(*CLEAN_COLUMNS)
    reason = F.when(F.col("village_from") == "lookup", F.lit("unresolved_village")).otherwise(F.lit("no_village"))
    rows = staged.withColumn("reject_reason", F.when(F.col("village_id").isNull(), reason))
    skipped = bindings.where(F.col("skip_reason").isNotNull()).select(
        *SHEET, "sheet_name", "program", "skip_reason", "missing"
    )
    skipped.write.mode("overwrite").parquet(f"{out}/skipped_sheets")
    return files.write_checked_rows(rows, out, bindings)


def sheet_cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per program, layout and sheet status: sheets, data rows and rows with a known village.

    ``status`` is ``cleaned`` for sheets the cleaner projects and the skip reason
    otherwise, so one table shows where each program's sheets went.  Every
    aggregate is over one row per sheet, after the rows are counted per sheet.
    """
    roster, bindings = sheet_roster(spark, root)
    per_sheet = roster.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("village_id").alias("_located")
    )
    status = F.coalesce(F.col("skip_reason"), F.lit("cleaned"))
    return (
        bindings.join(per_sheet, SHEET, "left")
        .groupBy("program", "layout", status.alias("status"))
        .agg(
            F.count(F.lit(1)).alias("sheets"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
            F.coalesce(F.sum("_located"), F.lit(0)).cast("bigint").alias("located_rows"),
        )
    )
