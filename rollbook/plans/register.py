"""The flat-roster cleaner: raw register rows to the typed canonical roster.

``canonical_roster`` is the heart of the package.  It removes repeated loads of
a file, blank lines and repeated header lines, types every field, and resolves
each row's village through the alias list and the village hierarchy.  The
public ``*`` query functions below each answer one question over the register;
all of them take ``(spark, root)`` where ``root`` is the folder of input tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import dates, numeric, text
from rollbook.operators import lookup
from rollbook.operators.joins import small_side
from rollbook.operators.ordinals import dense_ordinal
from rollbook.session import cut_lineage, fresh_dir
from rollbook.sinks import files
from rollbook.sources.tables import REGISTER_TEXT_COLUMNS, read_table

KEY = ["source", "row_idx"]
DEFAULT_AS_OF = _dt.date(2025, 10, 10)

ROSTER_COLUMNS = [
    "source",
    "program",
    "row_idx",
    "serial_no",
    "national_id",
    "name",
    "sex_code",
    "age_years",
    "birth_date",
    "visit_date",
    "address",
    "insurance_no",
    "phone",
    "weight_kg",
    "height_cm",
    "notes",
    "village_raw",
    "district_raw",
    "village_key",
    "village_id",
    "district_id",
    "district_name",
    "loaded_at",
]


def distinct_rows(register: DataFrame) -> DataFrame:
    """One row per (source, row_idx): a file loaded twice contributes its rows once.

    Rows sharing a key are whole copies, so any copy may be kept.  Keeping one
    copy per key lets the optimizer drop every column the query does not use
    before the shuffle, so a query on the ID column shuffles only the key and ID.
    """
    return register.dropDuplicates(KEY)


def is_blank_line(df: DataFrame) -> F.Column:
    """True when every text cell of the row is NULL or only white space."""
    return text.all_blank(*REGISTER_TEXT_COLUMNS)


def is_header_line() -> F.Column:
    """True for a header line repeated inside the data (ID cell reads 'NIK')."""
    return F.coalesce(F.upper(text.strip("nik")) == F.lit("NIK"), F.lit(False))


def data_lines(register: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct register rows without blank lines and repeated header lines.

    The line tests read every text cell, so they run before the shuffle; then
    only the key and ``columns`` (all columns by default) are de-duplicated.
    Copies of a key are whole copies, so the distinct projection still has one
    row per key, and grouping on the kept columns runs as a hash aggregate.
    """
    lines = register.where(~is_blank_line(register) & ~is_header_line())
    if columns is not None:
        lines = lines.select(*KEY, *[c for c in columns if c not in KEY])
    return lines.distinct()


def with_row_hash(register: DataFrame) -> DataFrame:
    """Add ``row_hash``, which tells apart rows that differ in any column, for use in place of the columns themselves."""
    columns = register.columns
    # The hash passes over NULLs, so it also takes in which columns are NULL.
    return register.withColumn("row_hash", F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns])))


# The raw columns that each typed field is read from.
FIELD_TEXTS = {
    "program": ["program"],
    "serial_no": ["serial_no"],
    "national_id": ["nik"],
    "name": ["patient_name"],
    "sex_code": ["sex_text"],
    "age_years": ["age_text"],
    "birth_date": ["birth_date_text"],
    "visit_date": ["visit_date_text"],
    "address": ["address"],
    "insurance_no": ["insurance_no"],
    "phone": ["phone_text"],
    "weight_kg": ["exam_text"],
    "height_cm": ["exam_text"],
    "notes": ["notes_text", "exam_text"],
    "village_raw": ["village_text"],
    "district_raw": ["district_text"],
    "loaded_at": ["loaded_at"],
}


def typed_fields(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Type and normalise every raw field of register rows, or only ``fields`` besides the key (no lookups)."""
    typed = {
        "source": F.col("source"),
        "program": F.col("program"),
        "row_idx": F.col("row_idx"),
        "serial_no": text.blank_to_null("serial_no"),
        "national_id": text.national_id("nik"),
        "name": text.normalize_name("patient_name", tokens=("NAN",)),
        "sex_code": text.sex_code("sex_text"),
        "age_years": numeric.first_integer("age_text"),
        "birth_date": dates.parse_birth_date("birth_date_text"),
        "visit_date": dates.parse_visit_date("visit_date_text"),
        "address": text.blank_to_null(text.scrub_control("address")),
        "insurance_no": text.blank_to_null("insurance_no"),
        "phone": text.clean_phone("phone_text"),
        "weight_kg": numeric.extract_weight("exam_text"),
        "height_cm": numeric.extract_height("exam_text"),
        "notes": combined_notes("notes_text", "exam_text"),
        "village_raw": F.col("village_text"),
        "district_raw": F.col("district_text"),
        "loaded_at": F.col("loaded_at"),
    }
    return df.select(*[value.alias(name) for name, value in typed.items() if fields is None or name in [*KEY, *fields]])


def combined_notes(notes_col: str, exam_col: str) -> F.Column:
    """Separate notes first, then what is left of the examination text, joined by ' | '."""
    n = text.strip(text.col(notes_col))
    notes = F.when((n != "") & (F.lower(n) != "nan"), n)
    joined = F.concat_ws(" | ", notes, numeric.residual_exam_text(exam_col))
    return F.when(joined != "", joined)


def village_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The prepared village dimension and the alias list."""
    dim = lookup.prepare_village_dimension(read_table(spark, root, "village_codes"))
    aliases = read_table(spark, root, "village_aliases")
    return dim, aliases


def stored_village_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``village_tables`` worked out once, for a run that cleans several loads."""
    dim, aliases = village_tables(spark, root)
    return cut_lineage(dim), cut_lineage(aliases)


def canonical_roster(
    spark: SparkSession,
    root: str,
    register: DataFrame | None = None,
    by_source: bool = False,
    villages: tuple[DataFrame, DataFrame] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    """Every data line typed and looked up; ``village_id`` is NULL when the village is unknown.

    With ``fields`` only these typed fields, the key and the village columns are worked out, and only what they are read from is moved.

    With ``by_source`` the rows come out as ``files.clustered`` would arrange them. The raw rows are arranged, which
    also serves to find repeated ones, so no row is typed twice or moved again for a write by source.
    """
    reg = read_table(spark, root, "visit_register") if register is None else register
    reg = files.clustered(reg) if by_source else reg
    dim, aliases = villages or village_tables(spark, root)
    if fields is None:
        lines = data_lines(reg)
    else:
        fields = [*dict.fromkeys([*fields, "village_raw"])]
        texts = dict.fromkeys(c for f in fields for c in FIELD_TEXTS[f])
        lines = data_lines(with_row_hash(reg), [*texts, "row_hash"])
    found = lookup.lookup_hierarchy(typed_fields(lines, fields), "village_raw", dim, aliases)
    return found.select(*[c for c in ROSTER_COLUMNS if c in found.columns])


def split_resolved(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): rows whose village resolved, and the rest with ``reject_reason``."""
    kept = roster.where(F.col("village_id").isNotNull())
    rejected = roster.where(F.col("village_id").isNull()).withColumn(
        "reject_reason", F.lit("unresolved_village")
    )
    return kept, rejected


def clean_roster(spark: SparkSession, root: str, by_source: bool = False, fields: list[str] | None = None) -> DataFrame:
    """The clean roster: data lines whose village resolves, in the canonical schema (see ``canonical_roster`` for ``fields``)."""
    return split_resolved(canonical_roster(spark, root, by_source=by_source, fields=fields))[0]


def numbered_clean_roster(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """The clean roster with each source's gap-free ``ordinal`` in row order."""
    keys = clean_roster(spark, root, fields=[]).select(*KEY)
    return dense_ordinal(clean_roster(spark, root, fields=fields), "source", "row_idx", keys=keys)


def numbered_clean_keys(spark: SparkSession, root: str) -> DataFrame:
    """``source, row_idx, ordinal`` of the clean roster, reading only what locating a row needs."""
    keys = located_lines(spark, root, []).select("source", "row_idx")
    return dense_ordinal(keys, "source", "row_idx")


def register_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (source, row_idx) rows of the raw register."""
    return distinct_rows(read_table(spark, root, "visit_register"))


# --------------------------------------------------------------------------- queries


CLEAN_COLUMNS = ["source", "row_idx", "national_id", "name", "sex_code", "age_years", "village_id", "district_id"]


def clean_visit_register(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the whole register into ``out`` and return the clean rows.

    ``<out>/rows`` holds the roster by source, with ``unresolved_village`` as
    ``reject_reason`` of rows without a known village, and ``<out>/counts`` the rows read,
    kept and rejected per source.  A rerun replaces the sources that it reads and no
    others.  ``out`` defaults to a new folder under the shared scratch folder.
    """
    out = out or fresh_dir(spark, "clean_visit_register")
    reason = F.when(F.col("village_id").isNull(), F.lit("unresolved_village"))
    rows = canonical_roster(spark, root, by_source=True).withColumn("reject_reason", reason)
    return files.write_checked_rows(rows, out, read_table(spark, root, "visit_register"), arranged=True).select(*CLEAN_COLUMNS)


def normalize_national_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each raw ID reduced to its digits (kept as text) and whether it has 16 of them."""
    rows = register_rows(spark, root)
    nid = text.national_id("nik")
    return rows.select("source", "row_idx", nid.alias("national_id"), text.is_16_digits(nid).alias("is_16"))


def normalize_patient_names(spark: SparkSession, root: str) -> DataFrame:
    """Names with control characters as spaces, stripped, upper-cased; NAN/NONE to NULL."""
    return register_rows(spark, root).select("source", "row_idx", text.normalize_name("patient_name").alias("name"))


def encode_sex_codes(spark: SparkSession, root: str) -> DataFrame:
    """Sex spellings mapped to '1' or '2'; unknown spellings NULL."""
    return register_rows(spark, root).select("source", "row_idx", text.sex_code("sex_text").alias("sex_code"))


def normalize_phone_numbers(spark: SparkSession, root: str, international: bool = False) -> DataFrame:
    """Phone numbers reduced to digits and '+', optionally with the +62 prefix."""
    rows = register_rows(spark, root).where(F.col("phone_text").isNotNull())
    return rows.select("source", "row_idx", text.clean_phone("phone_text", international).alias("phone"))


def apply_village_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Raw village names with known misspellings replaced by the official name."""
    rows = register_rows(spark, root).where(~text.is_blank("village_text"))
    aliases = read_table(spark, root, "village_aliases")
    return lookup.aliased_village("village_text", aliases, rows, "village_name").select(
        "source", "row_idx", "village_name"
    )


def extract_vitals(spark: SparkSession, root: str) -> DataFrame:
    """First weight and height numbers found in the examination text."""
    rows = register_rows(spark, root).where(F.col("exam_text").isNotNull())
    return rows.select(
        "source",
        "row_idx",
        numeric.extract_weight("exam_text").alias("weight_kg"),
        numeric.extract_height("exam_text").alias("height_cm"),
    )


def residual_exam_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes column joined with the examination text left after removing vitals."""
    return register_rows(spark, root).select("source", "row_idx", combined_notes("notes_text", "exam_text").alias("notes"))


def scrub_control_characters(spark: SparkSession, root: str) -> DataFrame:
    """CR, LF and tab turned into spaces in every free-text column."""
    cols = ["patient_name", "address", "notes_text", "exam_text"]
    return register_rows(spark, root).select("source", "row_idx", *[text.scrub_control(c).alias(c) for c in cols])


def escape_formula_cells(spark: SparkSession, root: str) -> DataFrame:
    """Patient names made safe for spreadsheets (formula text prefixed with a quote)."""
    return register_rows(spark, root).select(
        "source", "row_idx", text.escape_formula("patient_name").alias("patient_name_safe")
    )


def parse_age_years(spark: SparkSession, root: str) -> DataFrame:
    """Age in years: first run of digits; missing or zero gives NULL."""
    return register_rows(spark, root).select("source", "row_idx", numeric.first_integer("age_text").alias("age_years"))


def compute_bmi(spark: SparkSession, root: str) -> DataFrame:
    """Body-mass index from the extracted vitals, one decimal, ties to even."""
    v = extract_vitals(spark, root)
    return v.where(F.col("weight_kg").isNotNull() & (F.col("height_cm") > 0)).select(
        "source", "row_idx", numeric.bmi("weight_kg", "height_cm").alias("bmi")
    )


def parse_visit_dates(spark: SparkSession, root: str) -> DataFrame:
    """Visit dates read in their day-first formats; impossible dates NULL."""
    return register_rows(spark, root).select(
        "source", "row_idx", dates.parse_visit_date("visit_date_text").alias("visit_date")
    )


def parse_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth dates found inside free text."""
    rows = register_rows(spark, root).where(F.col("birth_date_text").isNotNull())
    return rows.select("source", "row_idx", dates.parse_birth_date("birth_date_text").alias("birth_date"))


def exact_age_at_visit(spark: SparkSession, root: str) -> DataFrame:
    """Completed years and months between birth and visit."""
    rows = register_rows(spark, root).select(
        "source",
        "row_idx",
        dates.parse_birth_date("birth_date_text").alias("b"),
        dates.parse_visit_date("visit_date_text").alias("v"),
    )
    age = dates.exact_age("b", "v")
    return rows.where(F.col("b") <= F.col("v")).select("source", "row_idx", age.years.alias("years"), age.months.alias("months"))


def format_dates_for_export(spark: SparkSession, root: str, day_first: bool = False) -> DataFrame:
    """Birth dates as text, year first (or day first)."""
    rows = register_rows(spark, root).where(F.col("birth_date_text").isNotNull())
    return rows.select(
        "source", "row_idx", dates.format_date(dates.parse_birth_date("birth_date_text"), day_first).alias("birth_text")
    )


def drop_blank_rows(
    spark: SparkSession, root: str, columns: tuple[str, ...] = ("nik", "patient_name", "age_text"), tokens: bool = False
) -> DataFrame:
    """Input rows (repeats kept) where at least one identifying column has content."""
    reg = read_table(spark, root, "visit_register")

    def missing(c: str) -> F.Column:
        m = text.is_blank(c)
        return (m | F.upper(text.strip(c)).isin("NAN", "NONE")) if tokens else m

    cond = None
    for c in columns:
        cond = missing(c) if cond is None else (cond & missing(c))
    return reg.where(~cond).select("source", "row_idx", *columns)


def filter_numeric_age_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose age cell is all digits; a file with no such row keeps all its rows."""
    rows = register_rows(spark, root).select("source", "row_idx", "age_text")
    flagged = rows.withColumn("_hit", F.coalesce(text.strip("age_text").rlike(r"^[0-9]+\z"), F.lit(False)))
    per_source = flagged.groupBy("source").agg(F.bool_or("_hit").alias("_any"))
    return (
        flagged.join(small_side(per_source), "source")
        .where(F.col("_hit") | ~F.col("_any"))
        .select("source", "row_idx", "age_text")
    )


def lookup_village_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Village, district and official district name for every register row."""
    rows = register_rows(spark, root)
    dim, aliases = village_tables(spark, root)
    return lookup.lookup_hierarchy(rows, "village_text", dim, aliases).select(
        "source", "row_idx", "village_id", "district_id", "district_name"
    )


def lookup_district_codes(spark: SparkSession, root: str) -> DataFrame:
    """District code for each register row that names a district."""
    from rollbook.sources.tables import read_in_file_order

    rows = register_rows(spark, root).where(~text.is_blank("district_text"))
    dim = lookup.prepare_code_dimension(read_in_file_order(spark, root, "district_codes"))
    return lookup.lookup_code(rows, "district_text", dim, "district_id").select("source", "row_idx", "district_id")


def resolve_villages_by_district(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resolve each row's village by its name and written district together.

    The rows are stored in ``out`` by ``state``, so the unknown, misplaced and ambiguous ones lie apart for a decision.
    """
    from rollbook.sources.tables import read_in_file_order

    out = out or fresh_dir(spark, "villages_by_district")
    rows = register_rows(spark, root).where(~text.is_blank("village_text")).select(*KEY, "village_text", "district_text")
    districts = lookup.prepare_code_dimension(read_in_file_order(spark, root, "district_codes"))
    written = lookup.lookup_code(rows, "district_text", districts, "_district")
    codes, aliases = read_table(spark, root, "village_codes"), read_table(spark, root, "village_aliases")
    found = lookup.lookup_within(written, "village_text", "_district", codes, aliases)
    found = found.select(*KEY, "state", "village_id", "district_id", "districts")
    found.write.mode("overwrite").partitionBy("state").parquet(out)
    return files.read_back(spark, out, found)


def filter_resolved_villages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each row marked kept (village and district resolved) or rejected with a reason.

    Writes the marked rows to ``out``, kept and rejected ones as separate tables, and returns both.
    """
    out = out or fresh_dir(spark, "resolved_villages")
    h = lookup_village_hierarchy(spark, root)
    reason = F.when(F.col("village_id").isNull(), "no_village").when(F.col("district_id").isNull(), "no_district")
    marked = cut_lineage(h.select("source", "row_idx", reason.isNull().alias("kept"), reason.alias("reject_reason")))
    marked.where("kept").write.mode("overwrite").parquet(f"{out}/kept")
    marked.where("NOT kept").write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.schema(marked.schema).parquet(f"{out}/kept", f"{out}/rejected")


def filter_plausible_vitals(spark: SparkSession, root: str, min_kg: float = 20, min_cm: float = 100) -> DataFrame:
    """Each row marked kept when weight and height are present and plausible, else why not."""
    rows = register_rows(spark, root).select(
        "source",
        "row_idx",
        numeric.extract_weight("exam_text").alias("w"),
        numeric.extract_height("exam_text").alias("h"),
    )
    reason = F.when(F.col("w").isNull() | F.col("h").isNull(), "missing").when(
        (F.col("w") < min_kg) | (F.col("h") < min_cm), "implausible"
    )
    return rows.select("source", "row_idx", reason.isNull().alias("kept"), reason.alias("reject_reason"))


def located_lines(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Data lines whose village resolves, with ``village_id, district_id, district_name``
    and only the raw ``columns`` a query needs (the rows of the clean roster)."""
    reg = read_table(spark, root, "visit_register")
    dim, aliases = village_tables(spark, root)
    lines = data_lines(reg, ["village_text", *columns])
    return lookup.lookup_hierarchy(lines, "village_text", dim, aliases).where(F.col("village_id").isNotNull())


def district_vitals_summary(spark: SparkSession, root: str, min_kg: float = 20, min_cm: float = 100) -> DataFrame:
    """Per district: clean visits, visits with plausible vitals, and their mean BMI.

    Works on the clean roster's rows, reading and shuffling only the columns it needs.
    """
    roster = located_lines(spark, root, ["exam_text"]).select(
        "district_id",
        numeric.extract_weight("exam_text").alias("weight_kg"),
        numeric.extract_height("exam_text").alias("height_cm"),
    )
    plausible = (
        F.col("weight_kg").isNotNull()
        & F.col("height_cm").isNotNull()
        & (F.col("weight_kg") >= min_kg)
        & (F.col("height_cm") >= min_cm)
    )
    return roster.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(plausible).alias("with_vitals"),
        F.avg(F.when(plausible, numeric.bmi("weight_kg", "height_cm", digits=None))).alias("mean_bmi"),
    )


def match_summary_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Per source file: rows read, rows whose village matched, rows skipped."""
    h = lookup_village_hierarchy(spark, root)
    return (
        h.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count("village_id").alias("matched"))
        .withColumn("skipped", F.col("rows_read") - F.col("matched"))
    )


def village_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every register row with its village lookup key and resolved ids."""
    rows = register_rows(spark, root)
    dim, aliases = village_tables(spark, root)
    return lookup.lookup_hierarchy(rows, "village_text", dim, aliases)


def unmatched_village_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct village keys that match no village, with the number of rows carrying each."""
    k = village_keys(spark, root)
    return (
        k.where((F.col("village_key") != "") & F.col("village_id").isNull())
        .groupBy("village_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_unmatched_village_names(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` unmatched village keys carried by the most rows (a top-k report)."""
    from pyspark.sql import Window

    counts = unmatched_village_names(spark, root)
    top = counts.orderBy(F.col("rows").desc(), F.col("village_key").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("village_key").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "village_key", "rows")


def district_village_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose written district differs from the district of their resolved village."""
    from rollbook.sources.tables import read_in_file_order

    k = village_keys(spark, root)
    ddim = lookup.prepare_code_dimension(read_in_file_order(spark, root, "district_codes"))
    both = lookup.lookup_code(
        k.where(~text.is_blank("district_text")), "district_text", ddim, "written_district_id"
    )
    return both.where(
        F.col("district_id").isNotNull()
        & F.col("written_district_id").isNotNull()
        & (F.col("district_id") != F.col("written_district_id"))
    ).select("source", "row_idx", F.col("district_id").alias("village_district_id"), "written_district_id")


def deduplicate_reloaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per (source, row_idx) with the number of times it was loaded.

    Rows sharing a key are whole copies, so grouping on the copied columns too
    gives one group per key and runs as a hash aggregate.
    """
    reg = read_table(spark, root, "visit_register")
    return reg.groupBy(*KEY, "nik", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))


def conform_roster_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every row in one canonical raw schema, with the program's layout attached."""
    rows = register_rows(spark, root)
    from rollbook.operators.joins import small_side

    cfg = small_side(read_table(spark, root, "program_config").select("program", "layout"))
    return rows.join(cfg, "program", "left").select(
        "source", "row_idx", "layout", "insurance_no", "phone_text", "birth_date_text", "address", "exam_text", "notes_text"
    )


def person_visit_history(spark: SparkSession, root: str) -> DataFrame:
    """Per national ID: visits, first and last visit date, and number of source files."""
    rows = register_rows(spark, root).select(
        "source", text.national_id("nik").alias("national_id"), dates.parse_visit_date("visit_date_text").alias("d")
    )
    return (
        rows.where(F.col("national_id").isNotNull())
        .groupBy("national_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("d").alias("first_visit"),
            F.max("d").alias("last_visit"),
            F.countDistinct("source").alias("sources"),
        )
    )


def visits_in_several_files(spark: SparkSession, root: str) -> DataFrame:
    """Visits of one person (16-digit ID) on one day that two or more roster files report.

    Equal reports are counted together first, so an ID that very many rows share is mostly reduced before the shuffle.
    """
    rows = located_lines(spark, root, ["nik", "patient_name", "visit_date_text"]).select(
        text.national_id("nik").alias("national_id"),
        dates.parse_visit_date("visit_date_text").alias("visit_date"),
        "source",
        text.normalize_name("patient_name", tokens=("NAN",)).alias("name"),
        "village_id",
    )
    visit = ["national_id", "visit_date"]
    reports = rows.where(text.is_16_digits("national_id") & F.col("visit_date").isNotNull()).groupBy(*rows.columns).count()
    return (
        reports.groupBy(*visit)
        .agg(
            F.countDistinct("source").alias("files"),
            F.sum("count").alias("records"),
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("village_id")).alias("villages"),
        )
        .where(F.col("files") >= 2)
    )


def conflicting_person_records(spark: SparkSession, root: str) -> DataFrame:
    """16-digit IDs recorded with several names or several birth dates."""
    rows = register_rows(spark, root).select(
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name").alias("name"),
        dates.parse_birth_date("birth_date_text").alias("birth_date"),
    )
    per_id = (
        rows.where(text.is_16_digits("national_id"))
        .groupBy("national_id")
        .agg(
            F.array_sort(F.collect_set("name")).alias("names"),
            F.array_sort(F.collect_set("birth_date")).alias("birth_dates"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return per_id.where((F.size("names") >= 2) | (F.size("birth_dates") >= 2))


def validate_national_ids(spark: SparkSession, root: str) -> DataFrame:
    """Check a 16-digit ID's embedded birth date and sex against the row's own values."""
    rows = register_rows(spark, root).select(
        "source",
        "row_idx",
        text.national_id("nik").alias("national_id"),
        dates.parse_birth_date("birth_date_text").alias("b"),
        text.sex_code("sex_text").alias("sex"),
    ).where(text.is_16_digits("national_id"))
    day = F.substring("national_id", 7, 2).cast("int")
    month = F.substring("national_id", 9, 2).cast("int")
    yy = F.substring("national_id", 11, 2).cast("int")
    real_day = F.when(day > 40, day - 40).otherwise(day)
    # A day/month pair is a real date in some year ending in yy: only 29 February
    # depends on the year, and it exists when some year ending in yy is a leap year
    # (yy divisible by 4; for 00 the year 2000 qualifies).
    leap_ok = (yy % 4) == 0
    last = F.when(month == 2, F.when(leap_ok, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    id_ok = month.between(1, 12) & real_day.between(F.lit(1), last)
    sex_agrees = F.when(F.col("sex").isNotNull(), (day > 40) == (F.col("sex") == "2"))
    birth_agrees = F.when(
        F.col("b").isNotNull(),
        (real_day == F.dayofmonth("b")) & (month == F.month("b")) & (yy == F.pmod(F.year("b"), F.lit(100))),
    )
    return rows.select(
        "source",
        "row_idx",
        "national_id",
        id_ok.alias("id_date_ok"),
        sex_agrees.alias("sex_agrees"),
        birth_agrees.alias("birth_agrees"),
    )


def monthly_visits_by_program(spark: SparkSession, root: str) -> DataFrame:
    """Visits per program and month, with per-program and grand totals (a rollup)."""
    rows = register_rows(spark, root).select("program", dates.parse_visit_date("visit_date_text").alias("d"))
    return (
        rows.where(F.col("d").isNotNull())
        .withColumn("month", F.trunc("d", "month"))
        .rollup("program", "month")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def late_loaded_files(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Source files first loaded more than ``days`` days after their last visit date."""
    rows = read_table(spark, root, "visit_register").select(
        "source", "loaded_at", dates.parse_visit_date("visit_date_text").alias("d")
    )
    per = rows.groupBy("source").agg(F.max("d").alias("last_visit"), F.min("loaded_at").alias("first_load"))
    lag = F.datediff(F.to_date("first_load"), F.col("last_visit"))
    return per.where(F.col("last_visit").isNotNull() & (lag > days)).select(
        "source", "last_visit", "first_load", lag.cast("int").alias("lag_days")
    )


def rejected_rows_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per source and reason, rows the cleaner rejects (a row may have several reasons)."""
    roster = canonical_roster(spark, root)
    reasons = F.array(
        F.when(F.col("village_id").isNull(), F.lit("unresolved_village")),
        F.when(F.col("national_id").isNull(), F.lit("no_national_id")),
        F.when(F.col("name").isNull(), F.lit("no_name")),
    )
    return (
        roster.select("source", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_distinct_persons_per_village(spark: SparkSession, root: str, lg_config: int = 14) -> DataFrame:
    """Estimated distinct national IDs per resolved village, from mergeable sketches that are exact for small counts."""
    k = village_keys(spark, root).select("village_id", text.national_id("nik").alias("nid"))
    return (
        k.where(F.col("village_id").isNotNull() & F.col("nid").isNotNull())
        .groupBy("village_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("nid", lg_config)).alias("persons"))
    )


def approx_age_quantiles_by_district(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of age per district, from mergeable quantile sketches."""
    k = village_keys(spark, root).select("district_id", numeric.first_integer("age_text").alias("age"))
    return (
        k.where(F.col("district_id").isNotNull() & F.col("age").isNotNull())
        .groupBy("district_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("age", [0.5, 0.9], accuracy).alias("q"),
        )
        .select("district_id", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def sample_rows_for_review(spark: SparkSession, root: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``k`` clean rows per source chosen uniformly at random, reproducibly.

    Each row gets a seeded hash of its key as a random priority; the ``k``
    smallest per source are kept.  The rank window is split by hash bucket first
    so a huge source is ranked in parallel: only rows within the top ``k`` of
    their bucket survive to the final per-source ranking.
    """
    from pyspark.sql import Window

    roster = located_lines(spark, root, ["nik", "patient_name"]).select(
        "source",
        "row_idx",
        text.national_id("nik").alias("national_id"),
        text.normalize_name("patient_name", tokens=("NAN",)).alias("name"),
    )
    pri = roster.withColumn("_p", F.xxhash64(F.lit(seed), "source", "row_idx")).withColumn(
        "_b", F.pmod(F.col("_p"), F.lit(64))
    )
    w1 = Window.partitionBy("source", "_b").orderBy("_p", "row_idx")
    local = pri.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("source").orderBy("_p", "row_idx")
    return (
        local.withColumn("_r2", F.row_number().over(w2))
        .where(F.col("_r2") <= k)
        .select("source", "row_idx", "national_id", "name")
    )


def missing_series_files(
    spark: SparkSession, root: str, program: str = "residents", first: int = 4, last: int = 11
) -> DataFrame:
    """Per batch folder of a numbered file series, the expected file numbers that are absent.

    A batch is the source path up to its last '/', a file's number the integer
    in its name ``DATA <n>.xlsx``.  Only distinct sources are handled, so the
    work grows with the number of files, not rows; the expected numbers are a
    fixed small range crossed with the batches.
    """
    sources = read_table(spark, root, "visit_register").where(F.col("program") == program).select("source").distinct()
    found = sources.select(
        F.regexp_extract("source", r"^(.*)/[^/]*$", 1).alias("batch"),
        F.regexp_extract("source", r"(?i)/DATA\s*([0-9]+)\.xlsx$", 1).alias("_n"),
    ).select("batch", F.when(F.col("_n") != "", F.col("_n").try_cast("int")).alias("file_no"))
    expected = found.select("batch").distinct().select(
        "batch", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("file_no")
    )
    return expected.join(found.where(F.col("file_no").isNotNull()), ["batch", "file_no"], "left_anti")


def source_quality_report(spark: SparkSession, root: str, min_kg: float = 20, min_cm: float = 100) -> DataFrame:
    """Per source file: data lines, and how many carry a 16-digit ID, a name, a parsed visit
    date, a parsed birth date, plausible vitals and a resolved village.

    Shows which files need fixing before sending.  Only the columns the checks
    read are de-duplicated and shuffled; the counts are combined per task first.
    """
    reg = read_table(spark, root, "visit_register")
    dim, aliases = village_tables(spark, root)
    needed = ["nik", "patient_name", "visit_date_text", "birth_date_text", "exam_text", "village_text"]
    located = lookup.lookup_hierarchy(data_lines(reg, needed), "village_text", dim, aliases)
    weight, height = numeric.extract_weight("exam_text"), numeric.extract_height("exam_text")
    return located.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(text.is_16_digits(text.national_id("nik"))).alias("with_valid_id"),
        F.count(text.normalize_name("patient_name", tokens=("NAN",))).alias("with_name"),
        F.count(dates.parse_visit_date("visit_date_text")).alias("with_visit_date"),
        F.count(dates.parse_birth_date("birth_date_text")).alias("with_birth_date"),
        F.count_if((weight >= min_kg) & (height >= min_cm)).alias("with_plausible_vitals"),
        F.count("village_id").alias("with_village"),
    )
