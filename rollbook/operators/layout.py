"""Header and layout resolution for irregular roster sheets, run over all sheets at once.

A sheet arrives as rows of ``cells array<string>``.  Each function here reduces
the rows it needs (the top rows of each sheet) to one row per sheet with a
bounded aggregate, so no sheet is ever collected whole and no driver loop runs
per sheet.  The result is a *layout*: per sheet, the header labels and the row
where data starts; columns are then bound to roster fields by label rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import SPACE_CLASS, UNICODE_SPACES

SHEET = ["source", "sheet_idx"]

# Roster keywords whose presence marks a header row (matched as substrings of the upper-cased row).
HEADER_KEYWORDS = ("NAMA", "NIK", "TANGGAL", "ALAMAT", "JK")


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(UNICODE_SPACES))


def _blank(c: Column) -> Column:
    return c.isNull() | (_strip(c) == "")


def error_sheets(cells: DataFrame) -> DataFrame:
    """Sheets with at least one unreadable row: ``source, sheet_idx, sheet_name, error``."""
    return (
        cells.where(F.col("error").isNotNull())
        .groupBy(*SHEET)
        .agg(F.min("error").alias("error"), F.min_by("sheet_name", "error").alias("sheet_name"))
        .select("source", "sheet_idx", "sheet_name", "error")
    )


def readable_rows(cells: DataFrame) -> DataFrame:
    """Rows of sheets that could be read (a sheet with any error row is left out)."""
    bad = error_sheets(cells).select(*SHEET)
    return cells.where(F.col("error").isNull()).join(bad, SHEET, "left_anti")


def all_sheets(cells: DataFrame) -> DataFrame:
    """Every sheet with whether it was readable."""
    return cells.groupBy(*SHEET).agg((F.count("error") == 0).alias("readable"))


def strip_cells(c: Column) -> Column:
    """Each cell stripped of outer white space (NULL stays NULL, order kept)."""
    return F.transform(c, lambda x: _strip(x))


def header_at(cells: DataFrame, n: int) -> DataFrame:
    """Fixed header row ``n``: ``source, sheet_idx, headers, data_start`` for sheets having that row."""
    rows = readable_rows(cells).where(F.col("row_idx") == n)
    return rows.select(
        "source", "sheet_idx", strip_cells(F.col("cells")).alias("headers"), F.lit(n + 1).cast("bigint").alias("data_start")
    )


def row_hits(keywords: tuple[str, ...] = HEADER_KEYWORDS) -> Column:
    """True when the upper-cased text of the row's non-NULL cells contains a keyword."""
    joined = F.upper(F.array_join("cells", " "))
    cond = None
    for k in keywords:
        c = joined.contains(k)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def detect_header(
    cells: DataFrame,
    keywords: tuple[str, ...] = HEADER_KEYWORDS,
    scan_rows: int = 12,
    fallback: int = 5,
    min_hits: int = 1,
) -> DataFrame:
    """Header row per readable sheet: the first of the top ``scan_rows`` rows with a keyword.

    With ``min_hits`` > 1 a row must contain that many distinct keywords, which
    avoids taking a title such as 'DATA KLINIK' (it contains NIK) for a header.
    Only the top rows are aggregated (at most ``scan_rows`` per sheet), together
    with the fallback row, so the per-sheet group is bounded.
    Returns ``source, sheet_idx, header_row, headers`` (headers NULL when the row is absent).
    """
    readable = readable_rows(cells)
    top = readable.where(F.col("row_idx") < max(scan_rows, fallback + 1))
    if min_hits <= 1:
        hit = row_hits(keywords)
    else:
        joined = F.upper(F.array_join("cells", " "))
        n = sum(F.coalesce(joined.contains(k), F.lit(False)).cast("int") for k in keywords)
        hit = n >= min_hits
    per_sheet = top.groupBy(*SHEET).agg(
        F.min(F.when(hit & (F.col("row_idx") < scan_rows), F.col("row_idx"))).alias("_hit_row"),
        F.collect_list(F.struct("row_idx", "cells")).alias("_top"),
    )
    header_row = F.coalesce(F.col("_hit_row"), F.lit(fallback).cast("bigint"))
    chosen = F.filter("_top", lambda r: r["row_idx"] == header_row)
    sheets = readable.select(*SHEET).distinct()
    return sheets.join(per_sheet, SHEET, "left").select(
        "source",
        "sheet_idx",
        header_row.alias("header_row"),
        F.when(F.size(chosen) > 0, strip_cells(chosen[0]["cells"])).alias("headers"),
    )


def _unnamed_or_blank(c: Column) -> Column:
    return _blank(c) | _strip(c).startswith("Unnamed")


def flatten_header(cells: DataFrame, top: int = 4, bottom: int = 5) -> DataFrame:
    """One label per column of a two-row header: ``source, sheet_idx, pos, label``.

    An empty top cell (blank or 'Unnamed…') takes the nearest non-empty top cell
    to its left, as a merged cell spans rightwards; the bottom cell is not filled.
    """
    rows = readable_rows(cells).where(F.col("row_idx").isin(top, bottom))
    empty = F.array().cast("array<string>")
    per_sheet = (
        rows.groupBy(*SHEET)
        .agg(
            F.first(F.when(F.col("row_idx") == top, F.coalesce("cells", empty)), ignorenulls=True).alias("_t"),
            F.first(F.when(F.col("row_idx") == bottom, F.coalesce("cells", empty)), ignorenulls=True).alias("_b"),
        )
        .where(F.col("_t").isNotNull() & F.col("_b").isNotNull())
    )
    clean_t = F.transform("_t", lambda x: F.when(~_unnamed_or_blank(x), _strip(x)))
    n = F.greatest(F.size("_t"), F.size("_b"))
    filled = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.try_element_at(F.filter(F.slice(clean_t, 1, i), lambda x: x.isNotNull()), F.lit(-1)),
    )
    labels = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.concat_ws(
            " ",
            F.try_element_at(filled, i),
            F.when(~_unnamed_or_blank(F.try_element_at(F.col("_b"), i)), _strip(F.try_element_at(F.col("_b"), i))),
        ),
    )
    return (
        per_sheet.where(n >= 1)
        .select(*SHEET, F.posexplode(labels).alias("_p", "_label"))
        .select(
            *SHEET,
            (F.col("_p") + 1).cast("int").alias("pos"),
            F.when(F.col("_label") != "", F.col("_label")).alias("label"),
        )
    )


def merge_header_rows(cells: DataFrame, first: int = 7, last: int = 10) -> DataFrame:
    """One label per column of a header merged over rows ``first``..``last``.

    Per column the non-blank cells are stripped, joined by one space in row order
    and their white-space runs collapsed.  No filling from neighbouring columns.
    """
    rows = readable_rows(cells).where(F.col("row_idx").between(first, last))
    per_sheet = rows.groupBy(*SHEET).agg(F.array_sort(F.collect_list(F.struct("row_idx", "cells"))).alias("_rows"))
    n = F.aggregate("_rows", F.lit(0), lambda acc, r: F.greatest(acc, F.coalesce(F.size(r["cells"]), F.lit(0))))

    def label(i: Column) -> Column:
        parts = F.transform("_rows", lambda r: F.try_element_at(r["cells"], i))
        kept = F.filter(parts, lambda x: ~_blank(x))
        joined = F.array_join(F.transform(kept, lambda x: _strip(x)), " ")
        return F.regexp_replace(joined, SPACE_CLASS + "+", " ")

    labels = F.transform(F.sequence(F.lit(1), n), label)
    return (
        per_sheet.where(n >= 1)
        .select(*SHEET, F.posexplode(labels).alias("_p", "_label"))
        .select(
            *SHEET,
            (F.col("_p") + 1).cast("int").alias("pos"),
            F.when(F.col("_label") != "", F.col("_label")).alias("label"),
        )
    )


def labels_to_headers(labels: DataFrame) -> DataFrame:
    """Per sheet, the labels as one ``headers`` array in column order (bounded by the column count)."""
    return labels.groupBy(*SHEET).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "label"))), lambda x: x["label"]).alias("headers")
    )


# Field rules over an upper-cased header label.
def _has(label: Column, word: str) -> Column:
    return F.coalesce(label.contains(word), F.lit(False))


FIELD_RULES = {
    "name": lambda u: _has(u, "NAMA"),
    "nik": lambda u: _has(u, "NIK"),
    "address": lambda u: _has(u, "ALAMAT"),
    "sex": lambda u: F.coalesce(_strip(u) == "JK", F.lit(False)),
    "birth": lambda u: _has(u, "TANGGAL") | (_has(u, "TGL") & _has(u, "LAHIR")),
}
REQUIRED_FIELDS = ("name", "nik", "birth")


def bound_position(headers: Column, rule) -> Column:
    """1-based position of the leftmost label matching ``rule``; NULL when none or no header."""
    p = F.array_position(F.transform(headers, lambda h: rule(F.upper(h))), True).cast("int")
    return F.when(p > 0, p)


def bind_fields(layout: DataFrame, rules: dict = FIELD_RULES) -> DataFrame:
    """Add one ``<field>_pos`` column per rule to a per-sheet layout with ``headers``."""
    return layout.select("*", *[bound_position(F.col("headers"), r).alias(f"{f}_pos") for f, r in rules.items()])


def missing_fields(required: tuple[str, ...] = REQUIRED_FIELDS) -> Column:
    """Required fields without a bound column, in the given order."""
    return F.filter(
        F.array(*[F.when(F.col(f"{f}_pos").isNull(), F.lit(f)) for f in required]), lambda x: x.isNotNull()
    )


def cell_at(pos: Column | str) -> Column:
    """The cell at a 1-based position, NULL when the row is shorter or the position is NULL."""
    p = F.col(pos) if isinstance(pos, str) else pos
    return F.when(p.isNotNull() & (p >= 1), F.try_element_at(F.col("cells"), p))
