"""Date expressions: lenient day-first parsing, dates inside free text, exact ages.

Parsing is done with regular expressions and arithmetic instead of a date
pattern so that every accepted shape is explicit and an impossible date (31/02)
gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import col, lookup_literal, strip

# Indonesian month names, keyed by their first three letters (AGU and AGS are both August).
MONTH_PREFIXES = {
    "JAN": 1,
    "FEB": 2,
    "MAR": 3,
    "APR": 4,
    "MEI": 5,
    "JUN": 6,
    "JUL": 7,
    "AGU": 8,
    "AGS": 8,
    "SEP": 9,
    "OKT": 10,
    "NOV": 11,
    "DES": 12,
}


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The date of a year from 1 to 9999, a month and a day; NULL for an impossible date instead of a failure.

    Month and day are used once each, since they often come from a search in a text.
    """
    written = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string"))
    return F.when(year.cast("int").between(1, 9999), written.try_cast("date"))


def _groups(c: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i) for i in range(1, n + 1)]


def _matched(c: Column, pattern: str, build) -> Column:
    return F.when(c.rlike(pattern), build(*_groups(c, pattern, pattern.count("(") - pattern.count("(?"))))


ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
ISO_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DMY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
DMY_DASH = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"
DMY_ANYWHERE = r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})"
NAMED_MONTH_ANYWHERE = rf"(?i)([0-9]{{1,2}})\s+((?:{'|'.join(MONTH_PREFIXES)})[a-z]*)\s+([0-9]{{4}})"


def _iso(s: Column) -> Column:
    return _matched(s, ISO_DATE, lambda y, m, d: safe_date(y, m, d))


def _iso_time(s: Column) -> Column:
    def build(y, m, d, hh, mi, ss):
        ok = hh.cast("int").between(0, 23) & mi.cast("int").between(0, 59) & ss.cast("int").between(0, 59)
        return F.when(ok, safe_date(y, m, d))

    return _matched(s, ISO_DATETIME, build)


def _dmy(s: Column, pattern: str) -> Column:
    return _matched(s, pattern, lambda d, m, y: safe_date(y, m, d))


def parse_visit_date(c: Column | str) -> Column:
    """Visit date in the first whole-text format that gives a real date.

    Formats, in order: yyyy-MM-dd; yyyy-MM-dd HH:mm:ss; d/M/yyyy; d-M-yyyy.
    """
    s = strip(col(c))
    return F.coalesce(_iso(s), _iso_time(s), _dmy(s, DMY_SLASH), _dmy(s, DMY_DASH))


def month_number(word: Column) -> Column:
    """Month number from an Indonesian month word (first three letters), NULL when unknown."""
    return lookup_literal(MONTH_PREFIXES, F.upper(F.substring(word, 1, 3)))


def numeric_date_in_text(c: Column | str) -> Column:
    """A day-first numeric date (d/m/yyyy or d-m-yyyy) anywhere in the text."""
    c = col(c)
    d, m, y = _groups(c, DMY_ANYWHERE, 3)
    return F.when(c.rlike(DMY_ANYWHERE), safe_date(y, m, d))


def named_month_date_in_text(c: Column | str) -> Column:
    """A date such as '29 MEI 2019' anywhere in the text."""
    c = col(c)
    d, word, y = _groups(c, NAMED_MONTH_ANYWHERE, 3)
    return F.when(c.rlike(NAMED_MONTH_ANYWHERE), safe_date(y, month_number(word), d))


def parse_birth_date(c: Column | str) -> Column:
    """Birth date found in free text: numeric day-first, then month name, then ISO."""
    c = col(c)
    s = strip(c)
    return F.coalesce(numeric_date_in_text(c), named_month_date_in_text(c), _iso(s), _iso_time(s))


def exact_age(birth: Column | str, as_of: Column | str) -> Column:
    """Completed years and months between two dates, as ``struct<years:int, months:int>``."""
    b, a = col(birth), col(as_of)
    m = (
        (F.year(a) - F.year(b)) * 12
        + (F.month(a) - F.month(b))
        - F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)
    )
    return F.struct(F.floor(m / 12).cast("int").alias("years"), F.pmod(m, F.lit(12)).cast("int").alias("months"))


def format_date(c: Column | str, day_first: bool = False) -> Column:
    """Date as text: yyyy-MM-dd, or dd-MM-yyyy when ``day_first``; NULL stays NULL."""
    return F.date_format(col(c), "dd-MM-yyyy" if day_first else "yyyy-MM-dd")
