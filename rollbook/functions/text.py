"""Text cleaning expressions for roster cells.

Every function takes and returns a ``Column`` and is built only from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (tab, LF, VT, FF, CR, space,
# NEL, no-break space, ogham space, the en/em space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class (Java and RE2 syntax).
SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Spellings of sex and the code each one means (compared stripped and upper-cased).
SEX_CODES = {
    "L": "1",
    "LAKI-LAKI": "1",
    "LAKI - LAKI": "1",
    "LAKI": "1",
    "LAKI2": "1",
    "PRIA": "1",
    "1": "1",
    "P": "2",
    "PEREMPUAN": "2",
    "WANITA": "2",
    "W": "2",
    "2": "2",
}

# Cell texts that spreadsheet exports write for an empty cell.
MISSING_TOKENS = ("NAN", "NONE")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove Unicode white space (including the no-break space) from both ends."""
    return F.btrim(col(c), F.lit(UNICODE_SPACES))


def only_spaces(c: Column) -> Column:
    """True when nothing but white space is in the text. Only its start is trimmed, so a long text is not read to its end."""
    return F.ltrim(c, F.lit(UNICODE_SPACES)) == F.lit("")


def all_blank(*cols: Column | str) -> Column:
    """True when every one of the columns is NULL or only white space."""
    return only_spaces(F.concat_ws("", *[col(c) for c in cols]))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    c = col(c)
    return c.isNull() | only_spaces(c)


def blank_to_null(c: Column | str) -> Column:
    """The stripped text, or NULL when nothing is left."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def scrub_control(c: Column | str) -> Column:
    """Turn each CR, LF and tab into one space, so a value stays on one line."""
    return F.translate(col(c), "\r\n\t", "   ")


def null_tokens(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the value, compared in upper case, is a missing-value token."""
    c = col(c)
    toks = [t.upper() for t in tokens]
    return F.when(~F.upper(c).isin(toks), c)


def normalize_name(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Person name: control characters to spaces, stripped, upper case, missing tokens to NULL."""
    up = F.upper(strip(scrub_control(c)))
    return null_tokens(F.when(up != F.lit(""), up), tokens)


def national_id(c: Column | str) -> Column:
    """Digits of an ID after removing a trailing '.0' (a float artefact); NULL if none.

    The value never passes through a number, so leading zeros and all digits stay.
    """
    c = col(c)
    no_float = F.regexp_replace(c, r"\.0\z", "")
    digits = F.regexp_replace(no_float, r"[^0-9]", "")
    return F.when(digits != F.lit(""), digits)


def is_16_digits(c: Column | str) -> Column:
    """True when the value is exactly 16 ASCII digits; NULL for NULL."""
    return col(c).rlike(r"^[0-9]{16}\z")


def sex_code(c: Column | str, vocabulary: dict[str, str] | None = None) -> Column:
    """Map a sex spelling to '1' (male) or '2' (female); unknown spellings give NULL."""
    vocab = SEX_CODES if vocabulary is None else vocabulary
    return lookup_literal(vocab, F.upper(strip(c)))


def lookup_literal(mapping: dict, key: Column) -> Column:
    """Value of ``key`` in a small literal dictionary (a constant map), NULL when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


def sex_from_marks(male_mark: Column | str, female_mark: Column | str) -> Column:
    """Two tick columns: a mark under P gives '2', else a mark under L gives '1'."""
    return F.when(~is_blank(female_mark), F.lit("2")).when(~is_blank(male_mark), F.lit("1"))


def clean_phone(c: Column | str, international: bool = False) -> Column:
    """Keep digits and '+'; optionally rewrite a leading 0 as the +62 country prefix."""
    kept = F.regexp_replace(col(c), r"[^0-9+]", "")
    if international:
        kept = F.regexp_replace(kept, r"^0", "+62")
    return F.when(kept != F.lit(""), kept)


def escape_formula(c: Column | str) -> Column:
    """Prefix a quote to text that a spreadsheet would read as a formula (stripped text starts with '=')."""
    c = col(c)
    return F.when(strip(c).startswith("="), F.concat(F.lit("'"), c)).otherwise(c)


def collapse_spaces(c: Column | str) -> Column:
    """Collapse runs of white space into one space."""
    return F.regexp_replace(col(c), SPACE_CLASS + "+", " ")


def village_key(c: Column | str) -> Column:
    """Lookup key of a place name: stripped and upper-cased."""
    return F.upper(strip(c))
