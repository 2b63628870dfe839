"""Column expressions for text cleaning and parsing.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" when compared ignoring case (not trimmed).
MISSING_TOKENS = ["?", "na", "n/a", "none", "null", "nan", "missing", "-", "undefined"]

# Placeholder developer names that normalise to null (after title case).
NAME_PLACEHOLDERS = ["Na", "N/A", "Not Available", "Unknown"]

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: str | Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def is_blank(col: str | Column) -> Column:
    """True for text that is empty or only white space."""
    return _c(col).rlike(r"^\s*$")


def is_missing_text(col: str | Column, tokens: list[str] = MISSING_TOKENS,
                    trim: bool = False) -> Column:
    """True when text is null, blank, or a missing-value token ignoring case.

    Tokens are matched without trimming by default, so ``' ?'`` is a value;
    ``trim=True`` strips white space first.
    """
    c = _c(col)
    probe = strip_ws(c) if trim else c
    return c.isNull() | is_blank(c) | F.lower(probe).isin(tokens)


def null_if_nan(col: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def is_missing_number(col: str | Column) -> Column:
    c = _c(col)
    return c.isNull() | F.isnan(c)


def parse_decimal(col: str | Column) -> Column:
    """Trimmed text read as a plain decimal number, else null (as double)."""
    t = strip_ws(_c(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_integer(col: str | Column) -> Column:
    """Trimmed text read as an integer, else null (as bigint)."""
    t = strip_ws(_c(col))
    return F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.cast("bigint"))


def positive_flag(col: str | Column) -> Column:
    """1 when the trimmed text reads as a number greater than 0, else 0."""
    v = parse_decimal(col)
    return F.when(v.isNotNull() & (v > 0), F.lit(1)).otherwise(F.lit(0))


def title_case(col: str | Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Unlike ``initcap`` this treats apostrophes and hyphens as word breaks, so
    ``o'hara-dutt`` becomes ``O'Hara-Dutt``.  Unicode letters are handled.
    """
    pieces = F.split(F.lower(_c(col)), r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def normalize_name(col: str | Column, placeholders: list[str] = NAME_PLACEHOLDERS) -> Column:
    """Trim, title-case, and turn empty text or placeholders into null."""
    t = title_case(strip_ws(col))
    return F.when((t != "") & ~t.isin(placeholders), t)


def extract_year(col: str | Column) -> Column:
    """Year from availability text such as ``Dec '25``, ``Jan 30`` or ``Mar 2026``.

    The first run of three letters, optional white space, an optional
    apostrophe and digits decides: four digits are the year; two digits d give
    2000 + d for 00-30 and 1900 + d for 31-99; anything else is null.
    """
    digits = F.regexp_extract(_c(col), r"[A-Za-z]{3}\s*'?([0-9]+)", 1)
    n = F.length(digits)
    d = F.when(n.isin(2, 4), digits.cast("int"))
    return (F.when(n == 4, d)
            .when((n == 2) & (d <= 30), d + 2000)
            .when(n == 2, d + 1900)
            .cast("int"))
