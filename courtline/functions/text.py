"""Scalar column expressions used across the model.

All functions return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation.  Parsing is lenient: any value that does not
have the expected shape becomes null instead of failing the job (the session
runs with ANSI mode on, hence the ``try_`` functions behind shape guards).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \\z: $ would also match before a final line break.
# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A JSON-style number: plain decimal with an optional exponent.
JSON_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
DIGITS_ONLY = r"^[0-9]+\z"
# Outer white space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII information separators.
_SPACE_CLASS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
OUTER_SPACE = rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+\z"

# Text tokens a lenient CSV reader treats as missing (registry attributes).
NULL_TOKENS = ("NA", "N/A", "null", "None", "nan", "")

# Labels of the winner field that mark each player slot as the winner.
FIRST_PLAYER = "First Player"
SECOND_PLAYER = "Second Player"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def plain_number(c: str | Column) -> Column:
    """Text read as a decimal number; anything else (``NaN``, ``1,85``, ``''``, padded text) is null."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def json_number(c: str | Column) -> Column:
    """Text read as a number with optional exponent; other text is null."""
    c = col_of(c)
    return F.when(c.rlike(JSON_NUMBER), c.try_cast("double"))


def percent_to_number(c: str | Column) -> Column:
    """Remove every ``%`` and read the rest as a plain decimal: ``64%`` is 64, ``3/5`` is null."""
    return plain_number(F.replace(col_of(c), F.lit("%"), F.lit("")))


def normalize_label(c: str | Column) -> Column:
    """Lower-case and replace each single space by ``_`` (no trimming, no collapsing)."""
    return F.replace(F.lower(col_of(c)), F.lit(" "), F.lit("_"))


def parse_iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; other text (``0000-00-00``, ``TBD``, ``''``) is null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def combine_date_time(date_col: str | Column, time_col: str | Column) -> Column:
    """Zone-less start from ``YYYY-MM-DD`` and ``HH:MM[:SS]``; null unless both parts are valid.

    A time never takes the current date, and an empty time does not mean midnight.
    """
    d, t = col_of(date_col), col_of(time_col)
    ok = d.rlike(ISO_DATE) & t.rlike(CLOCK_TIME)
    return F.when(ok, F.concat(d, F.lit(" "), t).try_cast("timestamp_ntz"))


def parse_compact_date(c: str | Column) -> Column:
    """``YYYYMMDD`` (optionally ``YYYYMMDD.0``, outer white space ignored) as a valid calendar date."""
    s = strip_outer(col_of(c))
    digits = F.regexp_extract(s, r"^([0-9]{8})(\.0)?\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def strip_outer(c: str | Column) -> Column:
    """Remove outer white space (Unicode-aware, as Python's ``str.strip``)."""
    return F.regexp_replace(col_of(c), OUTER_SPACE, "")


def clean_name(c: str | Column) -> Column:
    """Name part as stripped text; a null part becomes ``''``."""
    return strip_outer(F.coalesce(col_of(c).cast("string"), F.lit("")))


def initial_surname_key(first: str | Column, last: str | Column) -> Column:
    """Lower-cased first character of the first name, ``'. '``, then the surname."""
    f, l = clean_name(first), clean_name(last)
    return F.lower(F.concat(F.substring(f, 1, 1), F.lit(". "), l))


def display_name_key(c: str | Column) -> Column:
    """Key of a loaded display name: trailing spaces removed, lower-cased (leading spaces kept)."""
    return F.lower(F.regexp_replace(col_of(c), r" +\z", ""))


def winner_flag(winner: str | Column, label: str) -> Column:
    """True when the winner field is exactly ``label``; never null."""
    return col_of(winner).eqNullSafe(F.lit(label))


def null_tokens_to_null(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Text equal to one of the missing-value tokens becomes null."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def utc_instant(c: str | Column) -> Column:
    """An instant from ISO text with ``Z`` or an offset, or ``date time`` read as UTC.

    A time without a date, a bare integer and other text give null.
    Zone-less text is read as UTC whatever the session time zone.
    """
    c = col_of(c)
    local = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    zoned = local + r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
    # The cast reads a zone only behind seconds.
    full = F.regexp_replace(c, r"^(.{16})(?=Z|[+-]|\z)", "$1:00")
    return F.when(c.rlike(zoned), full.try_cast("timestamp")).when(
        c.rlike(local + r"\z"), F.concat(full, F.lit("Z")).try_cast("timestamp")
    )


def smallint_truncated(c: str | Column) -> Column:
    """DOUBLE truncated toward zero as SMALLINT; null, NaN and out-of-range values are null."""
    c = col_of(c)
    in_range = (c > F.lit(-32769.0)) & (c < F.lit(32768.0))
    return F.when(in_range, c.cast("int").cast("smallint"))


def order_key(major: str | Column, minor: str | Column) -> Column:
    """Exact lexicographic sort key of ``(major, minor)`` for ``min_by``/``max_by``.

    A struct compares field by field, with no overflow for any BIGINT
    ``major``; Spark plans the aggregate sort-based, still combining on the
    map side before the shuffle.
    """
    return F.struct(col_of(major).alias("major"), col_of(minor).alias("minor"))
