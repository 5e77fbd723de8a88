"""Column expressions for reading the raw landing text.

Every helper here returns a ``Column`` built from ``pyspark.sql.functions``,
so parsing stays inside whole-stage code generation: no Python runs per row.
The rules mirror how the friendship jobs read their text files: Java-style
trimming, strict decimal ids, and a lenient month/day/year date reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (controls, tab, CR, LF and space): the set that
# Java's String.trim removes, and the padding allowed around an id token.
_PAD = r"[\x00-\x20]"

# An id is 1 to 18 ASCII digits (so it always fits a signed 64-bit long).
ID_DIGITS = r"[0-9]{1,18}"
PADDED_ID = rf"^{_PAD}*({ID_DIGITS}){_PAD}*\z"
STRICT_ID = rf"^{ID_DIGITS}\z"

# Separators of the loose friend-list dialect: comma, space, tab, CR, LF,
# vertical tab and form feed (Java's ``[,\s]``).
LOOSE_SEPARATOR = r"[, \t\r\n\x0B\f]"

# Month/day/year at the start of a birth date; anything after is ignored.
LENIENT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"

# Path components of uncommitted output: ``_temporary``, ``.staging`` etc.
UNCOMMITTED_PATH = r"(^|/)[_.]"


def strip_bom(col: Column) -> Column:
    """Remove one leading U+FEFF byte-order mark."""
    return F.regexp_replace(col, "^﻿", "")


def java_trim(col: Column) -> Column:
    """Remove all characters up to U+0020 at both ends (tabs and CR included)."""
    return F.regexp_replace(col, rf"^{_PAD}+|{_PAD}+\z", "")


def padded_id(col: Column) -> Column:
    """Parse an id token that may carry padding up to U+0020; NULL if invalid.

    Leading zeros are allowed and read as decimal, so ``0042`` is 42.
    """
    digits = F.regexp_extract(col, PADDED_ID, 1)  # '' when the token does not match
    return F.when(digits != "", digits.cast("bigint"))


def strict_id(col: Column) -> Column:
    """Parse a token that must be exactly 1 to 18 ASCII digits; NULL if not."""
    return F.when(col.rlike(STRICT_ID), col.cast("bigint"))


def is_blank_token(col: Column) -> Column:
    """True for a token that is empty once padding up to U+0020 is removed."""
    return java_trim(col) == F.lit("")


def lenient_date(col: Column) -> Column:
    """Read ``M/D/YYYY`` the way a lenient calendar does.

    Surrounding padding is removed and trailing text ignored. Out-of-range
    months and days roll over: the date is 1 January of the year plus
    ``M - 1`` months plus ``D - 1`` days, so ``02/30/1990`` is 1990-03-02 and
    ``00/00/1999`` is 1998-11-30. Year 0000, a missing field or no match
    gives NULL.
    """
    text = java_trim(col)
    month = F.regexp_extract(text, LENIENT_DATE, 1).cast("int")
    day = F.regexp_extract(text, LENIENT_DATE, 2).cast("int")
    year = F.regexp_extract(text, LENIENT_DATE, 3).cast("int")
    start = F.make_date(year, F.lit(1), F.lit(1))
    rolled = F.date_add(F.add_months(start, month - 1), day - 1)
    return F.when(text.rlike(LENIENT_DATE) & (year > 0), rolled)


def ymd(col: Column) -> Column:
    """A date as the integer ``year * 10000 + month * 100 + day``."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def age_on(dob: Column, as_of: str) -> Column:
    """Completed years between ``dob`` and the day ``as_of`` (``YYYY-MM-DD``).

    Computed on ``ymd`` integers and truncated toward zero, so a 29 February
    birthday completes a year on 1 March, not on 28 February.
    """
    diff = (ymd(F.to_date(F.lit(as_of))) - ymd(dob)).cast("bigint")
    return truncated_div(diff, F.lit(10000).cast("bigint"))


def truncated_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncated toward zero (SQL ``div``), as a bigint."""
    remainder = numerator % denominator  # Java remainder: sign of numerator
    return ((numerator - remainder) / denominator).cast("bigint")


def is_committed(path: Column) -> Column:
    """True when no component of ``path`` starts with ``_`` or ``.``."""
    return ~path.rlike(UNCOMMITTED_PATH)


def id_list_text(ids: Column) -> Column:
    """An array of ids as decimal text joined by ',' in the array's order."""
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")
