"""Lines with an id that a strict run refuses.

A good id is 1 to 18 ASCII digits with nothing around it. Empty tokens at a line's
end are no ids; any other empty token is a bad one. Each check looks for a token's
start that no good id follows, so it takes lines of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinship.functions.parsing import ID_DIGITS, LOOSE_SEPARATOR, java_trim, strict_id, strip_bom


def _bad_token(text: Column, separator: str) -> Column:
    ids = F.regexp_replace(text, rf"{separator}+\z", "")
    return ids.rlike(rf"(?:^|{separator})(?!{ID_DIGITS}(?:{separator}|\z))")


def bad_pair_list(line: str) -> Column:
    """A friend-list line of exactly two tab fields, once trimmed, with a bad user or friend id."""
    text = java_trim(strip_bom(F.col(line)))
    return (F.size(F.split(text, "\t", -1)) == 2) & _bad_token(text, r"[\t,]")


def bad_loose_list(line: str) -> Column:
    """A friend-list line of two or more tokens in the loose reading, with a bad id among them."""
    text = strip_bom(F.col(line))
    several = F.regexp_replace(text, rf"{LOOSE_SEPARATOR}+\z", "").rlike(LOOSE_SEPARATOR)
    return several & _bad_token(text, LOOSE_SEPARATOR)


def bad_profile(line: str) -> Column:
    """A profile line whose first field is no good id: headers and blank lines too."""
    return strict_id(F.get(F.split(F.col(line), ",", -1), 0)).isNull()
