"""Parsing of the free-text age field of the user list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?[0-9]+\.[0-9]+\z"


def parse_age(text) -> Column:
    """The age as an INT, or NULL when it cannot be read.

    The field is trimmed of spaces. A whole number in the 32-bit range is taken
    as is; a decimal number (optional sign, digits, a point, digits) is truncated
    toward zero; anything else, empty and NULL included, gives NULL. So '22' and
    ' 22' give 22, '29.0' gives 29 and 'n/a', '2 1' or '' give NULL.
    """
    text = F.trim(F.col(text) if isinstance(text, str) else text)
    whole_part = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return (F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))
             .when(text.rlike(DECIMAL_NUMBER), whole_part.try_cast("int")))
