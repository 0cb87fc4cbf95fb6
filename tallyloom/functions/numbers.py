"""Column functions for parsing and formatting numbers."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    get,
    lit,
    printf,
    regexp_replace,
    sequence,
    transform,
    when,
)

from tallyloom.functions.text import ColumnOrName, as_column

# ASCII digits with at most one decimal point, plus an optional sign, exponent and surrounding padding.
_DECIMAL_PATTERN = r"\A[\x00-\x20]*+[+-]?(?>[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]++)?[\x00-\x20]*+\z"


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) <= sys.float_info.max


def parse_double(text: ColumnOrName) -> Column:
    """Parse a string as a finite double, or return null. A plain cast would accept ``nan``, ``inf`` and ``5d``."""
    text = as_column(text)
    number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return when(is_finite(number), number)


def format_double(number: ColumnOrName) -> Column:
    """Format a double as the shortest string that round-trips, e.g. ``50000.0``, ``1.0E7``, ``2.5E-4``.

    A cast produces these formats, but before Java 19 its scientific notation can have extra digits
    (``2e23`` becomes ``1.9999999999999998E23``), so such values use the lowest precision that round-trips.
    """
    number = as_column(number)
    text = number.cast("string")
    candidates = transform(
        sequence(lit(1), lit(16)),
        lambda precision: printf(format_string("%%.%dE", precision), number),
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == number), 0
    )
    return when(
        text.contains("E"), regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(text)
