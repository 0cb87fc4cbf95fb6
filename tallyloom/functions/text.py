"""Column functions for single-value answers: trimming, missing values and membership checks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    substring,
    when,
)

from tallyloom.layout import MISSING

ColumnOrName = Column | str

# Matches from the first to the last character above U+0020. No-break and ideographic spaces are not trimmed.
_TRIMMED_TEXT_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing characters up to U+0020. Spark's built-in ``trim`` would leave tabs.

    Few answers are padded, so a column passed by name skips the regex when neither end needs trimming.
    A Column expression always uses the regex, so that it is evaluated only once.
    """
    stripped = regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)
    if not isinstance(text, str):
        return stripped
    raw_bytes = col(text).cast("string").cast("binary")
    min_visible_byte = lit(b"!")
    is_trimmed = (
        (raw_bytes >= min_visible_byte)
        & (substring(raw_bytes, -1, 1) >= min_visible_byte)
        & is_valid_utf8(text)
    )
    return when(is_trimmed, col(text).cast("string")).otherwise(stripped)


def null_if_missing(answer: ColumnOrName) -> Column:
    """Trim the answer and replace the missing marker with null. Empty strings are preserved."""
    return nullif(trim(answer), lit(MISSING))


def to_category(answer: ColumnOrName) -> Column:
    """Trim the answer and replace null with the missing marker, so that both fall into the same group."""
    return coalesce(trim(answer), lit(MISSING))


def in_set(answer: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether the answer exactly matches one of ``values``. A null answer returns false, not null."""
    return coalesce(as_column(answer).isin(list(values)), lit(False))
