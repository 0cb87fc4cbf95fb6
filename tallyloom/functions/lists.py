"""Parsing of multi-select answers, which arrive as delimited strings such as ``"Go; Rust;"``.

A list can be parsed in three ways, from least to most normalized: as raw *tokens*
(for counting mentions), as trimmed *items* and as a deduplicated *item set* (for counting respondents).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    transform,
    when,
)

from tallyloom.functions.text import ColumnOrName, as_column
from tallyloom.layout import LIST_SEPARATOR, MISSING

# Matches the text between separators, from its first visible character to its last. Extracting matches
# splits, trims and drops empty items in one pass, avoiding a higher-order function that would disable codegen.
_ITEM_CHAR_PATTERN = rf"[^{LIST_SEPARATOR}\x00-\x20]"
_ITEM_PATTERN = rf"{_ITEM_CHAR_PATTERN}(?:[^{LIST_SEPARATOR}]*{_ITEM_CHAR_PATTERN})?"


def split_list(answer: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Split a list into untrimmed tokens, dropping trailing empty tokens.

    An empty string yields one empty token. Null, ``NA`` and strings of only separators yield null.
    """
    if len(separator) != 1 or separator.isalnum():
        raise ValueError(
            f"the separator must be one character, and no letter or digit: {separator!r}"
        )
    answer = as_column(answer)
    stripped = rtrim(answer, lit(separator))
    has_tokens = (answer != MISSING) & (
        ~answer.startswith(separator) | (stripped != "")
    )
    return when(has_tokens, split(stripped, "\\" + separator))


def items(answer: ColumnOrName) -> Column:
    """Return the trimmed items except ``''`` and ``NA``, preserving order and duplicates. Null input yields null."""
    return array_remove(regexp_extract_all(answer, lit(_ITEM_PATTERN), 0), MISSING)


def item_set(answer: ColumnOrName) -> Column:
    """Return the distinct items of a list, or an empty array for null input."""
    return array_distinct(items(coalesce(answer, lit(""))))


def set_label(members: ColumnOrName) -> Column:
    """Build a canonical label for a set by sorting and joining its members."""
    return array_join(sort_array(members), LIST_SEPARATOR)


def add_prefix(prefix: str, members: ColumnOrName) -> Column:
    """Prefix each member so that identical values from different questions do not collide."""
    return transform(members, lambda member: concat(lit(prefix), member))


def tool_set(languages: ColumnOrName, ides: ColumnOrName) -> Column:
    """Combine a respondent's languages and IDEs into one set, prefixed since an IDE and a language may share a name."""
    return concat(
        add_prefix("lang:", item_set(languages)), add_prefix("ide:", item_set(ides))
    )
