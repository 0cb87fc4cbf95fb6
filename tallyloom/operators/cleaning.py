"""Narrow (shuffle-free) transformations for selecting, filtering, trimming, parsing and splitting."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    when,
)

from tallyloom.functions.lists import item_set, split_list
from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import null_if_missing, trim
from tallyloom.layout import LIST_SEPARATOR, MISSING


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that are filtered on or exploded downstream.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same
    text once per reference. A single-row generator acts as a pushdown barrier.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    computed = df.select("*", explode(array(values)).alias("_computed"))
    return computed.withColumns(
        {name: col("_computed")[name] for name in columns}
    ).drop("_computed")


def select_positions(df: DataFrame, names: Mapping[int, str]) -> DataFrame:
    """Select columns by 0-based position and rename them."""
    numbered = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    return numbered.select(
        *[col(f"_{position}").alias(name) for position, name in names.items()]
    )


def filter_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``."""
    return df.filter(col(column) == value)


def drop_missing(
    df: DataFrame, columns: Sequence[str], marker: str = MISSING
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or exactly matches the missing-value marker."""
    for column in columns:
        df = df.filter(col(column) != marker)
    return df


def drop_header_rows(df: DataFrame, header_texts: Mapping[str, str]) -> DataFrame:
    """Drop rows where a column's trimmed value equals its header text, anywhere in the input."""
    for column, text in header_texts.items():
        df = df.filter(~trim(column).eqNullSafe(text))
    return df


def trim_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces and control characters from ``columns``."""
    return df.withColumns({column: trim(column) for column in columns})


def trim_and_drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim ``columns`` and drop rows where any of them is missing."""
    return drop_missing(trim_fields(df, columns), columns)


def parse_number(
    df: DataFrame, column: str, on_error: Literal["fail", "drop", "null"] = "fail"
) -> DataFrame:
    """Parse a column of decimal strings into finite doubles.

    With ``"fail"``, missing values become null and any other unparseable value fails the job.
    With ``"null"``, both become null. With ``"drop"``, only rows with a valid number are kept.
    """
    number = parse_double(column)
    if on_error == "null":
        return df.withColumn(column, number)
    if on_error == "drop":
        return with_columns_no_pushdown(df, **{column: number}).filter(
            col(column).isNotNull()
        )
    if on_error == "fail":
        error = raise_error(concat(lit(f"unreadable {column}: '"), column, lit("'")))
        return df.withColumn(
            column, coalesce(number, when(null_if_missing(column).isNotNull(), error))
        )
    raise ValueError(f"on_error must be 'fail', 'drop' or 'null', not {on_error!r}")


def explode_answers(
    df: DataFrame, column: str, separator: str = LIST_SEPARATOR, name: str = "item"
) -> DataFrame:
    """Explode a delimited list into one row per item, with a 1-based ``item_no``.

    Duplicate, empty and ``NA`` items are all kept.
    """
    other_cols = [col_name for col_name in df.columns if col_name != column]
    exploded = df.select(
        *other_cols, posexplode(split_list(column, separator)).alias("_index", "_piece")
    )
    return exploded.select(
        *other_cols, (col("_index") + 1).alias("item_no"), trim("_piece").alias(name)
    )


def explode_questions(
    df: DataFrame, keep: Sequence[str], questions: Sequence[str]
) -> DataFrame:
    """Explode several list columns in one pass, returning ``keep``, ``question``, ``item_no`` and ``item``."""
    return explode_answers(
        df.unpivot(list(keep), list(questions), "question", "_list"), "_list"
    )


def with_item_sets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert delimited list columns to item sets and drop rows where any set is empty."""
    df = with_columns_no_pushdown(
        df, **{column: item_set(column) for column in columns}
    )
    for column in columns:
        df = df.filter(size(column) > 0)
    return df
