"""Decode the cells of CSV records using the codebook.

``fields`` maps each ``field_no`` to its ``field_name`` and ``kind``; ``choices`` lists the options
for each closed-ended question.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, posexplode, when

from tallyloom.functions.csv import unquote
from tallyloom.functions.lists import items
from tallyloom.functions.text import trim
from tallyloom.layout import MISSING
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.records import explode_cells

CLOSED_KINDS = ("single", "multi", "rating")


def filter_by_kind(fields: DataFrame, *kinds: str) -> DataFrame:
    return fields.filter(col("kind").isin(*kinds))


def get_offered_choices(choices: DataFrame, field_name: str) -> DataFrame:
    """Return the ``choice`` and ``choice_no`` of each option for a question."""
    return choices.filter(col("field_name") == field_name).select("choice", "choice_no")


def cell_text() -> Column:
    """Unquote and trim the raw ``cell``."""
    return trim(unquote("cell"))


def cell_answers() -> Column:
    """Parse the raw ``cell`` into an answer array: its list items if ``kind`` is multi, otherwise at most one value."""
    single_answer = array_remove(array_remove(array(cell_text()), ""), MISSING)
    return when(col("kind") == "multi", items(unquote("cell"))).otherwise(single_answer)


def explode_line_answers(
    lines: DataFrame, fields: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode records into one row per ``answer``, with ``keep``, the codebook columns and a 1-based ``item_no``."""
    cells = (
        explode_cells(lines, keep)
        .filter(col("cell") != MISSING)
        .join(broadcast_if_small(fields), "field_no")
    )
    answers = cells.select(
        *keep, *fields.columns, posexplode(cell_answers()).alias("item_no", "answer")
    )
    return answers.withColumn("item_no", col("item_no") + 1)
