"""Fuzzy matching of write-in answers to the offered choices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    sequence,
    struct,
    translate,
)

from tallyloom.functions.lists import item_set
from tallyloom.operators.codebook import get_offered_choices
from tallyloom.operators.joins import broadcast_if_small


def write_in_matches(
    responses: DataFrame,
    choices: DataFrame,
    question: str = "languages",
    max_distance: int = 2,
) -> DataFrame:
    """Return each write-in item with the closest offered choice within ``max_distance`` edits, if any.

    Matching is ASCII case-insensitive, and ties go to the earlier choice. To limit comparisons, items are
    deduplicated and only compared with choices whose length differs by at most ``max_distance``.
    """
    offered = get_offered_choices(choices, question)
    counts = (
        responses.select(explode(item_set(question)).alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n"))
    )
    write_ins = counts.join(offered, col("item") == col("choice"), "left_anti")
    lengths = sequence(length("choice") - max_distance, length("choice") + max_distance)
    candidates = offered.withColumn("folded_choice", _fold_case("choice")).withColumn(
        "length", explode(lengths)
    )
    # With a threshold, levenshtein exits early and returns -1 when the distance exceeds it.
    distance = levenshtein("folded_item", "folded_choice", max_distance)
    join_condition = (length("item") == col("length")) & (distance >= 0)
    normalized = write_ins.withColumn("folded_item", _fold_case("item"))
    matches = normalized.join(broadcast_if_small(candidates), join_condition, "left")
    nearest = F.min(struct(distance.alias("distance"), "choice_no", "choice"))
    return (
        matches.groupBy("item", "n")
        .agg(nearest.alias("best"))
        .select("item", "n", "best.choice", "best.distance")
    )


def _fold_case(column: str) -> Column:
    """Lowercase ASCII letters only. ``lower`` also affects other alphabets and can change the string length."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
