"""Survey weighting against external estimates of the developer population."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tallyloom.functions.numbers import parse_double
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.aggregates import (
    filter_by_min_group_size,
    aggregate_by_set_member,
)
from tallyloom.operators.cleaning import (
    trim_and_drop_missing,
    trim_fields,
    with_item_sets,
)
from tallyloom.operators.joins import broadcast_if_small, join_lookup
from tallyloom.operators.responses import distinct_responses
from tallyloom.workspace import materialize

RAKING_FIELDS = ("country", "education", "professional")


def weighted_language_shares(
    responses: DataFrame, margins: DataFrame, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Compute language shares per wave, both unweighted and weighted by each country's developer population.

    All rows of a country have the same weight, so weights are applied after aggregation.
    """
    parsed = trim_and_drop_missing(
        with_item_sets(responses, ["languages"]), ["country"]
    )
    user_counts = aggregate_by_set_member(
        parsed, "languages", "language", ["wave", "country"], users=count("*")
    )
    user_counts = user_counts.join(
        _population_sizes(margins, "country", "developers"), "country"
    )
    wave_totals = (
        user_counts.select("wave", "country", "base_users", "developers")
        .distinct()
        .groupBy("wave")
        .agg(F.sum("base_users").alias("base"), F.sum("developers").alias("population"))
    )
    language_totals = user_counts.groupBy("wave", "language").agg(
        F.sum("users").alias("users"),
        F.sum(col("users") / col("base_users") * col("developers")).alias("weight"),
    )
    share_cols = {
        "share": col("users") / col("base"),
        "weighted_share": col("weight") / col("population"),
    }
    joined = join_lookup(
        filter_by_min_group_size(language_totals, "users", min_count),
        materialize(wave_totals),
        ["wave"],
        weight="base",
    )
    return joined.withColumns(share_cols).select(
        "wave", "language", "users", *share_cols
    )


def raking_weights(
    responses: DataFrame,
    margins: DataFrame,
    fields: Sequence[str] = RAKING_FIELDS,
    sweeps: int = 20,
) -> DataFrame:
    """Compute a ``weight`` per response so that each wave matches the population margins on all ``fields``.

    Uses iterative proportional fitting; weights average 1 within a wave. Responses with an answer
    missing from the margins get a null weight. The fit runs on counts per combination of known
    answers, so its input size is bounded by the margins and does not grow with the responses.
    """
    deduplicated = distinct_responses(responses, "wave", *fields)
    return _with_weights(deduplicated, margins, fields, sweeps).select(
        "response_id", "wave", "weight"
    )


def weighted_salary_by_wave(
    responses: DataFrame,
    margins: DataFrame,
    fields: Sequence[str] = RAKING_FIELDS,
    sweeps: int = 20,
) -> DataFrame:
    """Compute each wave's mean salary before and after raking, along with its effective sample size.

    ``effective_n`` is the size of an unweighted sample with the same precision (Kish, 1965).
    """
    deduplicated = distinct_responses(
        responses, "wave", *fields, parse_double("salary").alias("salary")
    )
    weighted = _with_weights(deduplicated, margins, fields, sweeps).dropna(
        subset=["weight", "salary"]
    )
    weight = col("weight")
    return weighted.groupBy("wave").agg(
        count("*").alias("n"),
        (F.sum(weight) ** 2 / F.sum(weight**2)).alias("effective_n"),
        avg("salary").alias("avg_salary"),
        (F.sum(weight * col("salary")) / F.sum(weight)).alias("weighted_salary"),
    )


def _with_weights(
    df: DataFrame, margins: DataFrame, fields: Sequence[str], sweeps: int
) -> DataFrame:
    df = materialize(trim_fields(df, fields))
    cells = df.groupBy("wave", *fields).agg(count("*").alias("n"))
    for field in fields:
        cells = cells.join(
            _population_sizes(margins, field, f"{field}_developers"), field
        )
    schema = cells.select("wave", *fields, "n").schema.add("weight", "double")
    weights = materialize(
        cells.groupBy("wave").applyInPandas(
            lambda pdf: _rake(pdf, fields, sweeps), schema
        )
    )
    return join_lookup(df, weights, ["wave", *fields], weight="n", how="left").drop("n")


def _population_sizes(margins: DataFrame, field: str, output_col: str) -> DataFrame:
    field_margins = margins.where(
        (col("field_name") == field) & (col("developers") > 0)
    )
    sizes = field_margins.select(
        col("choice").alias(field), col("developers").cast("double").alias(output_col)
    )
    return broadcast_if_small(sizes)


def _rake(cells: pd.DataFrame, fields: Sequence[str], sweeps: int) -> pd.DataFrame:
    counts = cells["n"].to_numpy()
    margins = []
    for field in fields:
        _, first_indices, choice_codes = np.unique(
            cells[field].to_numpy(), return_index=True, return_inverse=True
        )
        population = cells[f"{field}_developers"].to_numpy()[first_indices]
        margins.append((choice_codes, counts.sum() * population / population.sum()))
    weights = np.ones(len(cells))
    for _ in range(sweeps):
        for choice_codes, target in margins:
            weights *= (target / np.bincount(choice_codes, counts * weights))[
                choice_codes
            ]
    return cells[["wave", *fields, "n"]].assign(weight=weights)
