"""Random sampling and resampling. Results are deterministic for a given seed, regardless of row order."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    first,
    get,
    least,
    lit,
    percentile,
    pmod,
    stddev,
    try_divide,
    when,
    xxhash64,
)

from tallyloom.functions.draws import uniform
from tallyloom.layout import MIN_GROUP_SIZE
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.cleaning import trim_and_drop_missing
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.operators.responses import distinct_responses, filter_valid_salaries
from tallyloom.workspace import checkpoint, materialize

# Approximate number of distinct salaries per chunk. Each chunk is resampled as one matrix of draws.
_CHUNK_SIZE = 10_000


def stratified_sample(
    responses: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` responses uniformly from each known country and attach their design weights."""
    sampling_frame = materialize(
        distinct_responses(trim_and_drop_missing(responses, ["country"]), "country")
    )
    strata = sampling_frame.groupBy("country").agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    with_random_key = sampling_frame.withColumn("lot", uniform(seed, "response_id"))
    sampled = top_k_per_group(
        with_random_key, ["country"], ["lot", "response_id"], size
    )
    return sampled.join(strata, "country").select("response_id", "country", "weight")


def bootstrap_salary_intervals(
    responses: DataFrame,
    resamples: int = 200,
    seed: int = 0,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Estimate the standard error and 95% percentile interval of each country's mean salary.

    Uses the Poisson bootstrap: a salary that occurs k times is drawn Poisson(k) times, independently
    of all others. A country can therefore be resampled in chunks across executors and the partial sums merged.
    """
    salaries = filter_valid_salaries(responses, ["country"])
    salary_counts = checkpoint(
        salaries.groupBy("country", "salary").agg(count("*").alias("ties"))
    )
    mean = F.sum(col("ties") * col("salary")) / F.sum("ties")
    country_stats = salary_counts.groupBy("country").agg(
        F.sum("ties").alias("n"),
        when(count("*") == 1, first("salary")).otherwise(mean).alias("avg_salary"),
        ceil(count("*") / _CHUNK_SIZE).alias("chunks"),
    )
    country_stats = materialize(filter_by_min_group_size(country_stats, "n", min_count))
    chunks = join_lookup(salary_counts, country_stats, ["country"], weight="n").select(
        "country",
        xxhash64(lit(seed), "country", pmod(xxhash64("salary"), "chunks")).alias(
            "chunk_seed"
        ),
        (col("salary") - col("avg_salary")).alias("offset"),
        "ties",
    )
    chunk_sums = chunks.groupBy("country", "chunk_seed").applyInPandas(
        lambda chunk: _resample(chunk, resamples),
        "country string, resample int, drawn bigint, total double",
    )
    shifts = chunk_sums.groupBy("country", "resample").agg(
        try_divide(F.sum("total"), F.sum("drawn")).alias("shift")
    )
    bootstrap_stats = shifts.groupBy("country").agg(
        stddev("shift").alias("std_error"),
        percentile("shift", [0.025, 0.975]).alias("ends"),
    )
    bounds = [
        (col("avg_salary") + get("ends", index)).alias(name)
        for index, name in enumerate(["low", "high"])
    ]
    return country_stats.join(bootstrap_stats, "country").select(
        "country", "n", "avg_salary", "std_error", *bounds
    )


def _resample(chunk: pd.DataFrame, resamples: int) -> pd.DataFrame:
    chunk = chunk.sort_values(["offset", "ties"])
    first_row = chunk.iloc[0]
    frequencies = chunk["ties"].to_numpy()
    rng = np.random.default_rng(abs(int(first_row["chunk_seed"])))
    draws = rng.poisson(frequencies, (resamples, len(frequencies)))
    sums = {"drawn": draws.sum(axis=1), "total": draws @ chunk["offset"].to_numpy()}
    return pd.DataFrame(
        {"country": first_row["country"], "resample": range(resamples), **sums}
    )
