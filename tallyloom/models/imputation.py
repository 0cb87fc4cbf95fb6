"""Mean salary by country, corrected for non-response using multiple imputation.

Respondents who omit their salary differ from those who report it, so the observed mean is biased.
Each imputation fills missing values with random draws from a model that is itself drawn from its
posterior, and the between-imputation variance widens the confidence interval (Rubin, 1987). This
assumes that salary is missing at random given wave, country and background.

All positive salaries are used to fit the models, and any response can be a donor. Donors are sampled with the
approximate Bayesian bootstrap (Rubin and Schenker, 1986), so their weights vary between imputations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    lit,
    log,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from tallyloom.functions.draws import normal, uniform
from tallyloom.functions.numbers import parse_double
from tallyloom.functions.statistics import t_critical_95
from tallyloom.functions.text import null_if_missing
from tallyloom.layout import MIN_GROUP_SIZE, MISSING
from tallyloom.models.training import experience_band
from tallyloom.operators.aggregates import filter_by_min_group_size
from tallyloom.operators.cleaning import trim_and_drop_missing
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.least_squares import AdditiveModel, fit_additive
from tallyloom.operators.responses import distinct_responses
from tallyloom.operators.scans import number_rows_by_group, with_range_buckets
from tallyloom.workspace import materialize

BACKGROUND_FIELDS = ("professional", "education", "experience")
FACTORS = ("period", "country", *BACKGROUND_FIELDS)

# In log salary units, and much smaller than the random perturbation applied to each model.
_FIT_TOLERANCE = 1e-6


def salary_multiple_imputation(
    responses: DataFrame,
    imputations: int = 10,
    seed: int = 0,
    min_count: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the observed and pooled mean salary for each country with at least ``min_count`` positive salaries.

    The pooled mean covers all responses. ``low`` and ``high`` bound its 95% confidence interval, computed on a log
    scale because the mean is positive and skewed. ``missing_information`` is the fraction of its variance that is
    due to non-response.
    """
    if min(imputations, min_count) < 2:
        raise ValueError(
            "variances need at least two imputations, and two salaries per country"
        )
    all_imputation_ids = sequence(lit(1), lit(imputations))
    df = materialize(_prepare_responses(responses))
    observed_stats = materialize(
        df.groupBy("country").agg(
            *_moments("given"), avg(log("salary")).alias("mean_log")
        )
    )
    df = _with_salary_band(
        join_lookup(
            with_range_buckets(df, "response_id", "id_range"),
            observed_stats,
            ["country"],
            "n_given",
        )
    )
    df = materialize(df)
    donors, country_pools = number_rows_by_group(
        df.dropna(subset="salary"), ["country"], "response_id", "id_range"
    )
    recipients = filter_by_min_group_size(
        df.filter(col("salary").isNull()), "n_given", min_count
    )
    columns = ["response_id", *FACTORS, "standing"]
    donors = materialize(donors.select(*columns, "salary", "place"))
    filled = _impute_background(
        donors.unionByName(recipients.select(*columns), allowMissingColumns=True),
        df,
        all_imputation_ids,
        seed,
    )

    observed, missing = filled.filter(col("salary").isNotNull()), filled.filter(
        col("salary").isNull()
    )
    models = _draw_salary_models(observed, all_imputation_ids, seed)
    observed, missing = (
        models.predict_each(
            join_lookup(subset, country_pools, ["country"], "size"),
            _imputation_ids(all_imputation_ids),
            imputations,
        )
        for subset in (observed, missing)
    )
    # This join has one row per response and imputation, so it uses only numeric columns: a single key encodes
    # the donor and imputation, and ``before`` identifies the country.
    donor_key, sampled_donor_key = (
        (index * imputations + col("imputation")).alias("donor")
        for index in (col("place"), _donor_index(["country"], "salary", seed))
    )
    residuals = observed.select(
        donor_key,
        "before",
        "imputation",
        (log("salary") - col("fitted")).alias("residual"),
    )
    imputed_stats = (
        missing.select(sampled_donor_key, "fitted")
        .join(residuals.hint("merge"), "donor")
        .withColumn("salary", exp(col("fitted") + col("residual")))
        .groupBy("before", "imputation")
        .agg(*_moments("drawn"))
        .join(country_pools, "before")
    )
    eligible_stats = filter_by_min_group_size(
        observed_stats, "n_given", min_count
    ).withColumn("imputation", explode(all_imputation_ids))
    return _pool_estimates(
        eligible_stats.join(imputed_stats, ["country", "imputation"], "left").fillna(0),
        imputations,
    )


def _prepare_responses(responses: DataFrame) -> DataFrame:
    deduplicated = distinct_responses(
        trim_and_drop_missing(responses, ["country"]),
        col("wave").cast("string").alias("period"),
        "country",
        null_if_missing("professional").alias("professional"),
        null_if_missing("education").alias("education"),
        experience_band().alias("experience"),
        parse_double("salary").alias("salary"),
    )
    return deduplicated.withColumn("salary", when(col("salary") > 0, col("salary")))


def _with_salary_band(df: DataFrame) -> DataFrame:
    """Add ``standing``, the salary band relative to the country's mean log salary."""
    band = floor(4 * (log("salary") - col("mean_log"))).cast("string")
    band_or_missing = coalesce(band, lit(MISSING)).alias("standing")
    return df.select(
        "response_id", "id_range", *FACTORS, "salary", "n_given", band_or_missing
    )


def _imputation_ids(all_imputation_ids: Column) -> Column:
    """Return the imputation IDs a row applies to. A row shared by all is stored once, with a null ``imputation``."""
    return when(col("imputation").isNull(), all_imputation_ids).otherwise(
        array("imputation")
    )


def _donor_index(pool_keys: Sequence[str], question: str, seed: int) -> Column:
    """Return the row number of a random donor from this imputation's bootstrap resample of the donor pool."""
    sample_index = floor(
        col("size") * uniform(seed, "imputation", lit(question), "response_id")
    )
    return (
        col("before")
        + floor(
            col("size")
            * uniform(seed, "imputation", lit(question), *pool_keys, sample_index)
        )
        + 1
    )


def _impute_background(
    df: DataFrame, donor_candidates: DataFrame, all_imputation_ids: Column, seed: int
) -> DataFrame:
    """Impute missing background answers from donors. Complete rows appear once, the others once per ``imputation``.

    Donors are matched on salary band, to preserve the answer's association with salary, and on the
    preceding background fields. If no donor matches, the missing answer remains a separate level.
    """
    df = df.withColumn("imputation", lit(None).cast("int"))
    for position, question in enumerate(BACKGROUND_FIELDS):
        pool_keys = ["standing", *BACKGROUND_FIELDS[:position]]
        donors, pools = number_rows_by_group(
            donor_candidates.dropna(subset=[*pool_keys, question]),
            pool_keys,
            "response_id",
            "id_range",
        )
        donor_answers = donors.select(
            col("place").alias("donor"), col(question).alias("answer")
        )
        imputed = (
            join_lookup(
                df.filter(col(question).isNull()),
                pools,
                pool_keys,
                weight="size",
                how="left",
            )
            .withColumn("imputation", explode(_imputation_ids(all_imputation_ids)))
            # Salt the null join keys of rows without a donor pool to avoid skew. The negative keys never match.
            .withColumn(
                "donor",
                coalesce(
                    _donor_index(pool_keys, question, seed),
                    F.hash("response_id") - 2**32,
                ),
            )
            .join(donor_answers.hint("merge"), "donor", "left")
            .withColumn(question, coalesce("answer", lit(MISSING)))
        )
        df = df.filter(col(question).isNotNull()).unionByName(
            materialize(imputed.select(*df.columns))
        )
    return df


def _draw_salary_models(
    observed: DataFrame, all_imputation_ids: Column, seed: int
) -> AdditiveModel:
    """Fit a log salary model per imputation, sampling its effects by perturbing cell means by their standard errors."""
    log_salary, n = log("salary"), col("n")
    partial_stats = observed.groupBy("imputation", *FACTORS).agg(
        count("*").alias("n"),
        avg(log_salary).alias("mean"),
        var_pop(log_salary).alias("variance"),
    )
    # A cell has at most two partial aggregates: one for its complete rows and one for its imputed rows.
    cell_size = F.sum(n)
    mean_diff = F.max("mean") - F.min("mean")
    sum_squares = (
        F.sum(n * col("variance"))
        + mean_diff * mean_diff * F.min(n) * (cell_size - F.min(n)) / cell_size
    )
    cell_stats = materialize(
        partial_stats.withColumn(
            "imputation", explode(_imputation_ids(all_imputation_ids))
        )
        .groupBy("imputation", *FACTORS)
        .agg(
            cell_size.alias("n"),
            (F.sum(n * col("mean")) / cell_size).alias("mean"),
            (sum_squares / cell_size).alias("variance"),
        )
    )
    within_variance = try_divide(F.sum(n * col("variance")), F.sum(n - 1))
    (sigma,) = cell_stats.select(
        sqrt(coalesce(within_variance, var_pop("mean"), lit(0)))
    ).first()
    perturbed = cell_stats.withColumn(
        "mean", col("mean") + sigma / sqrt(n) * normal(seed, "imputation", *FACTORS)
    )
    return fit_additive(perturbed, FACTORS, by=["imputation"], tolerance=_FIT_TOLERANCE)


def _moments(suffix: str) -> list[Column]:
    agg_funcs = {"n": count, "mean": avg, "var": var_pop}
    return [
        agg_func("salary").alias(f"{name}_{suffix}")
        for name, agg_func in agg_funcs.items()
    ]


def _pool_estimates(imputation_stats: DataFrame, imputations: int) -> DataFrame:
    """Pool estimates using Rubin's rules, with the small-sample degrees of freedom of Barnard and Rubin (1999)."""
    n_observed = col("n_given")
    n_imputed = col("n_drawn")
    n = n_observed + n_imputed
    mean_diff = col("mean_drawn") - col("mean_given")
    mean = col("mean_given") + mean_diff * n_imputed / n
    sum_squares = (
        n_observed * col("var_given")
        + n_imputed * col("var_drawn")
        + mean_diff * mean_diff * n_observed * n_imputed / n
    )
    between_variance = (1 + 1 / imputations) * var_samp(mean)
    total_variance = avg(sum_squares / (n - 1) / n) + between_variance
    pooled = imputation_stats.groupBy("country").agg(
        first(n).alias("n"),
        first(n_observed).alias("n_observed"),
        first("mean_given").alias("observed_salary"),
        avg(mean).alias("avg_salary"),
        sqrt(total_variance).alias("std_error"),
        zeroifnull(try_divide(between_variance, total_variance)).alias(
            "missing_information"
        ),
    )
    sample_size = col("n")
    missing_info = col("missing_information")
    dof = 1 / (
        missing_info * missing_info / (imputations - 1)
        + (sample_size + 2) / sample_size / (sample_size - 1) / (1 - missing_info)
    )
    ci_factor = exp(t_critical_95(dof) * col("std_error") / col("avg_salary"))
    return pooled.withColumns(
        {"low": col("avg_salary") / ci_factor, "high": col("avg_salary") * ci_factor}
    )
