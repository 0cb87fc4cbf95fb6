"""Feature importance of survey questions for salary, controlling for country and education."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    signum,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.numbers import parse_double
from tallyloom.layout import MISSING, positions_of
from tallyloom.operators.cleaning import trim_fields
from tallyloom.operators.codebook import cell_answers, cell_text
from tallyloom.operators.joins import broadcast_if_small, join_lookup
from tallyloom.operators.least_squares import fit_additive
from tallyloom.operators.ordering import sort_by_value, cast_place_to_int
from tallyloom.operators.quantiles import percentile_rank, rank_values
from tallyloom.operators.records import explode_cells, with_fields
from tallyloom.operators.responses import filter_valid_salaries
from tallyloom.workspace import materialize

CONTROLS = ("country", "education")

# Shrinkage threshold in standard errors. Answer effects within it are set to zero, and larger ones are shrunk.
_NOISE_LEVEL = 2


def salary_drivers(lines: DataFrame, fields: DataFrame, folds: int = 5) -> DataFrame:
    """Rank questions by the log salary variance they explain after controlling for country and education.

    Residuals are converted to percentile ranks, so that salaries reported per month or in cents do not dominate.
    For each question, a record's residual is predicted as the sum of its answers' out-of-fold mean residuals.
    ``explained_share`` is the squared correlation of predicted and actual residuals, or 0 if the correlation is
    not positive. Cross-validation avoids favouring high-cardinality questions. Duplicate lines share a fold.
    Records with the same cell value share a prediction, so the computation runs on per-cell aggregates.
    """
    excluded_positions = list(positions_of(*CONTROLS, "salary"))
    questions = fields.filter(
        (col("kind") != "id") & ~col("field_no").isin(excluded_positions)
    )
    records = _residuals(lines).withColumn("fold", pmod(xxhash64("line"), lit(folds)))
    totals = (
        explode_cells(records, ["fold", "residual"])
        .join(broadcast_if_small(questions), "field_no", "left_semi")
        .groupBy("field_no", "cell", "fold")
        .agg(
            count("*").alias("n"),
            F.sum("residual").alias("total"),
            F.sum(col("residual") ** 2).alias("squares"),
        )
        .join(broadcast_if_small(questions), "field_no")
    )
    cell_stats = materialize(
        totals.select(
            "field_name", "fold", "n", "total", "squares", _levels().alias("levels")
        ).withColumn("cell_id", monotonically_increasing_id())
    )
    scores = questions.join(
        _explained_variance(_predict_out_of_fold(cell_stats)), "field_name", "left"
    ).fillna(0)
    importances = scores.select(
        "field_name", "section_name", "kind", "n_answered", "explained_share"
    )
    return cast_place_to_int(
        sort_by_value(importances, "explained_share", "field_name")
    )


def _residuals(lines: DataFrame) -> DataFrame:
    parsed = with_fields(lines, positions_of(*CONTROLS, "salary"))
    valid_records = trim_fields(
        filter_valid_salaries(
            parsed.filter(col("line_kind") == "record"), positive=True
        ),
        CONTROLS,
    )
    keys, n = [*CONTROLS, "salary"], col("n")
    salary_counts = materialize(valid_records.groupBy(*keys).agg(count("*").alias("n")))
    mean_log_salary = F.sum(n * log("salary")) / F.sum(n)
    group_stats = materialize(
        salary_counts.groupBy(*CONTROLS).agg(
            F.sum(n).alias("n"), mean_log_salary.alias("mean")
        )
    )
    # Round so that residuals differing only by numerical error in the fit get the same rank.
    residual = F.round(log("salary") - col("fitted"), 8)
    residuals = materialize(
        fit_additive(group_stats, CONTROLS)
        .predict(salary_counts)
        .select(*keys, n, residual.alias("gap"))
    )
    ranks = rank_values(residuals, [], "gap", weight="n").select(
        "gap", (percentile_rank() - 0.5).alias("residual")
    )
    return join_lookup(
        valid_records, materialize(residuals.join(ranks, "gap")), keys, weight="n"
    ).select("line", "residual")


def _levels() -> Column:
    """Return a cell's distinct answers as levels. Numbers use log2 bins of width 0.5, and missing is its own level."""
    number = parse_double(cell_text())
    bin_label = (signum(number) * floor(2 * log2(1 + F.abs(number)))).cast("string")
    bin_labels = array_compact(array(bin_label))
    answers = array_distinct(cell_answers())
    levels = when(col("kind") == "number", bin_labels).otherwise(answers)
    return when(size(levels) > 0, levels).otherwise(lit([MISSING]))


def _predict_out_of_fold(cell_stats: DataFrame) -> DataFrame:
    """Add an out-of-fold ``prediction`` for each cell."""
    keys = ["field_name", "level", "fold"]
    exploded = cell_stats.withColumn("level", explode("levels"))
    sum_cols = ("n", "total", "squares")
    fold_totals = exploded.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    n, total, sum_squares = (
        F.sum(name).over(Window.partitionBy("field_name", "level")) - col(name)
        for name in sum_cols
    )
    # Apply non-negative garrote shrinkage. Without it, noise from the items of a long list masks the real effects.
    signal = total**2 - _NOISE_LEVEL**2 * sum_squares
    effect = zeroifnull(when(signal > 0, try_divide(signal, total * n)))
    effects = materialize(
        fold_totals.select(*keys, col("n").alias("records"), effect.alias("effect"))
    )
    scored = join_lookup(exploded, effects, keys, weight="records")
    predictions = scored.groupBy("cell_id").agg(F.sum("effect").alias("prediction"))
    return cell_stats.join(predictions, "cell_id")


def _explained_variance(cell_stats: DataFrame) -> DataFrame:
    n, prediction = col("n"), col("prediction")
    predicted_sum = F.sum(n * prediction)
    actual_sum = F.sum("total")
    co_moment = F.sum(prediction * col("total")) - predicted_sum * actual_sum / F.sum(n)
    sum_squares_product = (
        F.sum(n * prediction**2) - predicted_sum**2 / F.sum(n)
    ) * (F.sum("squares") - actual_sum**2 / F.sum(n))
    return cell_stats.groupBy("field_name").agg(
        F.sum(when(~array_contains("levels", MISSING), n)).alias("n_answered"),
        when(
            (co_moment > 0) & (sum_squares_product > 0),
            co_moment**2 / sum_squares_product,
        ).alias("explained_share"),
    )
