"""Additive least squares for a few categorical factors of any cardinality, with one effect per level.

Write-in answers make the cardinality unbounded, which rules out a dense solver, and Spark ML's
iterative solver stops long before rare levels converge. The normal equations are instead solved by
conjugate gradients, preconditioned by the level counts, on one row per combination of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from tallyloom.operators.joins import join_lookup
from tallyloom.workspace import materialize

# The fit has converged when every level's mean residual is within this tolerance.
TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and an effects table: ``by``, ``term`` (factor=level), ``effect`` and ``support`` (a count)."""

    intercept: float
    effects: DataFrame
    factors: Sequence[str]
    by: Sequence[str] = ()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``fitted``. Effects are centred, so unseen levels are treated as average."""
        df = df.withColumn("fitted", lit(self.intercept))
        for factor in self.factors:
            df = join_lookup(
                df.withColumn("term", _term_label(factor)),
                self.effects,
                [*self.by, "term"],
                "support",
                "left",
            )
            df = df.withColumn("fitted", col("fitted") + zeroifnull("effect")).drop(
                "term", "effect", "support"
            )
        return df

    def predict_each(
        self, df: DataFrame, model_ids: Column, num_models: int
    ) -> DataFrame:
        """Like :meth:`predict`, but return one row per ID in the ``model_ids`` array, with the ID in the ``by`` column.

        Model IDs must run from 1 to ``num_models``. Each factor is joined once, regardless of the number of models.
        """
        (model_id_col,) = self.by
        level_effects = self.effects.groupBy("term").agg(
            map_from_entries(collect_list(struct(model_id_col, "effect"))).alias(
                "effects"
            ),
            F.sum("support").alias("support"),
        )
        ordered_effects = transform(
            sequence(lit(1), lit(num_models)),
            lambda model_id: try_element_at("effects", model_id),
        )
        level_effects = materialize(
            level_effects.withColumn("effects", ordered_effects)
        )
        effect_cols = [f"_effects_{factor}" for factor in self.factors]
        fitted = lit(self.intercept)
        for factor, effect_col in zip(self.factors, effect_cols):
            df = join_lookup(
                df.withColumn("term", _term_label(factor)),
                level_effects,
                ["term"],
                "support",
                "left",
            )
            df = df.withColumnRenamed("effects", effect_col).drop("term", "support")
            fitted += zeroifnull(get(effect_col, col(model_id_col) - 1))
        return (
            df.withColumn(model_id_col, explode(model_ids))
            .withColumn("fitted", fitted)
            .drop(*effect_cols)
        )


def fit_additive(
    cell_stats: DataFrame,
    factors: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = TOLERANCE,
) -> AdditiveModel:
    """Fit one model per ``by`` group to rows with non-null string ``factors``, a count ``n`` and a ``mean``.

    ``cell_stats`` is scanned once per iteration, so pass a materialized table. The Chronopoulos and Gear (1989)
    variant computes all inner products together, so each iteration takes one write and one aggregation.
    """
    n = col("n")
    support = col("support")
    residual = col("residual")
    key_cols = [*by, "term"]

    def explode_terms(df: DataFrame, **columns: Column) -> DataFrame:
        terms = explode(array(*map(_term_label, factors))).alias("term")
        return df.select(
            *by, terms, *[column.alias(name) for name, column in columns.items()]
        )

    def sum_by_term(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy(*key_cols).agg(
                *[F.sum(name).alias(name) for name in df.drop(*key_cols).columns]
            )
        )

    (intercept,) = cell_stats.select(
        zeroifnull(F.sum(n * col("mean")) / F.sum(n))
    ).first()
    state = sum_by_term(
        explode_terms(cell_stats, support=n, residual=n * (col("mean") - intercept))
    )
    state = state.withColumns(dict.fromkeys(["effect", "direction", "image"], lit(0.0)))
    mean_residual = residual / support
    previous_norm, step_size = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        residual_model = AdditiveModel(
            0.0,
            state.select(*key_cols, mean_residual.alias("effect"), support),
            factors,
            by,
        )
        weighted_predictions = explode_terms(
            residual_model.predict(cell_stats), response=n * col("fitted")
        )
        state = sum_by_term(
            state.unionByName(weighted_predictions, allowMissingColumns=True)
        )
        norm, curvature, max_residual = state.select(
            F.sum(mean_residual * residual),
            F.sum(mean_residual * col("response")),
            F.max(F.abs(mean_residual)),
        ).first()
        if max_residual is None or max_residual < tolerance:
            return AdditiveModel(
                intercept, state.select(*key_cols, "effect", support), factors, by
            )
        beta, previous_norm = norm / previous_norm, norm
        step_size = norm / (curvature - beta * norm / step_size)
        direction = mean_residual + beta * col("direction")
        direction_matvec = col("response") + beta * col("image")
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * direction_matvec,
        }
        state = state.withColumns(
            {**updates, "direction": direction, "image": direction_matvec}
        ).drop("response")
    raise RuntimeError(
        f"the additive fit did not converge in {MAX_ITERATIONS} iterations"
    )


def _term_label(factor: str) -> Column:
    return concat(lit(f"{factor}="), factor)
