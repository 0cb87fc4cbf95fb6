"""Incremental salary aggregates that retract a respondent's previous answer on resubmission."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, log2

from tallyloom.operators.responses import latest_responses
from tallyloom.sources.deltas import DeltaTable, filter_by_keys

_RESPONDENT_KEY = ["person", "anonymous", "wave"]


class IncrementalSalaryMeans:
    """Maintains the salary count and mean per ``by`` group, stored at ``path`` with the contributing responses.

    Retracting a salary from a floating-point sum would leave residual rounding error. To avoid this, each salary is
    decomposed into a base-2 exponent and an integer mantissa, and the mantissas are summed exactly per exponent.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str]):
        self._log = DeltaTable(
            spark, path, lambda df: latest_responses(df).sortWithinPartitions("person")
        )
        self._by = by

    def revise(self, updates: DataFrame) -> None:
        """Upsert the materialized ``updates`` by respondent and adjust the totals. This operation is idempotent."""
        key_cols = {
            "person": coalesce("respondent_id", "response_id"),
            "anonymous": col("respondent_id").isNull(),
        }
        updates = updates.withColumns(key_cols)
        log_entries = updates.dropna(subset="salary")
        terms = self._terms(updates, 1)
        if self._log.exists():
            history = filter_by_keys(
                self._log.stored_rows().select(*updates.columns),
                updates,
                _RESPONDENT_KEY,
            )
            superseded = latest_responses(history)
            tombstones = updates.filter(col("salary").isNull()).join(
                superseded, _RESPONDENT_KEY, "left_semi"
            )
            log_entries = log_entries.unionByName(tombstones)
            terms = terms.union(self._terms(superseded, -1)).union(
                self._log.summary().select(*terms.columns)
            )
        totals = terms.groupBy(*self._by, "power").agg(
            F.sum("n").alias("n"), F.sum("units").alias("units")
        )
        self._log.append(log_entries, summary=totals.filter(col("n") > 0))

    def means(self) -> DataFrame:
        """Return ``n`` and ``avg_salary`` for each group."""
        total = F.sum(col("units") * F.pow(2, "power"))
        groups = self._log.summary().groupBy(*self._by)
        return groups.agg(
            F.sum("n").alias("n"), (total / F.sum("n")).alias("avg_salary")
        )

    def _terms(self, responses: DataFrame, sign: int) -> DataFrame:
        # A double has 53 bits of precision, and its smallest positive value is 2 ** -1074.
        exponent = greatest(floor(log2(F.abs("salary"))) - 53, lit(-1074))
        mantissa = (
            (sign * col("salary") / F.pow(2, exponent))
            .cast("bigint")
            .cast("decimal(38,0)")
        )
        columns = exponent.alias("power"), lit(sign).alias("n"), mantissa.alias("units")
        return responses.dropna(subset="salary").select(*self._by, *columns)
