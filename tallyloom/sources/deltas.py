"""A log-structured snapshot table whose amortized append cost is roughly proportional to the batch size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.joins import broadcast_if_small
from tallyloom.sources.snapshots import SnapshotTable

# Segment ID reserved for the summary. Data segments are numbered from 1, oldest first.
_SUMMARY = 0

# Maximum number of values in an IN filter pushed down to the scan.
_MAX_PUSHDOWN_VALUES = 1000


class DeltaTable:
    """Stores batches in segments, with an optional small summary that is replaced in the same commit as each batch.

    Each append compacts the latest segments into the batch while the next one has at most twice the rows merged so
    far. This keeps both write amplification and the segment count logarithmic. ``resolve`` may drop superseded rows
    from a segment as it is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = SnapshotTable(spark, path, partition_by="segment")
        self._resolve = resolve

    def exists(self) -> bool:
        return self._table.exists()

    def stored_rows(self) -> DataFrame:
        """Return the rows of all data segments, including superseded rows."""
        return self._table.read(self._segments()).drop("segment")

    def summary(self) -> DataFrame:
        return self._table.read([_SUMMARY]).drop("segment")

    def append(self, batch_df: DataFrame, summary: DataFrame | None = None) -> None:
        """Atomically append the batch and replace the previous summary with ``summary``."""
        segments = self._segments()
        compacted_segments = []
        row_count = batch_df.count()
        segment_id = max(segments, default=_SUMMARY) + 1
        while (
            segments
            and (segment_row_count := self._table.read(segments[-1:]).count())
            <= 2 * row_count
        ):
            compacted_segments.append(segments.pop())
            row_count += segment_row_count
        if compacted_segments:
            batch_df = batch_df.unionByName(
                self._table.read(compacted_segments).select(*batch_df.columns)
            )
        df = self._resolve(batch_df).withColumn("segment", lit(segment_id))
        if summary is not None:
            df = df.unionByName(
                summary.withColumn("segment", lit(_SUMMARY)), allowMissingColumns=True
            )
        self._table.replace(df, [_SUMMARY, *compacted_segments])

    def _segments(self) -> list[int]:
        return [
            segment_id
            for segment_id in self._table.partitions()
            if segment_id != _SUMMARY
        ]


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` with the materialized table ``keys_df`` on ``keys``.

    If the first key has few distinct values in ``keys_df``, they are also pushed down to skip files and row groups.
    """
    values = [
        value
        for (value,) in keys_df.select(keys[0])
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(values) <= _MAX_PUSHDOWN_VALUES:
        df = df.filter(col(keys[0]).isin(values))
    return df.join(broadcast_if_small(keys_df.select(*keys)), list(keys), "left_semi")
