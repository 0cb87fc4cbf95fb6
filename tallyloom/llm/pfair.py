"""Parallel earliest-deadline-first (EDF) scheduling of unit-length blocks (Dekel and Sahni, 1983).

The timeline is partitioned into intervals. The first pass schedules each interval using only the blocks released in
it. The unscheduled blocks determine the backlog at each interval boundary. The second pass starts from those backlogs
and assigns the same slots as a single sequential pass would.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, floor

# Shrink windows by this fraction of a slot so that floating-point error cannot widen one that ends on a slot
# boundary. Any value below 0.5 keeps every deadline feasible and leaves no slot idle.
_EPSILON = 1e-7

# Number of blocks that justifies a separate task; also the maximum number of rows per output batch.
_TASK_BLOCKS = 10_000


@dataclass(frozen=True)
class Tiers:
    """Sources grouped into tiers for scheduling.

    Each tier has ``members`` sources with the same weight and number of ``blocks``, and therefore the same windows.
    The weights of all sources sum to 1. Ties are broken by lowest tier index, then by lowest member index.
    """

    weights: np.ndarray
    blocks: np.ndarray
    members: np.ndarray

    def stretches(self, count: int) -> list[tuple[int, int]]:
        """Return at most ``count`` slot intervals that cover all windows and have roughly equal block counts."""
        slots = range(math.ceil((self.blocks / self.weights).max(initial=0)) + 1)
        total = self.blocks @ self.members

        def estimate_blocks_due(slot: int) -> float:
            return (np.minimum(slot * self.weights, self.blocks) * self.members).sum()

        boundaries = {
            bisect_left(slots, total * index / count, key=estimate_blocks_due)
            for index in range(count)
        }
        return list(pairwise(sorted(boundaries | {len(slots)})))

    def released(self, slot: int) -> np.ndarray:
        """Return, for each tier, the number of blocks per member released before ``slot``."""
        min_count = np.clip(np.floor(slot * self.weights) - 1, 0, self.blocks).astype(
            np.int64
        )
        candidates = np.minimum(min_count + np.arange(3)[:, None], self.blocks)
        return min_count + (
            (candidates < self.blocks)
            & ((candidates / self.weights + _EPSILON).astype(np.int64) < slot)
        ).sum(axis=0)

    def run(
        self, start: int, stop: int, backlog: np.ndarray | int = 0
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield an interval's ``(tier, member, block, slot)`` assignments, given each tier's initial ``backlog``."""
        weights = self.weights.tolist()
        blocks = self.blocks.tolist()
        members = self.members.tolist()
        scheduled_counts = (self.released(start) * self.members - backlog).tolist()
        release_heap = []
        ready_heap = []

        def enqueue_next_block(tier: int) -> None:
            block = scheduled_counts[tier] // members[tier]
            weight = weights[tier]
            if block < blocks[tier]:
                release = math.floor(block / weight + _EPSILON)
                deadline = math.ceil((block + 1) / weight - _EPSILON)
                heapq.heappush(release_heap, (release, deadline, tier))

        for tier in range(len(scheduled_counts)):
            enqueue_next_block(tier)
        slot = start
        while ready_heap or release_heap:
            slot = slot if ready_heap else max(slot, release_heap[0][0])
            if slot >= stop:
                return
            while release_heap and release_heap[0][0] <= slot:
                heapq.heappush(ready_heap, heapq.heappop(release_heap)[1:])
            _, tier = ready_heap[0]
            block, member = divmod(scheduled_counts[tier], members[tier])
            yield tier, member, block, slot
            scheduled_counts[tier] += 1
            slot += 1
            if member + 1 == members[tier]:
                heapq.heappop(ready_heap)
                enqueue_next_block(tier)

    def left_alone(self, start: int, stop: int) -> np.ndarray:
        """Return each tier's backlog at the end of an interval, assuming no initial backlog."""
        remaining = (
            (self.released(stop) - self.released(start)) * self.members
        ).tolist()
        for tier, *_ in self.run(start, stop):
            remaining[tier] -= 1
        return np.array(remaining, np.int64)

    def left_over(
        self, start: int, stop: int, backlog: np.ndarray, alone: np.ndarray
    ) -> np.ndarray:
        """Return each tier's backlog at the end of an interval, given its initial ``backlog``.

        This is ``alone`` (the result of :meth:`left_alone`) plus the latest-deadline blocks displaced by ``backlog``.
        All deadlines are met, so only a source's most recently released block can remain unscheduled.
        """
        released = self.released(stop)
        demand = (released - self.released(start)) * self.members + backlog
        excess = max(int((demand - alone).sum()) - (stop - start), 0)
        latest_first = np.argsort(
            np.ceil(released / self.weights - _EPSILON), kind="stable"
        )[::-1]
        deferrable = (np.minimum(demand, self.members) - alone)[latest_first]
        remaining = alone.copy()
        remaining[latest_first] += np.clip(
            excess - (np.cumsum(deferrable) - deferrable), 0, deferrable
        )
        return remaining


def scheduling_window(block: Column, weight: Column) -> tuple[Column, Column]:
    """Return a block's release slot (inclusive) and deadline slot (exclusive)."""
    return floor(block / weight + _EPSILON), ceil((block + 1) / weight - _EPSILON)


def build_schedule(spark: SparkSession, tiers: Tiers, tasks: int) -> DataFrame:
    """Assign a ``slot`` to each ``(tier, member, block)``. The result is independent of the number of ``tasks``."""
    intervals = tiers.stretches(
        min(tasks, 1 + int(tiers.blocks @ tiers.members) // _TASK_BLOCKS)
    )

    def iter_interval_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
        return (
            interval_id for batch in batches for interval_id in batch["id"].to_pylist()
        )

    def compute_local_backlogs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for interval_id in iter_interval_ids(batches):
            yield pa.record_batch(
                {
                    "id": [interval_id],
                    "left": [tiers.left_alone(*intervals[interval_id]).tobytes()],
                }
            )

    backlogs = [np.zeros_like(tiers.members)]
    num_boundaries = len(intervals) - 1
    if num_boundaries:
        local_backlogs = spark.range(
            num_boundaries, numPartitions=num_boundaries
        ).mapInArrow(compute_local_backlogs, "id bigint, left binary")
        for interval_id, remaining in sorted(local_backlogs.collect()):
            backlogs.append(
                tiers.left_over(
                    *intervals[interval_id],
                    backlogs[-1],
                    np.frombuffer(remaining, np.int64),
                )
            )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for interval_id in iter_interval_ids(batches):
            assignments = tiers.run(*intervals[interval_id], backlogs[interval_id])
            while chunk := list(islice(assignments, _TASK_BLOCKS)):
                yield pa.record_batch(
                    [pa.array(values) for values in zip(*chunk)],
                    ["tier", "member", "block", "slot"],
                )

    schema = "tier bigint, member bigint, block bigint, slot bigint"
    return spark.range(len(intervals), numPartitions=len(intervals)).mapInArrow(
        assign_slots, schema
    )
