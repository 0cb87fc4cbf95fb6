"""Exchange clustering: word classes that maximise the likelihood of a class bigram model (Kneser and Ney, 1993).

The items being clustered are *units*, identified by integer IDs. Their bigram counts stay in a DataFrame, and tasks
find the best class for each unit given the current class counts. Only a subset of the units is reassigned in each
iteration, so that concurrent updates rarely cancel each other out (Uszkoreit and Brants, 2008).
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallyloom.llm.batches import (
    split_batch_by_bytes,
    chunk_by_size,
    flatten_bytes,
    run_starts,
    split_bytes,
    unpack,
)
from tallyloom.session import shuffle_partitions
from tallyloom.workspace import materialize

# The unit that marks the start and end of each text. It is the only member of the class with the same ID.
BOUNDARY = 0

_STEPS_PER_SWEEP = 3
_SIDES = ("next", "previous")
_CONTEXTS_SCHEMA = "unit int, next_units binary, next_counts binary, previous_units binary, previous_counts binary"

# Memory limits: bigram counts a task merges at once, bigram counts in an average shard, and gains held at once.
_MERGED_COUNTS = 1_000_000
_SHARD_CELLS = 4_000_000
_GAIN_CELLS = 500_000

# Enough shards for hash partitioning to distribute them evenly across tasks.
_MIN_SHARDS = 1024

Counts = tuple[np.ndarray, np.ndarray]


def shard_count(num_units: int, tokens: int, num_partitions: int) -> int:
    """Return the number of bigram shards. Distinct bigrams cannot outnumber either the tokens or the unit pairs."""
    return min(
        num_units,
        max(
            _MIN_SHARDS,
            num_partitions,
            2 * min(tokens, num_units * num_units) // _SHARD_CELLS,
        ),
    )


def count_contexts(
    texts: DataFrame,
    encode: Callable[[pa.Array], np.ndarray],
    num_units: int,
    tokens: int,
) -> DataFrame:
    """Return a materialized DataFrame with the next and previous units of each ``unit``, and their bigram counts.

    ``encode`` maps a batch of texts to a flat array of unit IDs, with ``BOUNDARY`` after each text. ``tokens`` is the
    total length of those arrays. Counts are aggregated incrementally both before and after the shuffle, so task
    memory does not grow with the corpus.
    """
    num_shards = shard_count(num_units, tokens, shuffle_partitions(texts.sparkSession))
    cell_dtype = (
        np.int32 if 2 * (num_units // num_shards + 1) * num_units < 2**31 else np.int64
    )

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for batch in batches:
            for chunk in split_batch_by_bytes(batch):
                unit_ids = encode(chunk["text"]).astype(np.int64)
                yield np.unique(
                    np.roll(unit_ids, 1) * num_units + unit_ids, return_counts=True
                )

    def shard_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bigrams, counts in map(
            _merge_counts, _chunk_counts(count_bigrams(batches))
        ):
            first, second = np.divmod(bigrams, num_units)
            for side, (unit, neighbour) in enumerate(
                [(first, second), (second, first)]
            ):
                row, shard = np.divmod(unit, num_shards)
                order = np.argsort(
                    shard.astype(np.min_scalar_type(num_shards)), kind="stable"
                )
                starts = run_starts(shard[order])
                cells = ((2 * row + side) * num_units + neighbour).astype(cell_dtype)
                packed = [
                    split_bytes(values[order], np.append(starts, len(order)))
                    for values in (cells, counts)
                ]
                yield pa.record_batch(
                    [shard[order[starts]].astype(np.int32), *packed],
                    ["shard", "cells", "counts"],
                )

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            (unpack(batch["cells"], cell_dtype), unpack(batch["counts"], np.int64))
            for batch in batches
        )
        merged = []
        for chunk in _chunk_counts(parts):
            merged = [_merge_counts(merged + chunk)]
        cells, counts = merged[0]
        rows, sides = np.divmod(cells // num_units, 2)
        distinct_rows = rows[run_starts(rows)]
        columns = {
            "unit": (distinct_rows * num_shards + key[0].as_py()).astype(np.int32)
        }
        for side_index, side in enumerate(_SIDES):
            side_mask = sides == side_index
            offsets = np.append(
                np.searchsorted(rows[side_mask], distinct_rows), side_mask.sum()
            )
            columns[f"{side}_units"] = split_bytes(
                (cells[side_mask] % num_units).astype(np.int32), offsets
            )
            columns[f"{side}_counts"] = split_bytes(counts[side_mask], offsets)
        yield pa.record_batch(columns)

    return materialize(
        texts.mapInArrow(shard_bigrams, "shard int, cells binary, counts binary")
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _CONTEXTS_SCHEMA)
    )


def exchange_classes(
    contexts: DataFrame, num_units: int, num_classes: int, num_sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignment and the class transition counts.

    Classes are initialised round-robin, and each sweep considers every unit for reassignment once.
    The result is the assignment with the highest likelihood across all iterations.
    """
    assignment = np.append(BOUNDARY, 1 + np.arange(num_units - 1) % (num_classes - 1))
    transitions = _count_transitions(contexts, assignment, num_classes)
    best = assignment, transitions
    for step in range(num_sweeps * _STEPS_PER_SWEEP):
        is_selected = (
            pmod(F.hash("unit", lit(step // _STEPS_PER_SWEEP)), lit(_STEPS_PER_SWEEP))
            == step % _STEPS_PER_SWEEP
        )
        new_assignment = _reassign_units(
            contexts.filter(is_selected & (col("unit") != BOUNDARY)),
            assignment,
            transitions,
        )
        if not np.array_equal(new_assignment, assignment):
            assignment = new_assignment
            transitions = _count_transitions(contexts, new_assignment, num_classes)
            best = max(
                best,
                (assignment, transitions),
                key=lambda state: class_log_likelihood(state[1]),
            )
    return best


def class_log_likelihood(transitions: np.ndarray) -> float:
    """Return the log likelihood of the training text, up to a constant that is independent of the assignment."""
    return float(
        _x_log_x(transitions).sum() - 2 * _x_log_x(transitions.sum(axis=1)).sum()
    )


def exchange_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the log likelihood gain of adding each unit to each class, after removing it from its current class.

    ``next_counts`` and ``prev_counts`` count each unit's neighbours by class. They exclude self-transitions, which
    are given in ``self_counts``.
    """
    unit_indices = np.arange(len(current_classes))
    diagonal = np.arange(len(transitions))
    unit_counts = (next_counts.sum(axis=1) + self_counts)[:, None]
    leave_one_out = np.tile(transitions.astype(float), (len(unit_indices), 1, 1))
    leave_one_out[unit_indices, current_classes, :] -= next_counts
    leave_one_out[unit_indices, :, current_classes] -= prev_counts
    leave_one_out[unit_indices, current_classes, current_classes] -= self_counts
    class_counts = transitions.sum(axis=1) - unit_counts * (
        diagonal == current_classes[:, None]
    )

    # Neighbour counts are sparse for most units, so skip the zero entries, which contribute no gain.
    outgoing_gains = np.zeros_like(leave_one_out)
    incoming_gains = np.zeros_like(leave_one_out)
    unit, neighbour_class = np.nonzero(next_counts)
    outgoing_gains[unit, :, neighbour_class] = _x_log_x_delta(
        leave_one_out[unit, :, neighbour_class],
        next_counts[unit, neighbour_class, None],
    )
    unit, neighbour_class = np.nonzero(prev_counts)
    incoming_gains[unit, neighbour_class, :] = _x_log_x_delta(
        leave_one_out[unit, neighbour_class, :],
        prev_counts[unit, neighbour_class, None],
    )
    outgoing_gains[:, diagonal, diagonal] = _x_log_x_delta(
        leave_one_out[:, diagonal, diagonal],
        next_counts + prev_counts + self_counts[:, None],
    )
    incoming_gains[:, diagonal, diagonal] = 0
    return (
        outgoing_gains.sum(axis=2)
        + incoming_gains.sum(axis=1)
        - 2 * _x_log_x_delta(class_counts, unit_counts)
    )


def _count_transitions(
    contexts: DataFrame, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_classes, num_classes), np.int64)
        for batch in batches:
            next_counts, self_counts = _neighbour_classes(
                batch, "next", assignment, num_classes
            )
            current_classes = assignment[batch["unit"].to_numpy()]
            np.add.at(totals, current_classes, next_counts.astype(np.int64))
            np.add.at(
                totals, (current_classes, current_classes), self_counts.astype(np.int64)
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = contexts.select("unit", "next_units", "next_counts").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    transitions = np.zeros(num_classes * num_classes, np.int64)
    transitions[cells.to_numpy()] = counts.to_numpy()
    return transitions.reshape(num_classes, num_classes)


def _reassign_units(
    contexts: DataFrame, assignment: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a copy of ``assignment`` with each unit in ``contexts`` assigned to its highest-gain class."""
    num_classes = len(transitions)
    chunk_size = max(1, _GAIN_CELLS // num_classes**2)

    def select_best_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, batch.num_rows, chunk_size)
            ):
                current_classes = assignment[chunk["unit"].to_numpy()]
                next_counts, self_counts = _neighbour_classes(
                    chunk, "next", assignment, num_classes
                )
                prev_counts, _ = _neighbour_classes(
                    chunk, "previous", assignment, num_classes
                )
                gains = exchange_gains(
                    transitions, current_classes, next_counts, prev_counts, self_counts
                )
                gains[:, BOUNDARY] = -np.inf
                yield pa.record_batch(
                    {"unit": chunk["unit"], "class": gains.argmax(axis=1)}
                )

    unit_ids, best_classes = (
        contexts.mapInArrow(select_best_classes, "unit int, class bigint")
        .toArrow()
        .columns
    )
    new_assignment = assignment.copy()
    new_assignment[unit_ids.to_numpy()] = best_classes.to_numpy()
    return new_assignment


def _neighbour_classes(
    batch: pa.RecordBatch, side: str, assignment: np.ndarray, num_classes: int
) -> Counts:
    """Return each unit's neighbour counts by class on one ``side``, and its self-transition count separately."""
    data, offsets = flatten_bytes(batch[f"{side}_units"])
    neighbours = data.view(np.int32)
    sizes = np.diff(offsets) // 4
    bins = np.where(
        neighbours == np.repeat(batch["unit"].to_numpy(), sizes),
        num_classes,
        assignment[neighbours],
    )
    bins += np.repeat(np.arange(len(sizes)) * (num_classes + 1), sizes)
    counts = np.bincount(
        bins, unpack(batch[f"{side}_counts"], np.int64), len(sizes) * (num_classes + 1)
    )
    counts = counts.reshape(-1, num_classes + 1)
    return counts[:, :num_classes], counts[:, num_classes]


def _chunk_counts(parts: Iterable[Counts]) -> Iterator[list[Counts]]:
    return chunk_by_size(parts, lambda part: len(part[0]), _MERGED_COUNTS)


def _merge_counts(parts: list[Counts]) -> Counts:
    """Merge partial counts into sorted distinct keys and their totals."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    """Return the change in x log x when ``counts`` grow by ``increments``. Numerically stable for small increments."""
    return counts * np.log1p(increments / np.maximum(counts, 1)) + increments * np.log(
        np.maximum(counts + increments, 1)
    )
