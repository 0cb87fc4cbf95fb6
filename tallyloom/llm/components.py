"""Connected components of a graph represented as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by

from tallyloom.llm.batches import chunk_by_size
from tallyloom.llm.words import mix64
from tallyloom.operators.joins import join_lookup_with_key_counts
from tallyloom.workspace import materialize

_ROUNDS_PER_ORDERING = 3
_EDGE_BATCH_SIZE = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``node`` to its ``component``, labelled by a representative node.

    ``edges`` must be materialized and have the columns ``left`` and ``right``.

    Each round relabels every node with the smallest node, under a random ordering, that any task finds it connected
    to, then drops self-loops. A new ordering shrinks any graph by a constant factor (Bögeholz, Brand and Todor, 2020);
    reusing it for a few rounds collapses star graphs of any size. No step collects a node's full adjacency list.
    """
    label_maps = []
    while not edges.isEmpty():
        label_maps.append(
            materialize(
                _propagate_min_labels(
                    edges, seed=len(label_maps) // _ROUNDS_PER_ORDERING
                )
            )
        )
        edges = materialize(contract_edges(edges, label_maps[-1]))
    components = (
        label_maps.pop()
        if label_maps
        else edges.select("left", "right").toDF("node", "component").limit(0)
    )
    for label_map in reversed(label_maps):
        components = materialize(merge_components(label_map, components))
    return components


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the distinct edges between different components.

    Both inputs must be materialized. The edges of high-degree nodes are spread across tasks to avoid skew.
    """
    relabelled = edges
    for side in ("left", "right"):
        labels = components.select(
            col("node").alias(side), col("component").alias(f"new_{side}")
        )
        relabelled = join_lookup_with_key_counts(relabelled, labels, [side], edges)
    return (
        relabelled.filter(col("new_left") != col("new_right"))
        .select(
            least("new_left", "new_right").alias("left"),
            greatest("new_left", "new_right").alias("right"),
        )
        .distinct()
    )


def merge_components(df: DataFrame, label_map: DataFrame) -> DataFrame:
    """Relabel ``component`` in ``df`` using the ``node`` to ``component`` mapping in ``label_map``.

    Unmapped labels are unchanged. Both inputs must be materialized. The rows of a giant component are spread across
    tasks to avoid skew.
    """
    label_map = label_map.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    merged = join_lookup_with_key_counts(df, label_map, ["component"], df, "left")
    return merged.withColumn("component", coalesce("merged", "component")).select(
        *df.columns
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, len, _EDGE_BATCH_SIZE):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed)).view(
                np.int64
            )
            hashes, first_idx, inverse_idx = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = _local_component_labels(*inverse_idx.reshape(2, -1), len(hashes))
            yield pa.record_batch(
                {"node": nodes, "component": nodes[roots], "draw": hashes[roots]}
            )

    labels = edges.select("left", "right").mapInArrow(
        label_partition, "node bigint, component bigint, draw bigint"
    )
    return labels.groupBy("node").agg(min_by("component", "draw").alias("component"))


def _local_component_labels(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest index in its component, using root hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
