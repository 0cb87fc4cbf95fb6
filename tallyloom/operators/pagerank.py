"""Weighted PageRank using power iteration."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyloom.operators.joins import join_lookup
from tallyloom.session import shuffle_partitions
from tallyloom.workspace import materialize

# Number of steps run as a single query before the scores are materialized and checked for convergence.
_STEPS_PER_ROUND = 5

# Each node's outgoing links are hashed into shards of about this size.
_LINKS_PER_SHARD = 50_000

# ID of a virtual node whose score is the probability mass about to teleport. Avoids a separate sum in each step.
_TELEPORT_NODE_ID = -1


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute PageRank from edges with ``source``, ``target`` and a positive ``weight``.

    Returns ``node``, ``in_weight``, ``out_weight`` and ``score``. The random walk follows an edge with
    probability ``damping``; otherwise, and always from a dangling node, it teleports to a random node.
    Iteration stops when the L1 change in scores is below ``tolerance``. Links are partitioned once and
    cached; only the scores are shuffled, keyed by integer IDs.
    """
    edges = materialize(edges)
    nodes = materialize(
        _build_nodes(edges).withColumn("id", monotonically_increasing_id())
    )
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.select("node", "in_weight", "out_weight", lit(0.0).alias("score"))

    nodes = nodes.withColumn(
        "jump", when(col("degree") > 0, 1 - damping).otherwise(1.0)
    )
    state = nodes.select("id", "degree", lit(1 / num_nodes).alias("score"))
    state = materialize(
        state.union(nodes.select(lit(_TELEPORT_NODE_ID), lit(num_nodes), avg("jump")))
    )
    links = _build_transitions(edges, nodes, num_nodes, damping)
    links = links.repartition(
        shuffle_partitions(edges.sparkSession), "id", "shard"
    ).persist()
    try:
        # Each step shrinks the error by at least the damping factor, so this many rounds guarantee convergence.
        for _ in range(math.ceil(math.log(tolerance / 2, damping) / _STEPS_PER_ROUND)):
            state = materialize(_run_round(state, links))
            if (
                state.select(F.sum(F.abs(col("score") - col("previous")))).first()[0]
                < tolerance
            ):
                break
    finally:
        links.unpersist()
    return nodes.join(state, "id").select("node", "in_weight", "out_weight", "score")


def _build_nodes(edges: DataFrame) -> DataFrame:
    zero, one = lit(0), lit(1)
    endpoints = edges.select("source", zero, "weight", one).union(
        edges.select("target", "weight", zero, zero)
    )
    sum_cols = ["in_weight", "out_weight", "degree"]
    return (
        endpoints.toDF("node", *sum_cols)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Materialize the transition table: the fraction (``chance``) of each ``id``'s score sent to ``next_id`` per step."""
    sources = nodes.select(col("node").alias("source"), "id", "out_weight", "degree")
    targets = nodes.select(
        col("node").alias("target"), col("id").alias("next_id"), "in_weight", "jump"
    )
    indexed_edges = join_lookup(
        join_lookup(edges, sources, ["source"], "degree"),
        targets,
        ["target"],
        "in_weight",
    )
    probability = (damping * col("weight") / col("out_weight")).alias("chance")
    from_teleport = targets.select(
        lit(_TELEPORT_NODE_ID), lit(num_nodes), "next_id", lit(1 / num_nodes), "jump"
    )
    transitions = indexed_edges.select(
        "id", "degree", "next_id", probability, "jump"
    ).union(from_teleport)
    to_teleport = transitions.groupBy("id", "degree").agg(
        lit(_TELEPORT_NODE_ID), F.sum(col("chance") * col("jump"))
    )
    shard = pmod(xxhash64("next_id"), _shard_count()).alias("shard")
    return materialize(
        transitions.drop("jump")
        .union(to_teleport)
        .select("id", shard, "next_id", "chance")
    )


def _run_round(state: DataFrame, links: DataFrame) -> DataFrame:
    initial_state = state.select("id", "degree", col("score").alias("previous"))
    for _ in range(_STEPS_PER_ROUND):
        source_scores = state.filter(col("degree") > 0).withColumn(
            "shard", explode(sequence(lit(0), _shard_count() - 1))
        )
        scored_links = links.join(source_scores.hint("shuffle_hash"), ["id", "shard"])
        contributions = scored_links.select(
            col("next_id").alias("id"), (col("score") * col("chance")).alias("score")
        )
        state = (
            initial_state.unionByName(contributions, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.max("degree").alias("degree"),
                F.max("previous").alias("previous"),
                F.sum("score").alias("score"),
            )
        )
    return state


def _shard_count() -> Column:
    return ceil(col("degree") / _LINKS_PER_SHARD)
