"""Weighted source mixing with Pfair scheduling (Baruah et al., 1996).

Time is divided into slots, each holding one block of documents. Block j (zero-based) of a source with weight w is
released at slot floor(j / w) and is due before slot ceil((j + 1) / w). Released blocks are scheduled earliest
deadline first. All deadlines are met, so after any t slots each source deviates from w * t by less than one block.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    lit,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyloom.llm.pfair import Tiers, build_schedule, scheduling_window
from tallyloom.operators.joins import broadcast_if_small
from tallyloom.operators.ordering import number_rows
from tallyloom.session import shuffle_partitions
from tallyloom.sources.tables import create_local_df
from tallyloom.workspace import materialize

# Catch-all weights key that groups all unlisted sources and the null source into one.
OTHER_SOURCES = None

# A mapping, or a DataFrame of ``source`` and ``weight``. A DataFrame has no catch-all: null matches only null sources.
Weights = Mapping[str | None, float] | DataFrame


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 1.25
) -> DataFrame:
    """Return each ``source`` with a ``weight`` proportional to ``size ** exponent``, flattening the distribution.

    Weights are capped at ``max_boost`` times the source's original share, so a mix without repetition can include at
    least about 1 / max_boost of the documents. Only distinct sizes are collected: fewer than sqrt(2n) for n documents.
    """
    if max_boost < 1:
        raise ValueError("max_boost must be at least 1")
    counts = materialize(
        docs.groupBy(col("source").cast("string").alias("source")).agg(
            F.count("*").alias("size")
        )
    )
    size_histogram = dict(counts.groupBy("size").count().collect())
    total_docs = sum(size * count for size, count in size_histogram.items())
    remaining_weight = 1.0
    weights = []
    sorted_sizes = sorted(
        size_histogram, key=lambda size: (size ** (1 - exponent), size)
    )
    normalizers = list(
        accumulate(
            size_histogram[size] * size**exponent for size in reversed(sorted_sizes)
        )
    )
    for size, normalizer in zip(sorted_sizes, reversed(normalizers)):
        weight = min(
            remaining_weight * size**exponent / normalizer,
            max_boost * size / total_docs,
        )
        weights.append((size, weight))
        remaining_weight -= weight * size_histogram[size]
    weights_by_size = create_local_df(
        docs.sparkSession, weights, "size bigint, weight double"
    )
    return counts.join(broadcast(weights_by_size), "size").select("source", "weight")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule every document once per epoch, interleaving ``source`` values in the given proportions.

    Each source's documents are shuffled by id hash, repeated ``epochs`` times, and split into blocks of ``block_size``;
    only its last block can be partial. The mix ends at the first slot whose source is exhausted. Adds these columns:

    * ``weight``: the source's target share of the slots;
    * ``epoch``, ``block``: the zero-based epoch and block index within the source;
    * ``release``, ``deadline``, ``slot``: the block's scheduling window and assigned slot;
    * ``position``: the row's position in the training order, with ``block_size`` positions per slot;
    * ``selected``: whether the row is scheduled before the mix ends. The selected rows make up the mix.

    Weights are normalized over the non-empty sources. Rows from a source with no weight are not selected, and columns
    ``block`` through ``position`` are null. A null source falls under ``OTHER_SOURCES``. Rows with duplicate or null
    ids are treated as separate documents and ordered by content hash, so task retries are deterministic.
    After the mix ends, the remaining blocks keep their windows, and slots with no eligible block stay empty.
    """
    scheduled = _schedule_rows(docs, weights, block_size, epochs, seed)
    added_cols = scheduled.drop("row").columns
    return scheduled.select(
        *[col("row")[name].alias(name) for name in docs.drop(*added_cols).columns],
        *added_cols
    )


def select_mixed_documents(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by :func:`mix_sources`, in training order and with their original columns."""
    return (
        _schedule_rows(docs, weights, block_size, epochs, seed)
        .filter("selected")
        .orderBy("position")
        .select("row.*")
    )


def _schedule_rows(
    docs: DataFrame, weights: Weights, block_size: int, epochs: int, seed: int
) -> DataFrame:
    """Return each input ``row`` as a struct with its schedule. Blocks are scheduled separately, then joined to rows."""
    if block_size < 1 or epochs < 1:
        raise ValueError("block_size and epochs must be positive")
    spark = docs.sparkSession
    source = col("source").cast("string")
    stream_key = _stream_key(source)
    if not isinstance(weights, DataFrame):
        _check_weights(weights.values())
        stream_key = _stream_key(
            when(
                source.isin([name for name in weights if name is not OTHER_SOURCES]),
                source,
            )
        )
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_local_df(spark, weight_rows, "source string, weight double")
    ranked_rows, ranges = _shuffle_within_streams(docs, stream_key, seed)
    targets = weights.groupBy(_stream_key(source).alias("stream")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = (
        ranges.filter("before = 0")
        .select("stream", "size")
        .join(targets.filter("weight != 0"), "stream")
    )
    streams = materialize(
        number_rows(weighted, ["weight", "size", "stream"]).withColumnRenamed(
            "place", "number"
        )
    )
    stream_groups = streams.groupBy("weight", "size").agg(
        F.count("*"), F.min("number"), F.min("stream").alias("name")
    )
    groups = sorted(stream_groups.collect(), key=lambda group: group.name)
    _check_weights(group.weight for group in groups)
    total_weight = (
        math.fsum(weight * n_streams for weight, _, n_streams, *_ in groups) or 1.0
    )
    tiers = [
        (
            weight / total_weight,
            -(-size * epochs // block_size),
            n_streams,
            first_stream,
        )
        for weight, size, n_streams, first_stream, _ in groups
    ]
    slots, end_slot = _schedule_blocks(spark, tiers, block_size)
    ranges = materialize(
        ranges.join(broadcast_if_small(streams.drop("size")), "stream", "left")
    )

    weight = col("weight") / total_weight
    stream_offset = col("epoch") * col("size") + col("before") + col("rank")
    release, deadline = scheduling_window(col("block"), weight)
    added_cols = {
        "weight": coalesce(weight, lit(0.0)),
        "epoch": col("epoch"),
        "block": when(weight.isNotNull(), col("block")),
        "release": release,
        "deadline": deadline,
        "slot": col("slot"),
        "position": col("slot") * block_size + stream_offset % block_size,
        "selected": coalesce(col("slot") < end_slot, lit(False)),
    }
    return (
        ranked_rows.join(broadcast_if_small(ranges), ["stream", "range"])
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("block", _floor_divide(stream_offset, lit(block_size)))
        .join(broadcast_if_small(slots), ["number", "block"], "left")
        .select("row", *[column.alias(name) for name, column in added_cols.items()])
    )


def _schedule_blocks(
    spark: SparkSession, tiers: Sequence[tuple], block_size: int
) -> tuple[DataFrame, int]:
    """Return a materialized table of ``slot`` by stream ``number`` and ``block``, and the slot where the mix ends.

    Each tier describes consecutive streams as (weight, blocks per stream, stream count, first stream number). Every
    stream gets one extra sentinel block, whose slot marks where the stream is exhausted.
    """
    if any(
        (n_blocks + 1) * block_size >= weight * 2**62 for weight, n_blocks, *_ in tiers
    ):
        raise ValueError(
            "a weight is so small that the positions of its source do not fit a bigint"
        )
    weights = np.array([tier[0] for tier in tiers], float)
    block_counts, stream_counts, _ = (
        np.array([tier[1:] for tier in tiers], np.int64).reshape(-1, 3).T
    )
    tier_rows = [
        (i, sentinel_block, first_stream)
        for i, (_, sentinel_block, _, first_stream) in enumerate(tiers)
    ]
    slots = materialize(
        build_schedule(
            spark,
            Tiers(weights, block_counts + 1, stream_counts),
            shuffle_partitions(spark),
        )
        .join(
            broadcast(
                create_local_df(
                    spark, tier_rows, "tier bigint, missing bigint, first bigint"
                )
            ),
            "tier",
        )
        .selectExpr(
            "first + member AS number", "block", "slot", "block = missing AS run_out"
        )
    )
    return (
        slots.drop("run_out"),
        slots.filter("run_out").agg(F.min("slot")).first()[0] or 0,
    )


def _shuffle_within_streams(
    docs: DataFrame, stream_key: Column, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with its ``stream``, hash ``range`` and ``rank`` in it, plus a materialized range table.

    The table holds the row count ``before`` each range and the stream's ``size``. Hashes are uniformly distributed, so
    equal-width ranges partition even the largest source without skew. Range counts are computed from the ids alone.
    """
    n_partitions = shuffle_partitions(docs.sparkSession)
    rows = docs.select(
        struct("*").alias("row"),
        stream_key.alias("stream"),
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 1).alias("draw"),
    ).withColumn(
        "range", shiftright(shiftright("draw", 31) * n_partitions, 32).cast("int")
    )
    stream_window = Window.partitionBy("stream")
    totals = {
        "before": F.sum("count").over(stream_window.orderBy("range")) - col("count"),
        "size": F.sum("count").over(stream_window),
    }
    ranges = materialize(
        rows.groupBy("stream", "range").count().withColumns(totals).drop("count")
    )
    rank_window = Window.partitionBy("range", "stream").orderBy(
        "draw", xxhash64(col("row").cast("string"))
    )
    return (
        rows.repartitionById(n_partitions, "range").withColumn(
            "rank", row_number().over(rank_window) - 1
        ),
        ranges,
    )


def _stream_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source name, with nulls last."""
    return coalesce(concat(lit("="), source), lit("~"))


def _check_weights(weights: Iterable[float]) -> None:
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
