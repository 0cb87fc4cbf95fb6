from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import pfair, queries
from tallyloom.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    select_mixed_documents,
    temperature_weights,
)
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, empty_documents, edge_case_documents
from tests.support import assert_same_rows


def make_source_documents(spark, **sizes: int):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_local_df(
        spark, list(enumerate(sources)), "doc_id bigint, source string"
    )


def assert_proportionate(rows: list) -> None:
    """Assert that selected slots are contiguous and each source is within one block of its target after every slot."""
    blocks = sorted(
        {
            (row.slot, row.source, row.release, row.deadline)
            for row in rows
            if row.selected
        }
    )
    weights = {row.source: row.weight for row in rows}
    block_counts = Counter()
    for index, (slot, source, release, deadline) in enumerate(blocks):
        assert release <= slot == index < deadline
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )


def pfair_period(shares: list[float], period: int | None = None) -> list[list[int]]:
    """Return each source's assigned slots within the first ``period`` slots (default: the sum of the shares)."""
    sources = np.flatnonzero(shares)
    slots = [[] for _ in shares]
    period = period or sum(shares)
    tiers = pfair.Tiers(
        np.array(shares)[sources] / sum(shares),
        np.full_like(sources, period),
        np.ones_like(sources),
    )
    for tier, _, _, slot in tiers.run(0, period):
        slots[sources[tier]].append(slot)
    return slots


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_every_block_is_scheduled_within_its_window(shares):
    period = sum(shares)
    slots_by_source = pfair_period(shares)
    assert sorted(slot for slots in slots_by_source for slot in slots) == list(
        range(period)
    )
    for share, slots in zip(shares, slots_by_source):
        assert len(slots) == share
        assert all(
            block * period // share <= slot < (block + 1) * period / share
            for block, slot in enumerate(slots)
        )


def test_shares_are_exact_over_a_full_period():
    assert pfair_period([1, 1, 1]) == [[0], [1], [2]]
    assert pfair_period([0.5, 0.3, 0, 0.2], 10) == [
        [0, 2, 4, 6, 8],
        [1, 5, 7],
        [],
        [3, 9],
    ]
    assert pfair_period([5, 3, 2]) == [[0, 2, 4, 6, 8], [1, 5, 7], [3, 9]]


def test_irrational_weights_do_not_drift():
    roots = [2**0.5, 3**0.5, 5**0.5]
    slots_by_source = pfair_period(roots, 500_000)
    assert sum(map(len, slots_by_source)) == 500_000
    assert all(
        abs(len(slots) - 500_000 * root / sum(roots)) < 1
        for slots, root in zip(slots_by_source, roots)
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 40), st.integers(1, 30), st.integers(1, 6)),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([0.5, 1, 2, 9]),
    st.integers(2, 60),
)
def test_partitioned_schedule_matches_single_pass(rows, exponent, num_ranges):
    shares, blocks, members = np.array(rows).T
    tiers = pfair.Tiers(
        shares**exponent / (shares**exponent @ members), blocks, members
    )
    assignments, backlog = [], np.zeros_like(members)
    for slot_range in tiers.stretches(num_ranges):
        assignments += tiers.run(*slot_range, backlog)
        backlog = tiers.left_over(*slot_range, backlog, tiers.left_alone(*slot_range))
    assert len(assignments) == blocks @ members
    assert assignments == list(tiers.run(*tiers.stretches(1)[0]))


def test_tiny_weight_is_scheduled_without_rounding(spark, monkeypatch):
    monkeypatch.setattr(pfair, "_TASK_BLOCKS", 50)
    rows = mix_sources(
        make_source_documents(spark, web=1000, rare=48), {"web": 1 - 4e-6, "rare": 4e-6}
    ).collect()
    assert [row.weight for row in rows if row.source == "rare"] == pytest.approx(
        [4e-6] * 48
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.position for row in rows}) == 1048
    assert sum(row.selected for row in rows if row.source == "web") == 1000
    assert_proportionate(rows)


def test_mix_follows_weights_until_a_source_is_exhausted(spark, as_if_large):
    docs = make_source_documents(spark, web=1000, books=60, code=200, spam=5)
    weights = {"web": 5, "books": 3, "code": 2, "absent": 9}
    rows = mix_sources(docs, weights, block_size=2).collect()
    assert sorted(row.doc_id for row in rows) == list(range(1265))
    assert_proportionate(rows)
    assert Counter(row.source for row in rows if row.selected) == {
        "web": 102,
        "books": 60,
        "code": 40,
    }
    assert sorted(row.position for row in rows if row.selected) == list(range(202))
    assert {(row.slot, row.weight) for row in rows if row.source == "spam"} == {
        (None, 0.0)
    }
    assert_same_rows(
        mix_sources(docs.repartition(5), weights, block_size=2), map(tuple, rows)
    )


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    rows = [([7, None][n % 2], "web", f"text {n}", {"number": n}) for n in range(40)]

    def get_positions(input_rows: list[tuple]):
        docs = create_local_df(
            spark,
            input_rows,
            "doc_id bigint, source string, text string, extra map<string, int>",
        )
        return mix_sources(docs, {"web": 1}).select("text", "position")

    assert_same_rows(
        get_positions(rows), map(tuple, get_positions(rows[::-1]).collect())
    )


def test_epochs_repeat_a_small_source(spark):
    mix = select_mixed_documents(
        make_source_documents(spark, large=100, small=4),
        {"large": 1, "small": 1},
        block_size=1,
        epochs=3,
    ).collect()
    assert [row.source for row in mix] == ["large", "small"] * 12 + ["large"]
    assert sorted(Counter(row.doc_id for row in mix).values()) == [1] * 13 + [3] * 4


def test_temperature_weights_are_capped_and_do_not_pool_small_sources(spark):
    docs = make_source_documents(spark, a=900, b=100)
    assert dict(temperature_weights(docs, max_boost=9).collect()) == pytest.approx(
        {"a": 0.75, "b": 0.25}
    )
    assert dict(temperature_weights(docs).collect()) == pytest.approx(
        {"a": 0.875, "b": 0.125}
    )
    weights_df = temperature_weights(
        make_source_documents(spark, a=9996, b=2, c=2), exponent=1
    )
    assert dict(weights_df.collect()) == pytest.approx(
        {"a": 0.9996, "b": 0.0002, "c": 0.0002}
    )


def test_temperature_weights_apply_to_each_long_tail_source(spark, as_if_large):
    docs = make_source_documents(
        spark, hot=8000, **{f"small{n}": 8 for n in range(2000)}
    )
    rows = [
        row
        for row in mix_sources(docs, temperature_weights(docs)).collect()
        if row.selected
    ]
    source_counts = Counter(row.source for row in rows)
    assert abs(source_counts.pop("hot") - 3200) <= 4
    assert list(source_counts.values()) == [8] * 2000
    assert [row.weight for row in rows if row.source != "hot"] == pytest.approx(
        [1 / 2400] * 16000
    )
    assert_proportionate(rows)


def test_other_sources_weight_pools_unlisted_sources(spark):
    rows = mix_sources(
        make_source_documents(spark, a=96, b=2, c=2),
        {"a": 24, OTHER_SOURCES: 1},
        block_size=1,
    ).collect()
    assert {row.source: row.weight for row in rows} == pytest.approx(
        {"a": 0.96, "b": 0.04, "c": 0.04}
    )
    assert sorted(row.block for row in rows if row.source != "a") == [0, 1, 2, 3]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = edge_case_documents(spark)
    weights = temperature_weights(docs, exponent=1)
    mixed_df = mix_sources(docs, weights, block_size=1)
    assert_same_rows(
        mixed_df.select("position", "selected", "`a.b`"),
        [(n, True, "extra") for n in range(len(EDGE_CASE_ROWS))],
    )
    selected_df = select_mixed_documents(docs, weights, block_size=1)
    assert selected_df.columns == docs.columns
    assert_same_rows(selected_df.select(docs.columns[:5]), EDGE_CASE_ROWS)
    assert (
        mix_sources(
            empty_documents(spark), temperature_weights(empty_documents(spark))
        ).collect()
        == []
    )
    assert select_mixed_documents(docs, {}).collect() == []


def test_source_mix_query(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len({row.position for row in rows})
        == len(rows)
        == 1000
    )
    assert_proportionate(rows)
