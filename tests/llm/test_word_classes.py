import numpy as np
import pytest

from tallyloom.llm.word_classes import count_contexts, shard_count
from tallyloom.sources.tables import create_local_df


def test_shard_count_scales_with_tokens_not_vocabulary_size_squared():
    assert shard_count(150_000, 10**8, 50) == shard_count(30_000, 2 * 10**7, 12)
    assert shard_count(5_000_000, 5 * 10**10, 200) == 5 * shard_count(
        1_000_000, 10**10, 200
    )


@pytest.mark.parametrize("units", [5, 3_000_000])
def test_context_counts_are_exact_for_any_vocabulary_size(spark, units):
    max_id = units - 1
    texts = create_local_df(spark, [(f"{max_id} 1 {max_id} 1 0",)], "text string")
    contexts = count_contexts(
        texts, lambda batch: np.array(batch[0].as_py().split(), int), units, tokens=5
    )
    actual = {
        row.unit: (
            np.frombuffer(row.next_units, np.int32).tolist(),
            np.frombuffer(row.next_counts, np.int64).tolist(),
        )
        for row in contexts.collect()
    }
    assert actual == {0: ([max_id], [1]), 1: ([0, max_id], [1, 1]), max_id: ([1], [2])}
