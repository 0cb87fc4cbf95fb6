import numpy as np
import pytest

from tallyloom.llm import queries
from tallyloom.llm.hamming import MultiIndex, add_sign_codes, find_nearest_codes
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import assert_matches_statement
from tests.support import assert_same_rows

CODES_SCHEMA = "vec_id bigint, code binary"


def brute_force_knn(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query_code in query_rows:
        neighbors = sorted(
            ((int.from_bytes(query_code) ^ int.from_bytes(code)).bit_count(), row_id)
            for row_id, code in rows
        )
        results += [
            (query_id, rank, row_id, distance)
            for rank, (distance, row_id) in enumerate(neighbors[:k], start=1)
        ]
    return results


@pytest.mark.parametrize(
    ("rows", "width", "k"),
    [(1, 1, 1), (300, 1, 20), (2000, 8, 10), (500, 19, 3), (7, 4, 7)],
)
def test_index_search_matches_brute_force(rows, width, k):
    codes, query_codes = np.split(
        np.random.default_rng(rows).integers(0, 256, (rows + 20, width), np.uint8),
        [rows],
    )
    indices, distances = MultiIndex(codes).search(query_codes, k)
    exact_distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    assert (
        indices.tolist() == np.argsort(exact_distances, kind="stable")[:, :k].tolist()
    )
    assert distances.tolist() == np.sort(exact_distances)[:, :k].tolist()


def test_search_stops_early_when_neighbors_are_close():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 256, (1000, 8), np.uint8)
    index = MultiIndex(
        np.repeat(centroids, 20, axis=0)
        ^ np.packbits(rng.random((20_000, 64)) < 0.03, axis=1)
    )
    index.search(centroids[:100], 5)
    assert index.verified < 0.01 * 100 * 20_000


def test_sharded_search_is_exact_with_skewed_codes(spark, as_if_large):
    rng = np.random.default_rng(1)
    rows = [(n, b"hot" if n % 3 == 0 else rng.bytes(3)) for n in range(900)]
    codes_df = create_local_df(spark, rows, CODES_SCHEMA)
    neighbors_df = find_nearest_codes(
        codes_df.filter("vec_id % 50 = 0"), codes_df, k=7, block_rows=100
    )
    assert_same_rows(neighbors_df, brute_force_knn(rows[::50], rows, 7))


def test_handles_edge_cases_and_empty_input(spark):
    vectors = [
        [1.0, -1.0],
        [1.0, -1.0],
        [None, float("nan")],
        None,
        [],
        [1.0] * 9,
        [1.0, 1.0],
    ]
    rows = [
        (vec_id, vector, "extra", "extra")
        for vec_id, vector in zip([1, 1, 2, 3, 4, 5, None], vectors)
    ]
    codes_df = add_sign_codes(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<float>, code string, id string"
        )
    )
    assert [bytes(row.code) for row in codes_df.collect()] == [
        b"\x80",
        b"\x80",
        b"\x00",
        b"",
        b"",
        b"\xff\x80",
        b"\xc0",
    ]
    expected = [(1, 1, 1, 0), (1, 2, 2, 1), (2, 1, 2, 0), (2, 2, 1, 1), (5, 1, 5, 0)]
    assert_same_rows(find_nearest_codes(codes_df, codes_df), expected)
    empty_df = create_local_df(spark, [], CODES_SCHEMA)
    assert (
        find_nearest_codes(codes_df, empty_df).collect()
        == find_nearest_codes(empty_df, codes_df).collect()
        == []
    )


def test_query_has_full_recall(spark, medium_dir):
    assert_matches_statement(
        queries.hamming_neighbors(spark, medium_dir), "hamming_neighbors", medium_dir
    )
