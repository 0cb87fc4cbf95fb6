import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyloom.llm import jaccard, queries
from tallyloom.llm.components import (
    connected_components,
    contract_edges,
    merge_components,
)
from tallyloom.llm.jaccard import (
    SimilarityParams,
    deduplicate_by_similarity,
    find_similar_groups,
    find_similar_pairs,
)
from tallyloom.sources.tables import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    assert_matches_statement,
    make_documents,
    empty_documents,
    edge_case_documents,
    generate_text,
    tokenize_words,
)
from tests.support import assert_same_rows, max_partition_size


def shingle_set(text: str | None, n: int = 5) -> set[tuple]:
    words = tokenize_words(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_similar_pairs(
    texts: list[str], params: SimilarityParams
) -> list[tuple]:
    shingle_sets = [shingle_set(text, params.words) for text in texts]
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and y
    )
    return [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if Fraction(overlap, union_size) >= params.ratio
    ]


def near_duplicate_texts(count: int) -> list[str]:
    """Generate texts by replacing, inserting or deleting words in earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(0)
    texts = [
        generate_text(seed, num_words, vocabulary=30).split()
        for seed, num_words in enumerate([3, 8, 20, 40, 40, 60])
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randrange(2)] = [
                f"W{rng.randrange(40)}"
            ] * rng.randrange(2)
        texts.append(words)
    return [rng.choice(" \n").join(words) for words in texts]


@pytest.mark.parametrize("shard_texts", [jaccard._SHARD_TEXTS, 3])
def test_groups_match_brute_force(spark, as_if_large, monkeypatch, shard_texts):
    monkeypatch.setattr(jaccard, "_SHARD_TEXTS", shard_texts)
    texts = near_duplicate_texts(500)
    groups = list(range(len(texts)))
    for a, b, *_ in brute_force_similar_pairs(texts, SimilarityParams()):
        low, high = sorted([groups[a], groups[b]])
        groups = [low if group == high else group for group in groups]
    expected = [(n, len(shingle_set(text)), groups[n]) for n, text in enumerate(texts)]
    assert_same_rows(find_similar_groups(make_documents(spark, texts)), expected)


@pytest.mark.parametrize(
    "similarity",
    [SimilarityParams(), SimilarityParams(words=2, threshold=0.6, fragments=3)],
)
def test_pairs_match_brute_force(spark, similarity):
    texts = near_duplicate_texts(200)
    canonical_ids = [texts.index(text) for text in texts]
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, similarity)
        if pair[0] in canonical_ids and pair[1] in canonical_ids
    ]
    assert any(pair[3] == similarity.threshold for pair in expected)
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts), similarity)
    assert_same_rows(pairs_df, expected)
    assert_same_rows(members_df.select("doc_id", "text_id"), enumerate(canonical_ids))


def test_near_duplicate_matches_text_duplicated_across_partitions(spark):
    original = generate_text(1, 150)
    texts = [original, f"{original} more"]
    expected = [
        (0, 1000, overlap, similarity)
        for _, _, overlap, similarity in brute_force_similar_pairs(
            texts, SimilarityParams()
        )
    ]
    assert len(expected) == 1
    docs_df = make_documents(spark, texts[:1] * 1000 + texts[1:]).repartition(30)
    assert_same_rows(find_similar_pairs(docs_df)[0], expected)
    assert_same_rows(deduplicate_by_similarity(docs_df).select("doc_id"), [(0,)])


def test_large_clusters_and_shared_passages_yield_few_candidate_pairs(
    spark, monkeypatch
):
    original = generate_text(1, 150).split()
    passage = generate_text(2, 100)
    near_duplicates = [
        " ".join([*original[: n % 150], f"edit{n}", *original[n % 150 + 1 :]])
        for n in range(1000)
    ]
    shared_passage_texts = [
        f"{passage} {generate_text(n + 10, 25)}" for n in range(1000)
    ]
    candidate_counts = []
    original_links = jaccard._Index.links

    def links_spy(index, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_links(index, candidates_df)

    monkeypatch.setattr(jaccard._Index, "links", links_spy)
    deduplicated_df = deduplicate_by_similarity(
        make_documents(
            spark,
            near_duplicates + shared_passage_texts + [generate_text(3, 50)] * 1000,
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(1000, 2001),
    ]
    assert sum(candidate_counts) < 5000


def test_hot_shingles_are_sharded_without_losing_pairs(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(jaccard, "_SHARD_TEXTS", 10)
    texts = [f"{generate_text(1, 40)} edit{n}" for n in range(120)]
    index = jaccard._Index.build(make_documents(spark, texts), SimilarityParams())
    prefixes_df = index.prefixes()
    assert max(
        row["count"] for row in prefixes_df.groupBy("rank").count().collect()
    ) == len(texts)
    assert (
        max(
            row["count"]
            for row in prefixes_df.groupBy("rank", "shard").count().collect()
        )
        < len(texts) / 3
    )
    pairs_df = index.links(
        jaccard._cross_component_candidates(
            prefixes_df.withColumn("component", prefixes_df["node"])
        )
    )
    assert pairs_df.count() == len(brute_force_similar_pairs(texts, SimilarityParams()))


def test_connected_components_of_long_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(60)] + [(1000, n) for n in range(1001, 1200)]
    rows = connected_components(
        create_local_df(spark, edges, "left bigint, right bigint")
    ).collect()
    groups = {
        component: {
            node for node, node_component in rows if node_component == component
        }
        for _, component in rows
    }
    assert sorted(groups.values(), key=min) == [set(range(61)), set(range(1000, 1200))]


def test_relabeling_giant_component_avoids_partition_skew(spark, as_if_large):
    components_df = spark.range(0, 1600, 1, 8).selectExpr(
        "id AS node", "if(id % 2 = 0, 0, id) AS component"
    )
    merged_df = merge_components(
        components_df,
        create_local_df(spark, [(0, 3), (3, 3)], "node bigint, component bigint"),
    )
    assert_same_rows(merged_df, [(n, n if n % 2 else 3) for n in range(1600)])
    assert max_partition_size(merged_df) < 800


def test_salting_preserves_edges_with_hot_keys_on_either_side(spark, as_if_large):
    neighbors_df = spark.range(1, 800, 1, 8)
    edges_df = neighbors_df.selectExpr("0L AS left", "id AS right").union(
        neighbors_df.selectExpr("id", "800L")
    )
    components_df = spark.range(801).selectExpr(
        "id AS node", "id - id % 100 AS component"
    )
    component_ids = range(100, 800, 100)
    expected = [
        (0, 800),
        *((0, n) for n in component_ids),
        *((n, 800) for n in component_ids),
    ]
    assert_same_rows(contract_edges(edges_df, components_df), expected)


def test_handles_edge_cases(spark):
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, len(shingle_set(LONG_TEXT)), 5),
    ]
    expected += [
        (6, 6, 6),
        (6, 6, 6),
        (7, 6, 6),
        (8, 1, 8),
        (8, 1, 8),
        (None, 1, None),
        (None, 0, None),
    ]
    expected += [(-(2**62), 1, -(2**62)), (2**63 - 1, 1, 2**63 - 1)]
    docs_df = edge_case_documents(spark)
    assert_same_rows(find_similar_groups(docs_df), expected)
    deduplicated_df = deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in expected[:6] + expected[8:]],
    )


def test_handles_empty_input(spark):
    assert find_similar_groups(empty_documents(spark)).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_statement(
        queries.near_duplicate_groups(spark, medium_dir),
        "near_duplicate_groups",
        medium_dir,
    )
