from itertools import combinations
from random import Random

import pytest

from casario.llm import jaccard_join, queries, shingles
from casario.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_sets,
    cluster_near_duplicates,
    size_boundary,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    as_dicts,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, values

COLUMNS = "doc_id n_shingles component_id"


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts of varied lengths by chaining small edits, so similarities fall on both sides of the threshold."""
    rng, texts = Random(seed), []
    for text_seed, length in enumerate([1, 4, 6, 8, 9, 11, 15, 24, 40, 70, 120]):
        variants = [generate_prose(text_seed, length).split()]
        for _ in range(40):
            words = list(rng.choice(variants))
            position = rng.choice([0, length, rng.randrange(length)])
            words[position : position + rng.randrange(2)] = rng.choices(
                "abc", k=rng.randrange(2)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert_same_rows(
        cluster_near_duplicates(docs),
        as_dicts(COLUMNS, plain.similarity_groups(EDGE_CASE_ROWS)),
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.schema == docs.schema
    assert values(deduplicated, "doc_id") == [
        None,
        None,
        -9,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        2**62,
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    rows = generate_near_duplicates(seed=3)
    deduplicated = drop_near_duplicates(make_documents(spark, rows))
    assert values(deduplicated, "doc_id") == sorted(
        {component_id for *_, component_id in plain.similarity_groups(rows)}
    )
    assert "hashpartitioning" not in get_executed_plan(deduplicated)


def test_clusters_are_exact_with_hot_shingles_and_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MIN_HOT_SETS", 8)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    rows = generate_near_duplicates(seed=1)
    result = cluster_near_duplicates(make_documents(spark, rows).repartition(4))
    assert_same_rows(result, as_dicts(COLUMNS, plain.similarity_groups(rows)))


@pytest.mark.parametrize(
    ("threshold", "width", "boundary"),
    [(0.75, 5, 0), (0.75, 5, 15), (0.75, 5, 1023), (0.4, 1, 7)],
)
def test_finds_each_similar_pair_once_for_any_size_boundary(
    spark, monkeypatch, threshold, width, boundary
):
    monkeypatch.setattr(jaccard_join, "size_boundary", lambda *_: boundary)
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 8)
    rows = generate_near_duplicates(seed=2)
    members, similar_pairs = find_similar_sets(
        make_documents(spark, rows), similarity=SimilarityConfig(threshold, width)
    )
    set_id_by_doc = dict(values(members, "doc_id", "set_id"))
    set_ids, shingle_sets = zip(
        *sorted(
            {
                (set_id_by_doc[doc_id], plain.shingles(text, width))
                for doc_id, text in rows
                if text
            }
        )
    )
    assert len(set(set_ids)) == len(set(shingle_sets)) == len(set_ids)
    expected = [
        (set_ids[a], set_ids[b], jaccard)
        for (a, b), jaccard in plain.find_similar_pairs(shingle_sets, threshold).items()
    ]
    assert threshold in [jaccard for *_, jaccard in expected]
    assert_same_rows(similar_pairs, as_dicts("a b jaccard", expected))


def test_size_boundary_depends_on_posting_list_cost(spark):
    small_overlapping_sets = [
        (6, 6, list(shingle_ids)) for shingle_ids in combinations(range(16), 6)
    ]
    large_paired_sets = [
        (400, 400, list(range(400 * (n // 2 + 1), 400 * (n // 2 + 2))))
        for n in range(20)
    ]
    sets = spark.createDataFrame(
        small_overlapping_sets + large_paired_sets,
        "size long, shared long, shingles array<long>",
    )
    assert size_boundary(sets, SimilarityConfig()) == 7
    assert size_boundary(sets, SimilarityConfig(row_cost=1e6)) == 0

    large_cluster = spark.range(30_000).selectExpr(
        "100L AS size", "100L AS shared", "sequence(-100L, -1L) AS shingles"
    )
    assert size_boundary(sets.union(large_cluster), SimilarityConfig()) == 7


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    compared_pairs = []
    original_verify = jaccard_join._verified
    monkeypatch.setattr(
        jaccard_join,
        "_verified",
        lambda pairs, *args: compared_pairs.extend(collect_rows(pairs))
        or original_verify(pairs, *args),
    )
    words = generate_prose(0, 150).split()
    rows = [
        (n, " ".join([*words[: n % 150], f"variant{n}", *words[n % 150 + 1 :]]))
        for n in range(3_000)
    ]
    assert values(
        cluster_near_duplicates(make_documents(spark, rows)), "component_id"
    ) == [0] * len(rows)
    assert len(compared_pairs) < 2 * len(rows)


def test_query_matches_duckdb(spark, sample_dir):
    result = queries.near_duplicates(spark, sample_dir).toArrow()
    expected = run_duckdb_query(sample_dir, queries.NEAR_DUPLICATES_SQL)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected.to_pylist())
