"""Test approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from rowtide.llm import jobs
from rowtide.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.support import make_df
from tests.support import read_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("spread_of_norms", [0, 0.7])
def test_search_has_high_recall_and_exact_scores(spark, spread_of_norms):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32)) * rng.lognormal(0, spread_of_norms, (4000, 1))
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = collect_sorted_rows(
        find_nearest_neighbours(
            build_index(vectors_df, shard_rows=2000),
            vectors_df.where("vec_id < 100"),
            k=10,
        )
    )
    dot_products = np.array([(vectors * query).sum(axis=1) for query in vectors[:100]])
    np.fill_diagonal(dot_products, -np.inf)
    expected = np.argsort(-dot_products, kind="stable")[:, :10]
    assert len(actual) == 1000
    assert (
        sum(
            neighbour_id in expected[query_id]
            for query_id, _, neighbour_id, _ in actual
        )
        >= 950
    )
    assert all(
        score == pytest.approx(dot_products[query_id, neighbour_id])
        for query_id, _, neighbour_id, score in actual
    )


def test_nearest_embeddings_job_covers_all_queries_with_high_recall(
    spark, large_sample_dir
):
    rows = read_rows(f"{large_sample_dir}/embeddings.parquet")
    vec_ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = set()
    for query_idx in np.flatnonzero(vec_ids % 20 == 0):
        ranking = np.lexsort((vec_ids, -vectors @ vectors[query_idx]))
        expected.update(
            (vec_ids[query_idx], neighbour_id)
            for neighbour_id in vec_ids[ranking[ranking != query_idx][:20]]
        )
    actual = collect_sorted_rows(
        jobs.nearest_embeddings(spark, large_sample_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = [[1.0, 0.0], [2.0, 1.0], [2.0, -1.0], [-1.0, 0.0], [1.0, 1.0, 1.0]]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = make_df(
        spark,
        [
            *enumerate(valid_vectors + invalid_vectors),
            (1, valid_vectors[1]),
            (None, valid_vectors[1]),
        ],
        VECTOR_SCHEMA,
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(build_index(vectors_df, shard_rows=2), vectors_df)
    )
    assert (
        actual[:3] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
        and len(actual) == 12
    )
    assert find_nearest_neighbours(
        build_index(vectors_df.limit(0)), vectors_df
    ).isEmpty()
