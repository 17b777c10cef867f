import math

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.rows import values
from tradelake.llm.neighbours import HashFamily, nearest_neighbours, tune_hash_family


def make_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    return 10 * rng.standard_normal((60, 24))[
        rng.integers(60, size=count)
    ] + rng.standard_normal((count, 24))


@pytest.mark.parametrize(
    "points",
    [
        generate_clustered_vectors(2000),
        np.random.default_rng(2).standard_normal((2000, 48)),
    ],
)
def test_recall_against_brute_force_with_sliced_buckets(spark, shuffled_joins, points):
    embeddings_df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), bucket_slice=32
    )
    actual = values(neighbours_df, "query_id", "rank", "vec_id", "score")
    hits = 0
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 2000, 50) for rank in range(1, 11)
    ]
    for query_id, _, vec_id, score in actual:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert score == pytest.approx(distances[vec_id], rel=1e-14)
        hits += vec_id in np.argsort(distances)[1:11]
    assert hits / len(actual) >= 0.9


def test_clustered_queries_scan_small_fraction_of_rows(spark):
    points = generate_clustered_vectors(20_000)
    family = tune_hash_family(
        make_embeddings_df(spark, list(enumerate(points.tolist()))), dimensions=24, k=10
    )
    candidate_fractions = [
        np.isin(family.buckets(points), probes).any(axis=1).mean()
        for probes in family.probe_sequence(points[:20])
    ]
    assert family.recall >= 0.98 and np.mean(candidate_fractions) < 0.1


def test_probes_are_ordered_by_distance_to_bucket_boundary():
    family = HashFamily(
        np.eye(2).reshape(2, 1, 2), np.zeros((1, 2)), np.array([[1, 10]]), probes=5
    )
    query = np.array([[0.1, 0.7]])
    assert (family.probe_sequence(query) - family.buckets(query)).ravel().tolist() == [
        0,
        -1,
        10,
        9,
        -10,
    ]


def test_breaks_ties_by_id_and_finds_neighbours_for_outlier_query(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [1e8, 1.0]) for vec_id in range(300)]
    )
    queries_df = make_embeddings_df(spark, [(1, [1e8, 1.0]), (900, [-1e12, 1.0])])
    actual = values(
        nearest_neighbours(embeddings_df, queries_df, k=2, bucket_slice=50),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (900, 1, 0, 1e12 + 1e8),
        (900, 2, 1, 1e12 + 1e8),
    ]


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [4.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 2),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    actual = values(
        nearest_neighbours(embeddings_df, embeddings_df),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert actual == [(0, 1, 1, 5), (1, 1, 0, 5)]


def test_empty_table_has_no_neighbours(spark):
    assert nearest_neighbours(
        make_embeddings_df(spark, []), make_embeddings_df(spark, [(0, [1.0])])
    ).isEmpty()
