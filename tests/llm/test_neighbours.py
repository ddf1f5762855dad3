import math

import numpy as np
import pytest

from shoplake.llm import queries
from shoplake.llm.neighbours import (
    CrossPolytopeHash,
    hadamard_transform,
    find_nearest_neighbours,
)
from shoplake.session import create_literal_df
from tests.llm.corpus import read_sample_table, with_clashing_columns


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(neighbours, vectors, query_ids, count):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    retrieved_pairs = {(row.query_id, row.vec_id) for row in neighbours}
    exact_rankings = (
        (query_id, ids[np.argsort(-matrix @ vectors[query_id], kind="stable")])
        for query_id in query_ids
    )
    return np.mean(
        [
            (query_id, vec_id) in retrieved_pairs
            for query_id, ranking in exact_rankings
            for vec_id in ranking[ranking != query_id][:count]
        ]
    )


def test_fast_transform_matches_hadamard_matrix():
    values = np.eye(8)
    hadamard_2x2 = np.array([[1, 1], [1, -1]])
    hadamard_transform(values)
    assert (values == np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2))).all()


def test_similar_vectors_need_few_bucket_probes():
    rng = np.random.default_rng(0)
    lsh = CrossPolytopeHash(48, tables=16)
    vectors, noise = rng.normal(size=(2, 200, 48))
    assert np.quantile(lsh.probes_needed(vectors, vectors + 0.3 * noise), 0.95) == 1
    assert np.median(lsh.probes_needed(vectors, noise)) > 200


def test_recall_and_exact_scores_on_sample_data(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_table(data_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 20 == 0)
    neighbours = sorted(queries.embedding_neighbours(spark, data_dir).collect())
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 21)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in neighbours] == pytest.approx(
        [np.dot(vectors[r[0]], vectors[r[2]]) for r in neighbours], 1e-12
    )
    assert compute_recall(neighbours, vectors, query_ids, 20) >= 0.9


def test_recall_across_shards_with_varying_norms_and_bucket_skew(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 20)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[::3] = matrix[0]
    vectors_df = embeddings(spark, enumerate(matrix.tolist()))
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        10,
        shard_rows=400,
        block_queries=120,
        tables=8,
    )
    assert (
        compute_recall(
            neighbours_df.collect(), dict(enumerate(matrix)), range(0, 1500, 5), 10
        )
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (5, [2.0, -1.0]),
        (5, [2.0, -1.0]),
        (6, [-1.0]),
    ]
    invalid_rows = [
        (1, None),
        (2, [0.0, -0.0]),
        (3, [1.0, None]),
        (4, [math.nan, 1.0]),
        (8, [math.inf]),
        (9, []),
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])]),
        "id",
        "vector",
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 5"), 20
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 5, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 6, -1.0),
    ]
    assert find_nearest_neighbours(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 3).isEmpty()
