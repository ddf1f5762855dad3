"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) to a unit
vector and picks the nearest signed axis (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).
Two hashes form a bucket key. Rows are hash-partitioned into index shards by id, which spreads skewed buckets
across all shards. Query blocks are replicated to every shard, where each query probes its most likely buckets
in every hash table and ranks the candidates by exact inner product.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from shoplake.llm.tasks import hash_sample
from shoplake.sources.scratch import materialize

# Hash at most this many rotated coordinates, which caps each table at 16,384 buckets.
_MAX_AXES = 64
_PROBE_BATCH_SIZE = 1 << 19
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class CrossPolytopeHash:
    """Cross-polytope hash functions for all LSH tables, with their multiprobe sequence."""

    def __init__(self, dimensions: int, tables: int, seed: int = 0):
        self.dimensions, self.tables = dimensions, tables
        self._width = 1 << max(3, (dimensions - 1).bit_length())
        self._corners = 2 * min(self._width, _MAX_AXES)
        self.buckets = self._corners**2
        self._signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, 3, self._width, 2, 1)
        )
        # A probe pairs the i-th best axis of one hash with the j-th of the other. Order by expected coordinate sum.
        expected = np.array(
            [
                NormalDist().inv_cdf((rank + 0.5) / self._corners)
                for rank in range(self._corners)
            ]
        )
        self._probe_order = np.argsort(
            np.add.outer(expected, expected), axis=None, kind="stable"
        )

    def bucket(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket id of each vector in the given hash table."""
        first_hash, second_hash = self._axis_scores(vectors, table).argmax(axis=0)
        return first_hash * self._corners + second_hash

    def probes(self, queries: np.ndarray, table: int, count: int) -> np.ndarray:
        """Return the first ``count`` buckets in each query's probe sequence."""
        first_axes, second_axes = np.argsort(
            -self._axis_scores(queries, table), axis=0, kind="stable"
        ).transpose(1, 2, 0)
        first_rank, second_rank = np.divmod(self._probe_order[:count], self._corners)
        return first_axes[:, first_rank] * self._corners + second_axes[:, second_rank]

    def probes_needed(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the minimum number of probes per table that each query needs to retrieve its target."""
        probe_ranks = np.argsort(self._probe_order).reshape(
            self._corners, self._corners
        )
        min_probes = np.full(len(queries), self.buckets)
        for table in range(self.tables):
            axis_ranks = np.argsort(
                np.argsort(-self._axis_scores(queries, table), axis=0, kind="stable"),
                axis=0,
            )
            target_axes = self._axis_scores(targets, table).argmax(axis=0)
            first_rank, second_rank = np.take_along_axis(
                axis_ranks, target_axes[None], axis=0
            )[0]
            min_probes = np.minimum(
                min_probes, probe_ranks[first_rank, second_rank] + 1
            )
        return min_probes

    def _axis_scores(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Project the rotated vectors onto every signed axis. The result has shape (axes, 2 hashes, vectors)."""
        rotated = np.zeros((self._width, 2, len(vectors)), np.float32)
        rotated[: self.dimensions] = vectors.T[:, None, :]
        for signs in self._signs[table]:
            rotated *= signs
            hadamard_transform(rotated)
        projections = rotated[: self._corners // 2]
        return np.concatenate([projections, -projections])


def hadamard_transform(values: np.ndarray) -> None:
    """Apply the unnormalised fast Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference


def find_nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.97,
    sample_size: int = 128,
    tables: int = 32,
    shard_rows: int = 16_384,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Every row is indexed. The
    probe count is the smallest that reaches ``target_recall`` on up to ``sample_size`` queries, with ground
    truth from a brute-force search over all rows. A query never matches its own id, and returns fewer than
    ``count`` rows only if no more exist. Ties are broken by ascending id.

    Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null or non-finite
    value. Rows are deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. The result is empty if either input is empty. Other input columns are ignored.
    """
    vectors_df, queries_df = (
        materialize(_get_valid_vectors(df, id_col, vector_col))
        for df in (vectors_df, queries_df)
    )
    (n_rows, vector_dims), (n_queries, query_dims) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors_df, queries_df)
    )
    lsh = CrossPolytopeHash(max(vector_dims or 1, query_dims or 1), tables)
    sample = hash_sample(queries_df, sample_size).toArrow()
    n_probes = _estimate_probe_count(vectors_df, sample, lsh, count, target_recall)

    n_shards = max(1, math.ceil(n_rows / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_queries))
    index_df = vectors_df.select(
        "*",
        _hash_partition_id(n_shards).alias("shard"),
        _explode_partition_ids(n_blocks).alias("block"),
    )
    probe_df = queries_df.select(
        "*",
        _explode_partition_ids(n_shards).alias("shard"),
        _hash_partition_id(n_blocks).alias("block"),
    )
    # The first shards hold enough rows for a brute-force fallback when probing finds too few candidates.
    n_fallback_shards = math.ceil(4 * (count + 8) * n_shards / max(n_rows, 1))

    def search_cogroup(key: tuple, shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard,
            query_block,
            lsh,
            n_probes,
            count,
            fill_up=key[0].as_py() < n_fallback_shards,
        )

    candidates_df = (
        index_df.groupBy("shard", "block")
        .cogroup(probe_df.groupBy("shard", "block"))
        .applyInArrow(search_cogroup, _NEIGHBOUR_SCHEMA)
    )
    return _top_k_per_query(candidates_df, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = typed_df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _top_k_per_query(candidates_df: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= count
    )


def _estimate_probe_count(
    vectors_df: DataFrame,
    sample: pa.Table,
    lsh: CrossPolytopeHash,
    count: int,
    target_recall: float,
) -> int:
    if not len(sample):
        return 1
    exact_search = partial(
        _brute_force_search, sample=sample, dimensions=lsh.dimensions, count=count
    )
    ground_truth = _top_k_per_query(
        vectors_df.mapInArrow(
            exact_search, f"{_NEIGHBOUR_SCHEMA}, vector array<double>"
        ),
        count,
    ).toArrow()
    if not len(ground_truth):
        return 1
    queries = _to_matrix(sample, lsh.dimensions)[ground_truth["query_id"].to_numpy()]
    min_probes = lsh.probes_needed(
        _l2_normalise(queries), _l2_normalise(_to_matrix(ground_truth, lsh.dimensions))
    )
    return int(np.quantile(min_probes, target_recall, method="higher"))


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], sample: pa.Table, dimensions: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's exact nearest neighbours and their vectors. ``query_id`` is a row index into ``sample``."""
    queries = _to_matrix(sample, dimensions)
    for batch in batches:
        ids, scores = (
            batch["id"].to_numpy(),
            queries @ _to_matrix(pa.table(batch), dimensions).T,
        )
        candidates = (
            np.flatnonzero(ids != query_id) for query_id in sample["id"].to_numpy()
        )
        top_k = [
            rows[_top_k_indices(scores[query_idx, rows], ids[rows], count)]
            for query_idx, rows in enumerate(candidates)
        ]
        query_idx, row_idx = parent_indices(
            lengths_to_offsets([len(rows) for rows in top_k])
        ), np.concatenate(top_k)
        yield pa.record_batch(
            {
                "query_id": query_idx,
                "vec_id": ids[row_idx],
                "score": scores[query_idx, row_idx],
                "vector": batch["vector"].take(row_idx),
            }
        )


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    lsh: CrossPolytopeHash,
    n_probes: int,
    count: int,
    fill_up: bool,
) -> pa.Table:
    """Return the nearest neighbours in one index shard for one block of queries."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(query_block):
        ids = shard["id"].to_numpy()
        query_ids = query_block["id"].to_numpy()
        vectors = _to_matrix(shard, lsh.dimensions)
        queries = _to_matrix(query_block, lsh.dimensions)
        collisions = _find_collisions(
            _l2_normalise(vectors), _l2_normalise(queries), lsh, n_probes
        )
        for query_id, query, candidate_mask in zip(query_ids, queries, collisions):
            candidates = np.flatnonzero(candidate_mask)
            if fill_up and len(candidates) <= count:
                candidates = np.arange(len(ids))
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
            scores = (vectors[candidates] * query).sum(axis=1)
            top_k = _top_k_indices(scores, ids[candidates], count)
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _find_collisions(
    vectors: np.ndarray, queries: np.ndarray, lsh: CrossPolytopeHash, n_probes: int
) -> np.ndarray:
    """Return a (queries, vectors) mask that is true where the query probes the vector's bucket in any table."""
    collisions = np.zeros((len(queries), len(vectors)), bool)
    batch_size = min(512, max(1, _PROBE_BATCH_SIZE // n_probes))
    for table in range(lsh.tables):
        buckets = lsh.bucket(vectors, table)
        rows_by_bucket = np.argsort(buckets)
        sizes = np.bincount(buckets, minlength=lsh.buckets)
        offsets = lengths_to_offsets(sizes)
        for start in range(0, len(queries), batch_size):
            probed = lsh.probes(queries[start : start + batch_size], table, n_probes)
            query_idx = start + parent_indices(
                lengths_to_offsets(sizes[probed].sum(axis=1))
            )
            collisions[
                query_idx,
                rows_by_bucket[
                    concat_ranges(offsets[probed].ravel(), sizes[probed].ravel())
                ],
            ] = True
    return collisions


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return np.asfortranarray(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.float32
    )
