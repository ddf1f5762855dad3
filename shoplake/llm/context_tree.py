"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from n-gram counts.

Each byte is predicted as eight binary decisions. Each decision has a tree of byte contexts, in which every node
mixes its Krichevsky-Trofimov (KT) estimate with its children's, weighted by their likelihood on the training
text. An *n-gram* is a byte plus the preceding ``depth`` bytes, packed into an integer with the last byte lowest.

Subtrees below the three most recent context bytes are independent, so they are hash-partitioned across tasks.
Their aggregates form the depth-2 nodes, which are partitioned the same way; this avoids skew from frequent byte
pairs. The top two levels have at most 65,536 n-grams and are computed last.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    WHITESPACE,
    byte_view,
    is_any_of,
    list_array,
    lengths_to_offsets,
)
from shoplake.sources.scratch import materialize, materialized

# This byte never occurs in UTF-8. It marks the end of a text and left-pads the initial context.
_BOUNDARY_BYTE = b"\xff"
_BITS = range(8)
# Most contexts have few n-grams, so they are processed in buckets of roughly this size.
_NGRAMS_PER_BUCKET = 2000


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed byte n-grams of the texts and their offsets.

    Words are lowercased and each followed by one space. There is one n-gram per byte, plus one for end of text.
    """
    padded = pc.binary_join_element_wise(
        _BOUNDARY_BYTE * depth,
        pc.ascii_lower(texts).cast(pa.binary()),
        b" " + _BOUNDARY_BYTE,
        b"",
    )
    data, _ = byte_view(padded)
    is_space = is_any_of(data, WHITESPACE)
    data = np.where(is_space, np.uint8(32), data)[
        ~(is_space & np.roll(is_space | (data == _BOUNDARY_BYTE[0]), 1))
    ]
    boundaries = np.flatnonzero(data == _BOUNDARY_BYTE[0]).reshape(-1, depth + 1)
    is_target = np.ones(len(data), bool)
    is_target[boundaries[:, :-1]] = False
    byte_windows = np.ndarray(
        len(data), ">i8", np.concatenate([np.zeros(7, np.uint8), data]), strides=1
    )
    ngrams = (byte_windows & (1 << 8 * (depth + 1)) - 1)[is_target]
    return ngrams, lengths_to_offsets(boundaries[:, -1] - boundaries[:, -2])


def score_ngrams(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``score``, the log10 probability of the last byte, to n-grams (``token``) with counts (``trained``)."""

    def process_subtrees(ngrams: pa.Table) -> pa.Table:
        probs = np.zeros((len(ngrams), 8))
        mixed = _mix_probabilities(
            ngrams["token"].to_numpy(),
            ngrams["trained"].to_numpy(),
            range(depth, 2, -1),
            None,
            probs,
        )
        return _with_bit_columns(ngrams, ("evidence", "chance"), mixed)

    def process_depth2(ngrams: pa.Table) -> pa.Table:
        return _with_bit_columns(
            ngrams.drop_columns("evidence"),
            ("evidence", "floor", "slope"),
            _propagate_evidence(ngrams, (2,)),
        )

    input_schema = counts.schema.toDDL()
    subtree_schema = f"{input_schema}, evidence array<double>, chance array<double>"
    depth2_schema = "token long, trained long, evidence array<double>, floor array<double>, slope array<double>"
    with (
        materialized(counts) as materialized_counts,
        materialized(
            _apply_by_context(materialized_counts, 3, process_subtrees, subtree_schema)
        ) as subtree_df,
        materialized(_truncate_contexts(subtree_df, 2)) as truncated_df,
        materialized(
            _apply_by_context(truncated_df, 2, process_depth2, depth2_schema)
        ) as depth2_df,
    ):
        intercept, slope = _compute_top_level_coefficients(
            _truncate_contexts(depth2_df, 1).toArrow()
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bigrams = batch["token"].to_numpy() & 0xFFFF
                probs = _bits(batch["floor"]) + _bits(batch["slope"]) * _bits(
                    batch["chance"]
                )
                score = np.log10(intercept[bigrams] + slope[bigrams] * probs).sum(
                    axis=1
                )
                yield batch.drop_columns(["floor", "slope", "chance"]).append_column(
                    "score", pa.array(score)
                )

        keyed_df = subtree_df.drop("evidence").withColumn(
            "ending", F.col("token").bitwiseAND(0xFFFFFF)
        )
        joined_df = keyed_df.join(
            depth2_df.selectExpr("token AS ending", "floor", "slope"), "ending"
        ).drop("ending")
        return materialize(
            joined_df.mapInArrow(score_batches, f"{input_schema}, score double")
        )


def _apply_by_context(
    ngrams: DataFrame, depth: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Bucket materialized n-grams by their last ``depth`` context bytes and apply ``func`` to each bucket."""
    context = F.shiftright("token", 8).bitwiseAND((1 << 8 * depth) - 1)
    bucketed_df = ngrams.withColumn(
        "bundle",
        F.pmod(F.xxhash64(context), F.lit(ngrams.count() // _NGRAMS_PER_BUCKET + 1)),
    )
    return bucketed_df.groupBy("bundle").applyInArrow(
        lambda bucket: func(bucket.drop_columns("bundle")), schema
    )


def _truncate_contexts(ngrams: DataFrame, depth: int) -> DataFrame:
    """Truncate n-grams to ``depth`` context bytes and sum their counts and evidence."""
    evidence = F.array(*(F.sum(F.col("evidence")[bit]) for bit in _BITS))
    token = F.col("token").bitwiseAND((1 << 8 * (depth + 1)) - 1)
    return ngrams.groupBy(token.alias("token")).agg(
        F.sum("trained").alias("trained"), evidence.alias("evidence")
    )


def _compute_top_level_coefficients(
    top_level: pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined intercept and slope for depths 1 and 0, indexed by an n-gram's last two bytes."""
    bigrams = top_level["token"].to_numpy()
    intercept, slope = np.zeros((2, 1 << 16, 8))
    _, intercept[bigrams], slope[bigrams] = _propagate_evidence(top_level, (1, 0))
    return intercept, slope


def _propagate_evidence(
    ngrams: pa.Table, depths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the evidence above ``depths`` and the intercept and slope they apply to a child's bit probability."""
    args = (
        ngrams["token"].to_numpy(),
        ngrams["trained"].to_numpy(),
        depths,
        _bits(ngrams["evidence"]),
    )
    (evidence, low), (_, high) = (
        _mix_probabilities(*args, np.full((len(ngrams), 8), prob))
        for prob in (0.0, 1.0)
    )
    return evidence, low, high - low


def _bits(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, 8)


def _with_bit_columns(
    ngrams: pa.Table, names: Sequence[str], arrays: Sequence[np.ndarray]
) -> pa.Table:
    for name, values in zip(names, arrays):
        ngrams = ngrams.append_column(
            name, list_array(values.ravel(), np.arange(len(ngrams) + 1) * 8)
        )
    return ngrams


def _mix_probabilities(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depths: Iterable[int],
    evidence: np.ndarray | None,
    probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Mix probabilities bottom-up through ``depths``, starting at the leaves if ``evidence`` is None.

    Both arrays have one row per n-gram and one column per bit. ``probs`` holds each bit's mixed probability.
    Summing ``evidence`` over a node's n-grams gives that node's log weighted probability.
    """
    last_byte = ngrams & 0xFF
    for depth in depths:
        _, context = np.unique(ngrams >> 8 & (1 << 8 * depth) - 1, return_inverse=True)
        child_evidence = evidence
        evidence = np.zeros_like(probs)
        for bit in _BITS:
            _, first_idx, node = np.unique(
                context << 8 | last_byte >> 8 - bit,
                return_index=True,
                return_inverse=True,
            )
            bit_value = last_byte >> 7 - bit & 1
            bit_counts = np.bincount(
                2 * node + bit_value, counts, 2 * len(first_idx)
            ).reshape(-1, 2)
            log_kt = (
                _log_gamma(bit_counts + 0.5).sum(axis=1)
                - _log_gamma(bit_counts.sum(axis=1) + 1)
                - math.log(math.pi)
            )
            log_weighted = log_kt
            kt_weight = np.ones(len(first_idx))
            if child_evidence is not None:
                log_total = np.logaddexp(
                    log_kt, np.bincount(node, child_evidence[:, bit], len(first_idx))
                )
                log_weighted = log_total - math.log(2)
                kt_weight = np.exp(log_kt - log_total)
            kt_estimate = (bit_counts[node, bit_value] + 0.5) / (
                bit_counts.sum(axis=1)[node] + 1
            )
            probs[:, bit] += kt_weight[node] * (kt_estimate - probs[:, bit])
            evidence[first_idx, bit] = log_weighted
    return evidence, probs


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct.tolist()])[
        inverse
    ].reshape(values.shape)
