import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries, queries_sql
from shoplake.llm.arrays import tallies
from shoplake.llm.language_model import score_documents
from tests.comparing import assert_same_rows, collect_spark_rows
from tests.llm.corpus import (
    collect_by_id,
    collect_corpus_sql_rows,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)


def get_bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the normalized text."""
    stream = (
        b"\xff" * depth
        + b"".join(word + b" " for word in (text or "").encode().lower().split())
        + b"\xff"
    )
    for offset in range(depth, len(stream)):
        bits = f"{stream[offset]:08b}"
        yield from (
            (bits[:bit_index], stream[offset - depth : offset][::-1], bit)
            for bit_index, bit in enumerate(bits)
        )


@cache
def log_weighted(events):
    """Return a node's context tree weighting (CTW) log probability, computed directly from the definition.

    The probability is the mean of the node's Krichevsky-Trofimov (KT) estimate and the product over its children.
    """
    log_kt, bit_counts = 0.0, Counter()
    for _, bit in events:
        log_kt += math.log((bit_counts[bit] + 0.5) / (bit_counts.total() + 1))
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return log_kt
    children = (
        tuple((c[1:], bit) for c, bit in events if c[0] == byte)
        for byte in {c[0] for c, _ in events}
    )
    low, high = sorted((log_kt, sum(map(log_weighted, children))))
    return high + math.log((1 + math.exp(low - high)) / 2)


def test_scores_match_reference_ctw_regardless_of_frequent_entry_limit(spark):
    training = [generate_text(0, 25), "the cat sat on the mat " * 4, "Été"]
    held_out = ["The  CAT sat\n", "zq 日", None]
    events = [
        decision for text in training for decision in get_bits_with_context(text, 3)
    ]

    def compute_log10_prob(node, context, bit):
        node_events = tuple(event[1:] for event in events if event[0] == node)
        return (
            log_weighted((*node_events, (context, bit))) - log_weighted(node_events)
        ) / math.log(10)

    expected = [
        sum(
            compute_log10_prob(*decision) for decision in get_bits_with_context(text, 3)
        )
        for text in training + held_out
    ]
    for max_entries in (0, 30):
        scored_df = score_documents(
            documents(spark, training + held_out),
            F.col("doc_id") < 3,
            3,
            frequent_entries=max_entries,
        )
        assert collect_by_id(scored_df, "score") == pytest.approx(
            dict(enumerate(expected)), rel=1e-9
        )


def test_baseline_matches_sql_and_model_outperforms_it_on_held_out_documents(
    spark, data_dir
):
    ids = [row["doc_id"] for row in read_sample_table(data_dir, "documents")]
    folds = pa.table(
        {
            "doc_id": ids,
            "held_out": [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids],
        }
    )
    rows = collect_spark_rows(queries.language_model_scores(spark, data_dir))
    expected = collect_corpus_sql_rows(
        queries_sql.WORD_FREQUENCY_SCORES, data_dir, folds=folds
    )
    assert_same_rows(rows, expected, ignoring=("score", "bits_per_byte"))
    held_out_bits_per_byte = sorted(
        row["bits_per_byte"] for row in rows if row["held_out"]
    )
    assert held_out_bits_per_byte[len(held_out_bits_per_byte) // 2] < 2.6
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0


@pytest.mark.parametrize("most", [1, 40, 1000])
def test_partial_counts_sum_to_totals_regardless_of_flush_threshold(most):
    batches = [
        np.random.default_rng(size).integers(60, size=size)
        for size in (0, 30, 200, 0, 7)
    ]
    totals = Counter()
    for values, counts in tallies(batches, most):
        totals.update(dict(zip(values, counts)))
    assert totals == Counter(np.concatenate(batches))


def test_scores_every_edge_case_row(spark):
    texts = ["a b", "a b", None, "a c " * 300_000, "b"]
    docs_df = with_clashing_columns(
        documents(spark, texts, [1, 1, 2, 3, None]), "trained", "score"
    )
    scored_rows = (
        score_documents(docs_df, F.col("doc_id") < 3, frequent_entries=1)
        .orderBy("doc_id")
        .collect()
    )
    expected_counts = [
        (None, False, 2, 2),
        (1, True, 3, 3),
        (1, True, 3, 3),
        (2, True, 1, 1),
        (3, False, 600_001, 300_001),
    ]
    assert [row[:5] for row in scored_rows] == [(*row, 7) for row in expected_counts]
    assert scored_rows[3].base_score == pytest.approx(math.log10(3.1 / 7.4))
    assert score_documents(docs_df.limit(0), F.lit(True)).isEmpty()


def test_scores_eight_bits_per_byte_without_training_data(spark):
    (row,) = score_documents(documents(spark, ["some text"]), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
