"""Score documents with a context-tree language model and a unigram baseline.

Both models are built from corpus-wide counts and stored as DataFrames. A bounded number of the most frequent
entries of each model is broadcast to the workers, so most tokens are scored map-side. The remaining rare tokens
are looked up with a join, which avoids skew because the hot keys have already been removed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.llm.arrays import list_array, list_sums, split_words, tallies
from shoplake.llm.context_tree import extract_byte_ngrams, score_ngrams
from shoplake.llm.tasks import (
    WorkerLocal,
    map_slices,
    map_texts,
    filter_most_frequent,
    text_or_empty,
)
from shoplake.sources.scratch import materialize

SMOOTHING = 0.1

_SCORE_SUMS_SCHEMA = (
    "words struct<tokens: long, known: long, score: double, rare: array<binary>>, "
    "grams struct<tokens: long, score: double, rare: array<long>>"
)
_SLOT_BITS = 21
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
    frequent_entries: int = 500_000,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    Each text is split on ASCII whitespace, with A-Z lowercased, and followed by one end-of-sequence (EOS) token.
    A null or blank text has only the EOS token. Returns ``doc_id``, ``trained`` and:

    - ``n_tokens``: the token count, of which ``n_known`` occur among the ``train_tokens`` of the training rows.
    - ``base_score``: the log10 probability of the tokens under the smoothed unigram model.
    - ``score``: the log10 probability of their bytes, given contexts of up to ``depth`` bytes.
    - ``bits_per_byte``: ``score`` expressed as a code length. This is 8 when there are no training rows.

    Each extra byte of ``depth`` improves prediction and roughly triples the model size; at 4 or less, the unigram
    baseline may do as well. ``frequent_entries`` caps the entries broadcast per model and does not affect results.
    Texts are not truncated. Duplicate rows and rows with a null ID are each counted and scored. A null ``training``
    is treated as false, empty input gives empty output, and other columns are ignored.
    """
    if not 3 <= depth <= 6:
        raise ValueError("depth must be between 3 and 6")
    is_training = F.coalesce(training, F.lit(False)).alias("trained")
    texts_df = docs.select(
        F.col(doc_id).alias("doc_id"), is_training, text_or_empty(text).alias("text")
    )
    word_model_df, eos_score, eos_count, train_tokens = _score_words(texts_df)
    ngram_model_df = score_ngrams(_count_ngrams(texts_df, depth), depth)
    frequent_words = _broadcast_frequent_tokens(
        word_model_df, frequent_entries, _FrequentWords
    )
    frequent_ngrams = _broadcast_frequent_tokens(
        ngram_model_df, frequent_entries, _FrequentNgrams
    )

    def score_frequent_tokens(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "trained": batch["trained"],
            "words": frequent_words.get().sums(batch["text"]),
            "grams": frequent_ngrams.get().sums(
                *extract_byte_ngrams(batch["text"], depth)
            ),
        }

    partial_df = map_texts(
        texts_df,
        score_frequent_tokens,
        StructType(
            [*texts_df.drop("text").schema, *StructType.fromDDL(_SCORE_SUMS_SCHEMA)]
        ),
    )
    partial_df = materialize(
        partial_df.withColumn("row", F.monotonically_increasing_id())
    )
    word_sums_df = _add_rare_token_scores(
        partial_df,
        "words",
        word_model_df,
        known=F.count_if(F.col("trained") > 0),
        score=F.sum("score"),
    )
    ngram_sums_df = _add_rare_token_scores(
        partial_df, "grams", ngram_model_df, score=F.sum("score")
    )
    return (
        word_sums_df.drop("grams")
        .join(ngram_sums_df.select("row", "grams"), "row")
        .select(
            "doc_id",
            "trained",
            (F.col("words.tokens") + 1).alias("n_tokens"),
            (F.col("words.known") + int(eos_count > 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.col("words.score") + eos_score).alias("base_score"),
            F.col("grams.score").alias("score"),
            (-F.col("grams.score") / math.log10(2) / F.col("grams.tokens")).alias(
                "bits_per_byte"
            ),
        )
    )


class _FrequentWords:
    """Worker-local lookup table for the most frequent words in the unigram model."""

    def __init__(self, entries: pa.Table):
        self._index = pd.Index(entries["token"].to_numpy())
        # Missing words get index -1, which selects the appended zero and leaves the sums unchanged.
        self._known = np.append(entries["trained"].to_numpy() > 0, 0)
        self._scores = np.append(entries["score"], 0)

    def sums(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, partial sums over its frequent words, and list of rare words."""
        words = split_words(texts)
        entry_indices = self._index.get_indexer(
            words.distinct.to_numpy(zero_copy_only=False)
        )
        rare_positions = np.flatnonzero((entry_indices < 0)[words.codes])
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                list_sums(self._known[entry_indices][words.codes], words.offsets),
                list_sums(self._scores[entry_indices][words.codes], words.offsets),
                list_array(
                    words.distinct.take(words.codes[rare_positions]),
                    np.searchsorted(rare_positions, words.offsets),
                ),
            ],
            ["tokens", "known", "score", "rare"],
        )


class _FrequentNgrams:
    """Worker-local lookup table for the most frequent n-grams in the context-tree model.

    There is one lookup per byte of the corpus, so each hash slot caches the most frequent n-gram that maps to
    it, which takes a single array access to find. Only cache misses fall back to the full index.
    """

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by([("seen", "descending")])
        self._grams = np.append(entries["token"], -1)
        self._scores = np.append(entries["score"], 0)
        self._index = pd.Index(self._grams)
        self._first = np.full(1 << _SLOT_BITS, -1, np.int32)
        occupied_slots, first_indices = np.unique(
            self._slots(self._grams[:-1]), return_index=True
        )
        self._first[occupied_slots] = first_indices

    def sums(self, ngrams: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        """Return each text's n-gram count, partial score over its frequent n-grams, and list of rare n-grams."""
        entry_indices = self._first.take(self._slots(ngrams)).astype(np.intp)
        cache_misses = np.flatnonzero(self._grams.take(entry_indices) != ngrams)
        entry_indices[cache_misses] = self._index.get_indexer(ngrams[cache_misses])
        rare_positions = cache_misses[entry_indices[cache_misses] < 0]
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                list_sums(self._scores.take(entry_indices), offsets),
                list_array(
                    ngrams[rare_positions], np.searchsorted(rare_positions, offsets)
                ),
            ],
            ["tokens", "score", "rare"],
        )

    @staticmethod
    def _slots(ngrams: np.ndarray) -> np.ndarray:
        return (
            ngrams.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER >> 64 - _SLOT_BITS
        ).view(np.int64)


def _count_words(texts_df: DataFrame) -> DataFrame:
    """Count the occurrences of each word ``token`` in all rows (``seen``) and in training rows (``trained``)."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        counts = np.bincount(words.codes)
        holdout_counts = np.bincount(
            words.codes[~_training_mask(batch, words.offsets)], minlength=len(counts)
        )
        return {
            "token": words.distinct,
            "seen": counts,
            "trained": counts - holdout_counts,
        }

    return _sum_counts(
        map_texts(
            texts_df.select("text", "trained"),
            count_batch,
            "token binary, seen long, trained long",
        )
    )


def _count_ngrams(texts_df: DataFrame, depth: int) -> DataFrame:
    """Count n-grams in all rows and in training rows. Most recur in every batch, so tasks pre-aggregate them."""

    def pack_ngram_keys(batch: pa.RecordBatch) -> np.ndarray:
        ngrams, offsets = extract_byte_ngrams(batch["text"], depth)
        return ngrams << 1 | _training_mask(batch, offsets)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for keys, counts in tallies(map(pack_ngram_keys, batches)):
            yield {"token": keys >> 1, "seen": counts, "trained": counts * (keys & 1)}

    return _sum_counts(
        map_slices(
            texts_df.select("text", "trained"),
            count_partition,
            "token long, seen long, trained long",
        )
    )


def _training_mask(batch: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
    return np.repeat(batch["trained"].to_numpy(zero_copy_only=False), np.diff(offsets))


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("token").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _score_words(texts_df: DataFrame) -> tuple[DataFrame, float, int, int]:
    """Return the scored words, the EOS token's score and count, and the number of training tokens."""
    counts_df = materialize(_count_words(texts_df))
    eos_count = texts_df.where("trained").count()
    word_count, vocab_size = counts_df.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    train_tokens = (word_count or 0) + eos_count
    normalizer = train_tokens + SMOOTHING * (vocab_size + (eos_count > 0) + 1)
    scored_df = counts_df.withColumn(
        "score", F.log10((F.col("trained") + SMOOTHING) / normalizer)
    )
    return (
        scored_df,
        math.log10((eos_count + SMOOTHING) / normalizer),
        eos_count,
        train_tokens,
    )


def _broadcast_frequent_tokens[Held](
    model_df: DataFrame, max_entries: int, lookup_cls: type[Held]
) -> WorkerLocal[Held]:
    entries = filter_most_frequent(model_df, "seen", max_entries).toArrow()
    return WorkerLocal(model_df.sparkSession, lambda: lookup_cls(entries))


def _add_rare_token_scores(
    partial_df: DataFrame, struct_col: str, model_df: DataFrame, **aggregations: Column
) -> DataFrame:
    """Join the rare tokens in ``struct_col`` to the full model and add their ``aggregations`` to the partial sums."""
    rare_tokens_df = partial_df.select(
        "row", F.explode(f"{struct_col}.rare").alias("token")
    ).join(model_df, "token")
    rare_sums_df = rare_tokens_df.groupBy("row").agg(
        *(agg_expr.alias(field) for field, agg_expr in aggregations.items())
    )
    total_cols = (
        F.expr(f"{struct_col}.{field} + coalesce({field}, 0) AS {field}")
        for field in aggregations
    )
    return partial_df.join(rare_sums_df, "row", "left").withColumn(
        struct_col, F.struct(F.col(f"{struct_col}.tokens"), *total_cols)
    )
