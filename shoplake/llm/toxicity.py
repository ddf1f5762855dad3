"""A toxicity classifier trained to be insensitive to mere mentions of identity groups.

The model is a logistic regression on word and word-prefix features. In labelled data, some groups often appear
mostly in abusive text, so a naive model flags neutral sentences about them. To counter this, every labelled
sentence containing an identity term is paired with copies in which the term is swapped, and the loss penalises
the squared difference between their logits (counterfactual logit pairing; Garg et al., 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    NON_ALPHANUMERIC,
    Tokens,
    byte_view,
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    split_words,
)
from shoplake.llm.tasks import (
    hash_sample,
    map_texts,
    text_or_empty,
    unique_column_name,
    with_computed_column,
)
from shoplake.sources.scratch import materialized

# Identity terms, grouped so that the terms in each tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("female", "male", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("black", "white", "asian", "african", "european", "latino", "arab"),
    ("american", "mexican", "chinese", "indian", "turkish", "german", "french"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_PREFIX_BYTE_LENGTHS = range(3, 9)
# Feature selection thresholds: the toxic-to-clean frequency ratio and the likelihood-ratio statistic.
_MIN_LIFT, _MIN_EVIDENCE = 3, 6.0
# In feature selection, a text gets full weight only if the feature occurs at least once per this many words.
_FULL_PRESENCE_WORDS = 200
_SPARSITY, _SHRINKAGE = 0.05, 1.0
# Cap on the class weight that balances toxic examples against clean ones.
_MAX_TOXIC_WEIGHT = 10
_TRAINING_STEPS = 600
_PENALTY_TERM_SCHEMA = "one long, other long, product double"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights. The last two weights are for text length and the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each text; above 0.5 means closer to the toxic class than the clean one."""
        offsets, columns, values = _build_design_matrix(texts, self.features)
        return _sigmoid(list_sums(self.weights[columns] * values, offsets))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_features: int = 4000,
) -> ToxicityModel:
    """Train a model on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Feature counting and extraction run in Spark; only sparse vectors over at most ``max_features`` features are
    collected for the fit. ``fairness`` weights the counterfactual penalty against the classification loss, in
    which toxic examples are upweighted to offset class imbalance.

    Null labels and ids are ignored. An id with several labels is toxic if any is 1, and an id with several texts
    uses the one that sorts last. With no toxic examples, every score stays below 0.5.
    """
    valid_labels = labels.select(
        F.col(doc_id).alias("id"), (F.col(label).cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_labels = hash_sample(
        valid_labels.groupBy("id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    labelled = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    with materialized(labelled) as examples:
        features = _select_features(examples, max_features)

        def vectorize(batch: pa.RecordBatch) -> dict:
            return {
                "id": batch["id"],
                "toxic": batch["toxic"],
                **_to_list_arrays(*_build_design_matrix(batch["text"], features)),
            }

        vector_ddl = "columns array<long>, values array<double>"
        design_matrix = map_texts(
            examples, vectorize, f"{examples.drop('text').schema.toDDL()}, {vector_ddl}"
        ).toArrow()
        partial_penalties = map_texts(
            examples,
            lambda batch: _compute_fairness_penalty(
                batch["text"], features, identity_terms
            ),
            _PENALTY_TERM_SCHEMA,
        )
        penalty_terms = (
            partial_penalties.groupBy("one", "other")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
    penalty_terms = penalty_terms.sort_by(
        [("one", "ascending"), ("other", "ascending")]
    )
    return ToxicityModel(
        features,
        _fit_weights(
            design_matrix.sort_by("id"), penalty_terms, len(features), fairness
        ),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for the full text. Null or empty text is scored as having no features.

    Duplicate rows are each scored, empty input gives empty output, and an existing ``output_col`` is replaced.
    """
    return with_computed_column(
        docs, output_col, text_or_empty(text), model.scores, "double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns and duplicate rows."""
    score_col = unique_column_name(docs, "toxicity")
    return (
        score_toxicity(docs, model, text, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its prefixes, and return the hashes with per-word offsets."""
    data, offsets = byte_view(words)
    lengths = np.diff(offsets)
    byte_positions = concat_ranges(np.zeros_like(lengths), lengths)
    cumulative_hashes = np.append(
        np.uint64(0),
        np.cumsum(mix64((byte_positions + 1 << 8 | data).astype(np.uint64))),
    )
    prefix_lengths = np.column_stack(
        [
            lengths,
            np.broadcast_to(
                _PREFIX_BYTE_LENGTHS, (len(lengths), len(_PREFIX_BYTE_LENGTHS))
            ),
        ]
    )
    is_valid = prefix_lengths <= lengths[:, None]
    hashes = (
        cumulative_hashes[offsets[:-1, None] + prefix_lengths * is_valid]
        - cumulative_hashes[offsets[:-1, None]]
    )
    hashes[:, 0] = ~hashes[:, 0]
    return hashes[is_valid].view(np.int64), lengths_to_offsets(is_valid.sum(axis=1))


def _count_features(
    words: Tokens, feature_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (text index, feature id, count) arrays, given the feature ids of each distinct word."""
    lengths = np.diff(offsets)[words.codes]
    pairs = (
        np.repeat(parent_indices(words.offsets), lengths) << 32
        | feature_ids[concat_ranges(offsets[words.codes], lengths)]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _build_design_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse design matrix in CSR form: row offsets, column indices and values."""
    words = split_words(texts, NON_ALPHANUMERIC)
    hashes, offsets = _hash_word_features(words.distinct)
    feature_ids = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    rows, columns, counts = _count_features(
        words,
        feature_ids[feature_ids >= 0],
        lengths_to_offsets(feature_ids >= 0)[offsets],
    )
    n_words = np.diff(words.offsets)
    # Scale counts by text length, from 4x for the shortest texts down towards 1x for the longest.
    term_weights = np.log2(1 + counts * (1 + 300 / (100 + n_words[rows])))
    rows = np.concatenate([rows, np.tile(np.arange(len(texts)), 2)])
    columns = np.concatenate(
        [columns, np.repeat([len(features), len(features) + 1], len(texts))]
    )
    # The length feature can only lower a score: it offsets incidental feature matches in long texts.
    values = np.concatenate(
        [term_weights, -np.sqrt(n_words / 1000), np.ones(len(texts))]
    )
    order = np.argsort(rows, kind="stable")
    return lengths_to_offsets(np.bincount(rows)), columns[order], values[order]


def _to_list_arrays(
    offsets: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> dict:
    return {
        "columns": list_array(columns, offsets),
        "values": list_array(values, offsets),
    }


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most strongly associated with the toxic label."""

    def count_by_class(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        word_features = Tokens.of(*_hash_word_features(words.distinct))
        rows, feature_ids, counts = _count_features(
            words, word_features.codes, word_features.offsets
        )
        # Integer thousandths sum exactly in any order, so the selection does not depend on partitioning.
        presence = np.minimum(
            1000, 1000 * _FULL_PRESENCE_WORDS * counts // np.diff(words.offsets)[rows]
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic_counts, clean_counts = (
            np.bincount(feature_ids, presence * mask) for mask in (is_toxic, ~is_toxic)
        )
        return {
            "feature": word_features.distinct,
            "toxic": toxic_counts,
            "clean": clean_counts,
        }

    n_toxic, n_clean = examples.agg(
        F.count_if("toxic") + 1, F.count_if(~F.col("toxic")) + 1
    ).first()
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_freq = F.sum("toxic") / 1000 + 0.01
    clean_freq = F.sum("clean") / 1000 + 0.01
    toxic_rate = toxic_freq / (toxic_freq + clean_freq)
    g_statistic = 2 * (
        toxic_freq * F.log(toxic_rate / base_rate)
        + clean_freq * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    grouped_counts = map_texts(
        examples, count_by_class, "feature long, toxic long, clean long"
    ).groupBy("feature")
    feature_stats = grouped_counts.agg(
        g_statistic.alias("evidence"),
        (toxic_freq / n_toxic / (clean_freq / n_clean)).alias("lift"),
    )
    candidates = feature_stats.filter(
        (F.col("lift") >= _MIN_LIFT) & (F.col("evidence") >= _MIN_EVIDENCE)
    )
    return np.sort(
        candidates.orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each identity term swap, weighted by 1 / number of alternatives."""
    alternatives = {
        term: [replacement for replacement in terms if replacement != term]
        for terms in identity_terms
        for term in terms
    }
    if not alternatives:
        return
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, alternatives))})\b"
    sentences = pc.split_pattern_regex(pc.ascii_lower(texts), r"[.!?\n]+").flatten()
    for sentence in sentences.filter(
        pc.match_substring_regex(sentences, term_pattern)
    ).to_pylist():
        for term in sorted(set(re.findall(term_pattern, sentence))):
            for replacement in alternatives[term]:
                yield sentence, re.sub(
                    rf"\b{re.escape(term)}\b", replacement, sentence
                ), 1 / len(alternatives[term])


def _compute_fairness_penalty(
    texts: pa.Array, features: np.ndarray, identity_terms: Sequence[Sequence[str]]
) -> dict:
    """Compute the penalty's quadratic form: the weighted sum of outer products of feature deltas over all swaps."""
    coefficients = Counter()
    for swaps in batched(generate_counterfactuals(texts, identity_terms), 1000):
        originals, counterfactuals, swap_weights = zip(*swaps)
        offsets, columns, values = _build_design_matrix(
            pa.array(originals + counterfactuals), features
        )
        vectors = [
            dict(zip(columns[start:stop].tolist(), values[start:stop]))
            for start, stop in pairwise(offsets)
        ]
        for before, after, weight in zip(vectors, vectors[len(swaps) :], swap_weights):
            deltas = {
                column: before.get(column, 0) - after.get(column, 0)
                for column in before | after
            }
            for i, j in product(
                [column for column in deltas if deltas[column]], repeat=2
            ):
                coefficients[i, j] += weight * deltas[i] * deltas[j]
    penalty_rows, penalty_columns = (
        np.array(list(coefficients), np.int64).reshape(-1, 2).T
    )
    return {
        "one": penalty_rows,
        "other": penalty_columns,
        "product": list(coefficients.values()),
    }


def _fit_weights(
    design_matrix: pa.Table, penalty_terms: pa.Table, n_features: int, fairness: float
) -> np.ndarray:
    """Minimise the penalised log loss by accelerated projected gradient descent. Only the intercept may be negative."""
    n_weights = n_features + 2
    columns, values = (
        pc.list_flatten(design_matrix[name]).to_numpy()
        for name in ("columns", "values")
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(design_matrix["columns"]).to_numpy()
    )
    rows = parent_indices(offsets)
    labels = design_matrix["toxic"].to_numpy()
    penalty_rows, penalty_columns, coefficients = (
        column.to_numpy() for column in penalty_terms.columns
    )
    is_feature = np.arange(n_weights) < n_features
    prior = np.zeros(n_weights)
    lower_bounds = np.zeros(n_weights)
    prior[-1], lower_bounds[-1] = -2, -math.inf

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = _sigmoid(list_sums(weights[columns] * values, offsets)) - labels
        fairness_grad = (
            2
            * fairness
            * np.bincount(
                penalty_rows, coefficients * weights[penalty_columns], n_weights
            )
        )
        regularization_grad = _SPARSITY * is_feature + _SHRINKAGE * (weights - prior)
        return (
            np.bincount(columns, errors[rows] * values, n_weights)
            + fairness_grad
            + regularization_grad
        )

    # A diagonal upper bound on the Hessian gives a safe step size for each weight.
    curvature = np.bincount(
        columns,
        np.abs(values) * list_sums(np.abs(values), offsets)[rows] / 4,
        n_weights,
    )
    curvature = (
        curvature
        + 2 * fairness * np.bincount(penalty_rows, np.abs(coefficients), n_weights)
        + _SHRINKAGE
    )
    weights = lookahead = prior
    for step in range(_TRAINING_STEPS):
        previous, weights = weights, np.maximum(
            lookahead - gradient(lookahead) / curvature, lower_bounds
        )
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
