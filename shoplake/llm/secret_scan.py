"""Secret detection in text: high-recall regexes find candidates, and a random forest filters out false positives.

Features include a candidate's length, character transitions, dictionary word coverage, document path and
surrounding words. The forest is trained on labelled findings, such as triaged alerts.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    NON_ALPHANUMERIC,
    list_array,
    lengths_to_offsets,
    split_words,
)
from shoplake.llm.forest import RandomForest, fit_forest
from shoplake.llm.tasks import (
    hash_sample,
    map_texts,
    filter_most_frequent,
    text_or_empty,
    unique_column_name,
    with_computed_column,
)
from shoplake.sources.scratch import materialized

CONTEXT_CHARS = 48
LABELLED_FINDING_SCHEMA = (
    "before string, candidate string, after string, path string, is_secret boolean"
)

# Keywords that suggest a credential, keywords that suggest a benign value, and placeholder patterns.
SECRET_KEYWORDS = frozenset(
    "apikey auth authorization bearer credential credentials key pass passphrase passwd password pwd secret "
    "token".split()
)
BENIGN_KEYWORDS = frozenset(
    "build checksum commit digest etag hash id integrity md name order path revision sha url uuid version".split()
)
_PLACEHOLDER_RE = re.compile(
    r"example|sample|dummy|your|change_?me|placeholder|redacted|^[$<{%\[]|\w\(|(.)\1{4}",
    re.IGNORECASE,
)
# Published prefixes of common token formats.
ISSUER_PREFIXES = tuple(
    "AKIA ASIA AIza ghp_ gho_ glpat- hf_ npm_ sk- sk_live_ xoxb- eyJ -----BEGIN".split()
)
_SAMPLE_PATH_RE = re.compile(
    r"test|example|sample|fixture|docs?\b|\.md$|\.lock$", re.IGNORECASE
)
_CONFIG_PATH_RE = re.compile(
    r"\.env|config|settings|secret|credential|\.ya?ml$|\.ini$", re.IGNORECASE
)

_PRIVATE_KEY_RE = re.compile(
    r"(-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)"
)
_URL_PASSWORD_RE = re.compile(r"://[^\s/:@]{1,256}:([^\s/@]{3,256})@")
_ASSIGNED_VALUE_RE = re.compile(
    r"""[:=][ \t]{0,8}["'`]?(?!//)([^\s"'`,;:=&]{6,}+=*+)(?![^\s"'`,;&])"""
)
_TOKEN_CHAR_MASK = bytes(
    ord("x" if chr(byte) in string.ascii_letters + string.digits + "+/_.-" else " ")
    for byte in range(256)
)
_LONG_TOKEN_RE = re.compile(b"x" * 16 + b"x*")
_NAME_PARTS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)
_WORD_LENGTHS = range(3, 13)
_CANDIDATES_SCHEMA = "array<struct<start: int, end: int, score: double>>"


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of private key blocks, URL passwords, assigned values and long tokens, in text order."""
    end_by_start = dict(
        match.span()
        for match in _LONG_TOKEN_RE.finditer(
            text.encode("ascii", "replace").translate(_TOKEN_CHAR_MASK)
        )
    )
    # When matches share a start offset, the more specific pattern determines the end offset.
    for pattern in (_ASSIGNED_VALUE_RE, _URL_PASSWORD_RE, _PRIVATE_KEY_RE):
        end_by_start.update(match.span(1) for match in pattern.finditer(text))
    prev_end = 0
    for start, end in sorted(end_by_start.items()):
        end = start + len(text[start:end].rstrip("."))
        if prev_end <= start < end:
            prev_end = end
            yield start, end


class Dictionary:
    """A vocabulary of common words, used to measure how closely a candidate resembles ordinary text."""

    def __init__(self, words: Iterable[str]):
        self.words = frozenset(words)
        self._openings = {word[: _WORD_LENGTHS[0]] for word in self.words}
        bigram_counts = Counter(
            bigram for word in self.words for bigram in pairwise(word)
        )
        unigram_counts = Counter(letter for word in self.words for letter in word[:-1])
        self._surprise = {
            bigram: min(8.0, math.log2(unigram_counts[bigram[0]] / count))
            for bigram, count in bigram_counts.items()
        }

    def describe(
        self, before: str, candidate: str, after: str, path: str
    ) -> list[float]:
        """Return the feature vector for one candidate."""
        length = len(candidate)
        lowered = candidate.lower()
        char_classes = candidate.translate(_CHAR_CLASS_TABLE)
        left_words = [
            word.lower()
            for word in _NAME_PARTS_RE.findall(
                before[-CONTEXT_CHARS:].rpartition("\n")[2]
            )
        ]
        right_words = [
            word.lower()
            for word in _NAME_PARTS_RE.findall(after[:CONTEXT_CHARS].partition("\n")[0])
        ]
        context_windows = left_words[-1:], left_words[-3:], right_words[:3]
        return [
            length,
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(candidate).values()
            ),
            *(char_classes.count(char_class) / length for char_class in "aA0"),
            not candidate.strip(string.hexdigits),
            sum(prev != curr for prev, curr in pairwise(char_classes)) / length,
            sum(self._surprise.get(bigram, 8.0) for bigram in pairwise(lowered))
            / length,
            self._coverage(lowered),
            candidate.startswith(ISSUER_PREFIXES),
            bool(_PLACEHOLDER_RE.search(candidate)),
            bool(_SAMPLE_PATH_RE.search(path)),
            bool(_CONFIG_PATH_RE.search(path)),
            *(
                len(keywords.intersection(window))
                for keywords in (SECRET_KEYWORDS, BENIGN_KEYWORDS)
                for window in context_windows
            ),
            before.rstrip(" \t\"'`").endswith((":", "=")),
            after.startswith("@") and before.endswith(":"),
        ]

    def _coverage(self, text: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest match."""
        pos = covered = 0
        while pos < len(text):
            lengths = (
                reversed(_WORD_LENGTHS)
                if text[pos : pos + _WORD_LENGTHS[0]] in self._openings
                else ()
            )
            word = next(
                (
                    word
                    for length in lengths
                    if (word := text[pos : pos + length]) in self.words
                ),
                "",
            )
            covered += len(word)
            pos += len(word) or 1
        return covered / len(text)


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its features."""

    dictionary: Dictionary
    forest: RandomForest

    def candidates(self, docs: pa.StructArray) -> pa.ListArray:
        """Return the scored candidates for each document, based on its ``text`` and ``path``."""
        spans, features, counts = [], [], []
        for text, path in zip(
            docs.field("text").to_pylist(), docs.field("path").to_pylist()
        ):
            doc_spans = list(find_candidate_spans(text))
            for start, end in doc_spans:
                before = text[max(0, start - CONTEXT_CHARS) : start]
                after = text[end : end + CONTEXT_CHARS]
                features.append(
                    self.dictionary.describe(before, text[start:end], after, path)
                )
            spans += doc_spans
            counts.append(len(doc_spans))
        scores = (
            self.forest.probabilities(np.array(features)) if features else np.zeros(0)
        )
        columns = [*np.array(spans, np.int32).reshape(-1, 2).T, scores]
        return list_array(
            pa.StructArray.from_arrays(columns, ["start", "end", "score"]),
            lengths_to_offsets(counts),
        )


def get_frequent_words(
    docs: DataFrame, text: str = "text", count: int = 30_000
) -> list[str]:
    """Return up to ``count`` of the most frequent words of 3 to 12 ASCII letters across all documents."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], NON_ALPHANUMERIC)
        is_valid = pc.match_substring_regex(
            words.distinct, f"^[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}$"
        )
        return {
            "word": words.distinct.filter(is_valid),
            "uses": pa.array(np.bincount(words.codes)).filter(is_valid),
        }

    partial_counts = map_texts(
        docs.select(text_or_empty(text).alias("text")),
        count_words,
        "word string, uses long",
    )
    with materialized(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    ) as word_counts:
        return sorted(
            filter_most_frequent(word_counts, "uses", count)
            .toArrow()["word"]
            .to_pylist()
        )


def fit_secret_model(
    findings: DataFrame, words: Iterable[str], max_examples: int = 50_000
) -> SecretModel:
    """Fit a model on a hash sample of at most ``max_examples`` distinct findings (``LABELLED_FINDING_SCHEMA``).

    Findings without a candidate or a label are ignored, and a null context or path is treated as empty. If no
    findings remain, the model classifies every candidate as a secret.
    """
    text_cols = (
        text_or_empty(name).alias(name)
        for name in ("before", "candidate", "after", "path")
    )
    valid_findings = findings.select(*text_cols, "is_secret").filter(
        "candidate != '' AND is_secret IS NOT NULL"
    )
    examples = hash_sample(valid_findings, max_examples).collect() or [
        ("", "?", "", "", True)
    ]
    dictionary = Dictionary(words)
    features = np.array([dictionary.describe(*example[:4]) for example in examples])
    return SecretModel(
        dictionary,
        fit_forest(features, np.array([example[4] for example in examples], float)),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, the candidates that score at least ``threshold``.

    Each secret has a ``score`` and zero-based ``start`` and ``end`` character offsets; its value is never included.
    Null or empty texts have no candidates, long texts are scanned in full, and a null path is treated as empty.
    Duplicate rows are preserved, empty input gives empty output, and existing output columns are overwritten.
    """
    candidates_col = unique_column_name(docs, "candidates")
    secrets = F.filter(
        candidates_col, lambda candidate: candidate["score"] >= threshold
    )
    scanned = with_computed_column(
        docs,
        candidates_col,
        _text_and_path(text, path),
        model.candidates,
        _CANDIDATES_SCHEMA,
    )
    return scanned.withColumns(
        {"n_candidates": F.size(candidates_col), "secrets": secrets}
    ).drop(candidates_col)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    text: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace every detected secret with ``replacement``. Everything else, including null texts, is unchanged."""

    def redact(batch: pa.StructArray) -> Iterator[str | None]:
        for doc_text, candidates in zip(
            batch.field("text"), model.candidates(batch).to_pylist()
        ):
            boundaries = [
                pos
                for span in candidates
                if span["score"] >= threshold
                for pos in (span["start"], span["end"])
            ]
            yield (
                _redact_spans(doc_text.as_py(), boundaries, replacement)
                if boundaries
                else None
            )

    redacted_col = unique_column_name(docs, "redacted")
    redacted = with_computed_column(
        docs, redacted_col, _text_and_path(text, path), redact, "string"
    )
    return redacted.withColumn(text, F.coalesce(redacted_col, text)).drop(redacted_col)


def _text_and_path(text: str, path: str | None) -> Column:
    return F.struct(
        text_or_empty(text).alias("text"),
        text_or_empty(path or F.lit("")).alias("path"),
    )


def _redact_spans(text: str, boundaries: list[int], replacement: str) -> str:
    return replacement.join(
        text[start:end] for start, end in batched([0, *boundaries, len(text)], 2)
    )
