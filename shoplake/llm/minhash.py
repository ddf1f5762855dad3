"""Per-task steps of the near-duplicate join: computing MinHash signatures and merging a block's posting lists."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shoplake.llm.arrays import (
    Tokens,
    hash_strings,
    list_array,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHash:
    """Computes signatures of length ``coordinates`` over shingles of ``words`` words, for one similarity threshold."""

    similarity: float
    words: int = 5
    coordinates: int = 96

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and self.words >= 1
            and self.coordinates <= 256
            and self.min_matches
        ):
            raise ValueError(
                "similarity must be in (0, 1] and high enough for the coordinates, of which 256 fit"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest collision cutoff that misses pairs at the threshold less often than ``FALSE_NEGATIVE_RATE``."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability < FALSE_NEGATIVE_RATE for probability in binomial_cdf)

    def reaches_threshold(
        self, intersection: np.ndarray, union: np.ndarray
    ) -> np.ndarray:
        """Check Jaccard similarity using integer arithmetic, so that a pair exactly at the threshold matches."""
        return intersection.astype(np.int64) * 1_000_000 >= union * round(
            self.similarity * 1_000_000
        )

    def sketch(self, texts: pa.Array) -> dict:
        """Return ``n_shingles``, a 128-bit ``digest`` of the shingle set, and the ``signature`` for each text."""
        hashes, offsets = self._shingle_hashes(split_words(texts))
        shingle_sets = _unique_per_list(hashes, offsets)
        signatures = self._signatures(hashes, offsets)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": list_array(
                signatures.ravel(), np.arange(len(texts) + 1) * self.coordinates
            ),
        }

    def sign_and_number(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the signatures and the shingle sets, with shingles dictionary-encoded as collision-free ids."""
        words = split_words(texts)
        padded, starts, offsets = self._layout(words, words.codes.astype(np.int64) + 1)
        shingle_ids = np.zeros(len(starts), np.int64)
        for position in range(self.words):
            prefix_keys = (
                shingle_ids * (len(words.distinct) + 1) + padded[starts + position]
            )
            shingle_ids = (
                pc.dictionary_encode(prefix_keys).indices.to_numpy().astype(np.int64)
            )
        return self._signatures(*self._shingle_hashes(words)), _unique_per_list(
            shingle_ids, offsets
        )

    def _layout(
        self, words: Tokens, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``values`` zero-padded per text so short texts fill a shingle, the shingle starts, and their offsets."""
        lengths = np.diff(words.offsets)
        text_starts = words.offsets[:-1] + np.arange(len(lengths)) * self.words
        padded = np.zeros(len(values) + len(lengths) * self.words, values.dtype)
        padded[concat_ranges(text_starts, lengths)] = values
        shingle_counts = np.maximum(lengths - self.words + 1, lengths > 0)
        return (
            padded,
            concat_ranges(text_starts, shingle_counts),
            lengths_to_offsets(shingle_counts),
        )

    def _shingle_hashes(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        padded, starts, offsets = self._layout(
            words, hash_strings(words.distinct)[words.codes]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for position, multiplier in enumerate(
            _generate_hash_multipliers(self.words, seed=1)
        ):
            hashes += padded[position:][starts] * multiplier
        return mix64(hashes), offsets

    def _signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of posting keys per text. A key packs 56 bits of the minimum permuted hash, then the coordinate."""
        min_hashes = np.zeros((len(offsets) - 1, self.coordinates), np.uint64)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(hashes)
        for coordinate, multiplier in enumerate(
            _generate_hash_multipliers(self.coordinates, seed=2)
        ):
            min_hashes[non_empty, coordinate] = np.minimum.reduceat(
                np.multiply(hashes, multiplier, permuted), offsets[non_empty]
            )
        return (min_hashes << 8 | np.arange(self.coordinates, dtype=np.uint64)).view(
            np.int64
        )


def find_block_components(block: pa.Table, minhash: MinHash) -> pa.Table:
    """Find a block's connected components by matching the members flagged in ``probes`` against all members.

    Returns an edge from each member's id (``high``) to the minimum id in its component (``low``), and whether that
    component contains the leader (``led``). Self-loops are omitted, except in the leader's component.
    """
    signatures, shingle_sets = minhash.sign_and_number(block["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    prefixes = block["prefix"].to_pylist()
    posting_lists = _build_posting_lists(prefixes)
    component = np.arange(len(block))
    in_probe = np.zeros(sizes.sum(), np.int32)
    for probe in np.flatnonzero(block["probes"].to_numpy()):
        shares_token = np.zeros(len(block), bool)
        shares_token[
            np.concatenate([posting_lists[token] for token in prefixes[probe]])
        ] = True
        candidates = np.flatnonzero(shares_token & (component != component[probe]))
        # The merge skipped the long posting lists, so compare full signatures to count collisions across all lists.
        candidates = candidates[
            (signatures[candidates] == signatures[probe]).sum(axis=1)
            >= minhash.min_matches
        ]
        if not len(candidates):
            continue
        in_probe[shingle_sets[probe]] = 1
        intersection = list_sums(
            in_probe[np.concatenate([shingle_sets[i] for i in candidates])],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe[shingle_sets[probe]] = 0
        is_similar = minhash.reaches_threshold(
            intersection, sizes[probe] + sizes[candidates] - intersection
        )
        component[np.isin(component, component[candidates[is_similar]])] = component[
            probe
        ]

    ids, rows, leaders = (
        block[name].to_numpy() for name in ("doc_id", "row", "leader")
    )
    min_ids = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, component, ids)
    reaches_leader = np.isin(component, component[rows == leaders])
    edges = pa.table(
        {
            "leader": leaders,
            "row": rows,
            "high": ids,
            "low": min_ids[component],
            "led": reaches_leader,
        }
    )
    return edges.filter(reaches_leader | (ids > min_ids[component]))


def _build_posting_lists(prefixes: list[list[int]]) -> dict[int, np.ndarray]:
    posting_lists = defaultdict(list)
    for member, prefix in enumerate(prefixes):
        for token in prefix:
            posting_lists[token].append(member)
    return {token: np.array(members) for token, members in posting_lists.items()}


def _unique_per_list(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sorted_lists = (
        np.sort(values[start:stop]) for start, stop in pairwise(offsets.tolist())
    )
    return [
        np.concatenate([items[:1], items[1:][items[1:] != items[:-1]]])
        for items in sorted_lists
    ]


def _generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | 1
