"""Flat-array utilities for batches of text. List ``i`` of a batch spans ``offsets[i]`` to ``offsets[i + 1]``."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sort_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return list indices by descending length and the number of active lists per step, for lockstep iteration."""
    return (
        np.argsort(-lengths, kind="stable"),
        (len(lengths) - np.cumsum(np.bincount(lengths))[:-1]).tolist(),
    )


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of ``byte_view``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def is_any_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts, so each distinct token is processed only once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        """Dictionary-encode a flat array of tokens."""
        encoded = pc.dictionary_encode(tokens)
        return Tokens(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = True
) -> Tokens:
    """Split texts into words on ASCII ``separators``. ``fold_case`` lowercases ASCII letters only."""
    data, offsets = byte_view(pc.ascii_lower(texts) if fold_case else texts)
    in_word = ~is_any_of(data, separators)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = data[in_word]
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return Tokens.of(words, np.searchsorted(np.flatnonzero(is_word_start), offsets))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def tallies(
    batches: Iterable[np.ndarray], flush_threshold: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial value counts of non-negative integers, flushing at ``flush_threshold`` distinct values."""
    values = counts = empty = np.zeros(0, np.int64)
    for batch in batches:
        values, counts = map(
            np.concatenate, zip((values, counts), np.unique(batch, return_counts=True))
        )
        # A stable sort merges two sorted runs in one pass.
        order = np.argsort(values, kind="stable")
        group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
        values = values[order[group_starts]]
        counts = np.add.reduceat(counts[order], group_starts)
        if len(values) >= flush_threshold:
            yield values, counts
            values = counts = empty
    yield values, counts


class LazyLookupTable:
    """Fixed-size, direct-mapped cache that memoises a function from non-negative integers to integers."""

    def __init__(self, compute: Callable[[int], int], slots: int = 4_194_301):
        self._compute = compute
        self._keys = np.full(slots, -1, np.int64)
        self._values = np.zeros(slots, np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % len(self._keys)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.fromiter(
                map(self._compute, missing_keys.tolist()), np.int32, len(missing_keys)
            )
            values[misses] = computed[inverse]
            target_slots, first_idx = np.unique(
                missing_keys % len(self._keys), return_index=True
            )
            self._keys[target_slots], self._values[target_slots] = (
                missing_keys[first_idx],
                computed[first_idx],
            )
        return values
