"""A BPE tokenizer with end-of-word suffixes, compiled into a deterministic transducer that counts tokens.

The transducer reads *symbols*: the bytes of each word, with 256 added to the last byte, plus one symbol for
special tokens. A state lists the active *threads* (candidate tokenizations), each holding a partial token, the
previous token and a count of tokens not yet emitted. A transition emits the number of tokens that all threads
have completed. Token length is bounded, so the set of states is finite; states are compiled lazily.
"""

import json
import math
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from shoplake.llm.arrays import LazyLookupTable, sort_by_length_desc
from shoplake.llm.merges import is_valid_token_pair

START_STATE = 0
WORD_END_OFFSET = 256
SPECIAL_SYMBOL = 512

# The transition table is reset once it exceeds this many states, to bound worker memory.
_MAX_STATES = 700_000
_COUNT_BITS = 7
_THREAD_STRUCT_FORMAT = "<IIB"
# Bytes that never occur in UTF-8 mark word ends, special tokens and run ends during symbol encoding.
_END_MARK = b"\xff"
_SPECIAL_MARK = b"\xfe"
_RUN_MARK = b"\xfd"
# Byte-level vocabularies map these bytes to themselves, and all others to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTE_MAP = {
    256 + index: byte
    for index, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)))
}
_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def read_tokenizer_definition(path: str) -> str:
    """Read a ``tokenizers`` JSON file as text. It must define lower-cased byte-level BPE with an end-of-word suffix."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    if (
        not config["model"].get("end_of_word_suffix")
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZER
    ):
        raise ValueError(
            f"{path} is not a lower-casing byte-pair tokenizer with word ends"
        )
    return definition


class SymbolEncoder:
    """Encodes runs of text as symbols. Runs are delimited by ASCII whitespace, which no token spans."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._front = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_break = regex.compile(
            word_pattern.replace(r"\s", r"\p{White_Space}") + "|\n"
        )
        special_pattern = (
            "|".join(regex.escape(token["content"]) for token in config["added_tokens"])
            or "(?!)"
        )
        self._special = regex.compile(special_pattern)
        # Text in this range is already NFC, and its character classes and casing are stable across Unicode versions.
        self._beyond_latin = regex.compile(f"[^\\x00-\\u017f]|{special_pattern}")

    def spell(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the runs and return their symbols with per-run offsets."""
        texts = runs.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        fallback_indices = [
            index
            for index, match in enumerate(map(self._beyond_latin.search, texts))
            if match
        ]
        fallback_runs = [self._marked(texts[index]) for index in fallback_indices]
        texts[fallback_indices] = ""
        words = "\uffff".join(
            self._word_or_break.findall("\n".join([*texts, ""]).lower())
        )
        encoded_runs = (
            words.encode()
            .replace("\uffff".encode(), _END_MARK)
            .replace(b"\n" + _END_MARK, b"\n")
            .split(b"\n")
        )
        for index, encoded_run in zip(fallback_indices, fallback_runs):
            encoded_runs[index] = encoded_run

        data = np.frombuffer(_RUN_MARK.join(encoded_runs), np.uint8)
        symbols = data.astype(np.int16)
        symbols[:-1][data[1:] == _END_MARK[0]] += WORD_END_OFFSET
        symbols[data == _SPECIAL_MARK[0]] = SPECIAL_SYMBOL
        is_symbol = (data != _END_MARK[0]) & (data != _RUN_MARK[0])
        return symbols[is_symbol], np.append(
            0, np.cumsum(is_symbol)[data == _RUN_MARK[0]]
        )

    def _marked(self, run: str) -> bytes:
        parts = (
            self._front.normalizer.normalize_str(part)
            for part in self._special.split(run)
        )
        return _SPECIAL_MARK.join(
            b"".join(
                word.translate(_NON_PRINTABLE_BYTE_MAP).encode("latin-1") + _END_MARK
                for word, _ in words
            )
            for words in map(self._front.pre_tokenizer.pre_tokenize_str, parts)
        )


class Transducer:
    """A lazily compiled transition table. State ids are process-local; ``name`` and ``number`` (de)serialize them."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        suffix = model["end_of_word_suffix"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ranks = {
            (_token_to_symbols(left, suffix), _token_to_symbols(right, suffix)): rank
            for rank, (left, right) in enumerate(merges)
        }
        tokens = {_token_to_symbols(token, suffix) for token in model["vocab"]} | {
            chr(SPECIAL_SYMBOL)
        }
        prefixes = sorted(
            {token[:length] for token in tokens for length in range(len(token) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        self._child = {
            node_by_prefix[prefix[:-1]] << 10 | ord(prefix[-1]): node
            for prefix, node in node_by_prefix.items()
            if prefix
        }
        self._is_token = [prefix in tokens for prefix in prefixes]
        self._can_grow = [
            next_prefix.startswith(prefix)
            for prefix, next_prefix in zip(prefixes, [*prefixes[1:], ""])
        ]

        def get_merge_rank(left: str, right: str) -> float:
            return ranks.get((left, right), math.inf)

        @lru_cache(maxsize=1 << 17)
        def is_valid_pair(prev_node: int, node: int) -> bool:
            return is_valid_token_pair(
                prefixes[prev_node], prefixes[node], get_merge_rank
            )

        self._may_follow = is_valid_pair
        self._start_afresh()

    def name(self, state: int) -> bytes:
        """Return the serialized form of a state, which is the same in every process."""
        return self._names[state]

    def number(self, serialized_state: bytes) -> int:
        """Return the id of a serialized state, registering it if it is new."""
        state = self._numbers.setdefault(serialized_state, len(self._names))
        if state == len(self._names):
            self._names.append(serialized_state)
        return state

    def trim(self) -> None:
        """Reset the transition table if it exceeds the state limit. A reset invalidates existing state ids."""
        if len(self._names) > _MAX_STATES:
            self._start_afresh()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        states: np.ndarray | int = START_STATE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process slices of ``symbols`` as a vectorized batch and return the final state and token count of each."""
        order, active_counts = sort_by_length_desc(stops - starts)
        starts = starts[order]
        states = np.broadcast_to(states, order.shape)[order].astype(np.int64)
        counts = np.zeros(len(order), np.int64)
        for step, n_active in enumerate(active_counts):
            transitions = self._table[
                states[:n_active] << 10 | symbols[starts[:n_active] + step]
            ]
            states[:n_active] = transitions >> _COUNT_BITS
            counts[:n_active] += transitions & (1 << _COUNT_BITS) - 1
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _start_afresh(self) -> None:
        self._names, self._numbers = [], {}
        self.number(_pack_threads([(0, 0, 0)]))
        self._table = LazyLookupTable(self._compile)

    def _compile(self, transition_key: int) -> int:
        """Compute the next state and emitted token count for a (state, symbol) key, packed into one integer."""
        state, symbol = divmod(transition_key, 1 << 10)
        threads, new_thread = [], None
        for node, prev_node, pending in struct.iter_unpack(
            _THREAD_STRUCT_FORMAT, self._names[state]
        ):
            node = self._child.get(node << 10 | symbol)
            if node is None:
                continue
            if self._can_grow[node]:
                threads.append((node, prev_node, pending))
            if (
                not new_thread
                and self._is_token[node]
                and self._may_follow(prev_node, node)
            ):
                new_thread = (0, node, pending + 1)
        if symbol >= WORD_END_OFFSET:
            return START_STATE << _COUNT_BITS | new_thread[2]
        threads.append(new_thread)
        emitted = min(pending for _, _, pending in threads)
        next_threads = [
            (node, prev_node, pending - emitted) for node, prev_node, pending in threads
        ]
        return self.number(_pack_threads(next_threads)) << _COUNT_BITS | emitted


def _pack_threads(threads: list[tuple[int, int, int]]) -> bytes:
    return b"".join([struct.pack(_THREAD_STRUCT_FORMAT, *thread) for thread in threads])


def _token_to_symbols(token: str, suffix: str) -> str:
    symbols = token.removesuffix(suffix).translate(_NON_PRINTABLE_BYTE_MAP)
    return (
        symbols[:-1] + chr(ord(symbols[-1]) + WORD_END_OFFSET)
        if token.endswith(suffix)
        else symbols
    )
