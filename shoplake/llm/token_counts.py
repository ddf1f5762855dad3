"""Exact token counts from a compiled transducer, without materializing the tokens.

Short texts are counted in a single pass, processing each distinct word in a batch once. Long texts are split
into chunks that tasks process independently. Each chunk produces a *state map* from each candidate entry
state to the resulting exit state and token count. State maps compose, so a prefix scan gives the actual state
and the running count at every chunk boundary.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrays import (
    list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
)
from shoplake.llm.scan import prefix_scan, with_column_by_length
from shoplake.llm.tasks import WorkerLocal, map_texts, iter_slices
from shoplake.llm.transducer import (
    WORD_END_OFFSET,
    SymbolEncoder,
    Transducer,
    read_tokenizer_definition,
)
from shoplake.sources.scratch import materialize

_CHUNK_SCHEMA = (
    "key binary, place long, places long, context int, symbols array<smallint>"
)
_STATE_MAP_SCHEMA = "array<struct<entry: binary, exit: binary, tokens: long>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    long_bytes: int = 65_536,
    chunk_symbols: int = 4096,
    look_behind: int = 64,
) -> DataFrame:
    """Add ``n_tokens``: the full text's token count under a ``tokenizers`` file, without adding special tokens.

    Null or blank texts have no tokens, and a special token in the text counts as one. A chunk's candidate entry
    states are derived from the preceding ``look_behind`` symbols. If the scan reaches any other state, that text
    is retried with a longer look-behind, so the size parameters never affect the result.

    Duplicate rows are preserved, empty input gives empty output, and an existing ``n_tokens`` is overwritten.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    machines = WorkerLocal(
        docs.sparkSession, lambda: (SymbolEncoder(definition), Transducer(definition))
    )
    count_long_texts = partial(
        _count_in_chunks, machines=machines, size=chunk_symbols, look_behind=look_behind
    )
    return with_column_by_length(
        docs, "n_tokens", text, long_bytes, partial(_count, machines), count_long_texts
    )


def _count(machines: WorkerLocal, texts: pa.Array) -> np.ndarray:
    encoder, transducer = machines.get()
    transducer.trim()
    words = split_words(texts, fold_case=False)
    symbols, offsets = encoder.spell(words.distinct)
    _, token_counts = transducer.run(symbols, offsets[:-1], offsets[1:])
    return list_sums(token_counts[words.codes], words.offsets)


def _count_in_chunks(
    texts: DataFrame, machines: WorkerLocal, size: int, look_behind: int
) -> DataFrame:
    def build_state_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["symbols"])
        ):
            transitions = _compute_state_maps(chunks, machines.get()[1])
            yield chunks.select(["key", "place", "places"]).append_column(
                "value", transitions
            )

    chunks = map_texts(
        texts,
        lambda batch: _split_into_chunks(batch, machines.get()[0], size, look_behind),
        _CHUNK_SCHEMA,
    )
    repartitioned = chunks.repartition("key", "place")
    state_maps = materialize(
        repartitioned.mapInArrow(
            build_state_maps,
            f"key binary, place long, places long, value {_STATE_MAP_SCHEMA}",
        )
    )
    scanned = prefix_scan(
        state_maps, _compose_state_maps, state_maps.agg(F.max("places")).first()[0] or 0
    )
    # Each text has a single initial state, so the state map of every prefix has exactly one entry.
    total_tokens = F.max_by(F.col("value")[0]["tokens"], "place")
    totals = materialize(scanned.groupBy("key").agg(total_tokens.alias("value")))
    unresolved = totals.filter("value IS NULL")
    if unresolved.isEmpty():
        return totals
    retried = _count_in_chunks(
        texts.join(unresolved, "key", "left_semi"), machines, size, 8 * look_behind + 1
    )
    return totals.filter("value IS NOT NULL").union(retried)


def _compose_state_maps(first: Column, second: Column) -> Column:
    """Compose the state maps of adjacent spans. Exit state and count are null where ``second`` has no match."""

    def compose_transition(left: Column) -> Column:
        right = F.get(
            F.filter(second, lambda transition: transition["entry"] == left["exit"]), 0
        )
        token_count = left["tokens"] + right["tokens"]
        return F.struct(
            left["entry"].alias("entry"),
            right["exit"].alias("exit"),
            token_count.alias("tokens"),
        )

    return F.transform(first, compose_transition)


def _split_into_chunks(
    texts: pa.RecordBatch, encoder: SymbolEncoder, size: int, look_behind: int
) -> dict:
    """Split texts into chunks of symbols, each prefixed with the preceding ``context`` symbols of its text."""
    words = split_words(texts["text"], fold_case=False)
    word_symbols, offsets = encoder.spell(words.distinct)
    symbols = list_array(word_symbols, offsets).take(words.codes).flatten()
    text_offsets = lengths_to_offsets(np.diff(offsets)[words.codes])[words.offsets]
    chunk_counts = np.maximum(1, -(-np.diff(text_offsets) // size))
    text_idx = parent_indices(lengths_to_offsets(chunk_counts))
    chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    context_lengths = np.minimum(chunk_idx * size, look_behind)
    starts = text_offsets[text_idx] + chunk_idx * size
    stops = np.minimum(starts + size, text_offsets[text_idx + 1])
    windows = pa.concat_arrays(
        [symbols[start:stop] for start, stop in zip(starts - context_lengths, stops)]
    )
    return {
        "key": texts["key"].take(text_idx),
        "place": chunk_idx,
        "places": chunk_counts[text_idx],
        "context": context_lengths,
        "symbols": list_array(
            windows, lengths_to_offsets(stops - starts + context_lengths)
        ),
    }


def _compute_state_maps(chunks: pa.RecordBatch, transducer: Transducer) -> pa.Array:
    transducer.trim()
    symbols = chunks["symbols"].flatten().to_numpy()
    offsets = lengths_to_offsets(chunks["symbols"].value_lengths())
    chunk_starts = offsets[:-1] + chunks["context"].to_numpy()
    # The entry state is known if a word or the text starts in the context; otherwise a token may start anywhere in it.
    word_starts = np.append(0, np.flatnonzero(symbols >= WORD_END_OFFSET) + 1)
    last_word_start = word_starts[
        np.searchsorted(word_starts, chunk_starts, side="right") - 1
    ]
    candidate_counts = np.where(
        last_word_start > offsets[:-1], 1, np.maximum(chunk_starts - offsets[:-1], 1)
    )
    chunk_idx = parent_indices(lengths_to_offsets(candidate_counts))
    entry_states, _ = transducer.run(
        symbols,
        concat_ranges(np.maximum(last_word_start, offsets[:-1]), candidate_counts),
        chunk_starts[chunk_idx],
    )
    chunk_idx, entry_states = np.unique([chunk_idx, entry_states], axis=1)
    exit_states, token_counts = transducer.run(
        symbols, chunk_starts[chunk_idx], offsets[chunk_idx + 1], entry_states
    )
    state_names = (
        [transducer.name(state) for state in states]
        for states in (entry_states, exit_states)
    )
    transitions = pa.StructArray.from_arrays(
        [*state_names, token_counts], ["entry", "exit", "tokens"]
    )
    return list_array(transitions, lengths_to_offsets(np.bincount(chunk_idx)))
