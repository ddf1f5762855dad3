"""SentencePiece encoding and decoding, with very large documents distributed across tasks.

A large document is split into fixed-size chunks. The state at a chunk boundary is the piece that covers it, and
each chunk yields a transfer matrix of the best path weights from its entry states to its exit states. Max-plus
products are associative, so a prefix scan gives the best weight of every state. A second scan, in reverse,
composes the backpointers. This fixes each chunk's entry and exit, so chunks can be backtraced independently.
"""

from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.piece_lattice import PieceLattice, TextSegment
from shoplake.llm.scan import prefix_scan, with_column_by_length
from shoplake.llm.tasks import (
    SLICE_SIZE,
    WorkerLocal,
    map_texts,
    unique_column_name,
    with_computed_column,
)
from shoplake.sources.scratch import materialize

LONG_BYTES, CHUNK_CHARS = 65_536, 8192

_ROUND_TRIP_SCHEMA = "struct<piece_ids: array<int>, decoded: string>"
_CHUNK_SCHEMA = "key binary, place long, places long, text string, first int, last int"
_TRANSFER_SCHEMA = "entries array<int>, exits array<int>, value array<array<double>>"


def encode_pieces(
    docs_df: DataFrame,
    model_file: str,
    text_col: str = "text",
    long_bytes: int = LONG_BYTES,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``piece_ids``, matching the SentencePiece library's encoding of the full text without BOS or EOS.

    Null or empty text yields an empty array. ``long_bytes`` and ``chunk_chars`` only affect how the work is
    partitioned, never the result. Duplicate rows are preserved, empty input gives empty output, and an existing
    ``piece_ids`` column is replaced.
    """
    lattice = _load_lattice(docs_df.sparkSession, model_file)
    encode_chunked = partial(_encode_in_chunks, lattice=lattice, size=chunk_chars)
    return with_column_by_length(
        docs_df,
        "piece_ids",
        text_col,
        long_bytes,
        partial(_encode, lattice),
        encode_chunked,
    )


def decode_pieces(
    df: DataFrame,
    model_file: str,
    ids_col: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text, which is null if the id array is null or contains a null or out-of-range id.

    A round trip restores the text up to the model's normalisation; U+2581 always becomes a space.
    """
    lattice = _load_lattice(df.sparkSession, model_file)
    piece_ids = F.col(ids_col).cast("array<int>")
    return with_computed_column(
        df,
        output_col,
        piece_ids,
        lambda batch: lattice.get().decode(batch),
        "string",
        SLICE_SIZE // 2,
    )


def encode_and_decode(
    docs_df: DataFrame,
    model_file: str,
    text_col: str = "text",
    long_bytes: int = LONG_BYTES,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``piece_ids`` and ``decoded`` like ``encode_pieces`` and ``decode_pieces``, using one worker for both."""
    lattice = _load_lattice(docs_df.sparkSession, model_file)
    result_col = unique_column_name(docs_df, "both")

    def add_decoded_text(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids, lattice.get().decode(ids)], ["piece_ids", "decoded"]
        )

    def round_trip_in_chunks(texts: DataFrame) -> DataFrame:
        return with_computed_column(
            _encode_in_chunks(texts, lattice, chunk_chars),
            "value",
            F.col("value"),
            add_decoded_text,
            _ROUND_TRIP_SCHEMA,
        )

    result_df = with_column_by_length(
        docs_df,
        result_col,
        text_col,
        long_bytes,
        lambda batch: add_decoded_text(_encode(lattice, batch)),
        round_trip_in_chunks,
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in ("piece_ids", "decoded")}
    ).drop(result_col)


def _load_lattice(spark: SparkSession, model_file: str) -> WorkerLocal[PieceLattice]:
    return WorkerLocal(spark, partial(PieceLattice, Path(model_file).read_bytes()))


def _encode(lattice: WorkerLocal[PieceLattice], texts: pa.Array) -> pa.Array:
    return lattice.get().encode(lattice.get().normalize(texts))


def _encode_in_chunks(
    texts: DataFrame, lattice: WorkerLocal[PieceLattice], size: int
) -> DataFrame:
    split_df = map_texts(
        texts,
        lambda batch: _split_into_chunks(batch, lattice.get(), size),
        _CHUNK_SCHEMA,
    ).repartition("key", "place")
    chunks_df = materialize(
        map_texts(
            split_df,
            lambda batch: _compute_transfer_matrices(batch, lattice.get()),
            f"{_CHUNK_SCHEMA}, {_TRANSFER_SCHEMA}",
        )
    )
    max_chunks = chunks_df.agg(F.max("places")).first()[0] or 0

    # The first chunk has a single entry, so each prefix product is a row vector of best weights per boundary state.
    forward_df = prefix_scan(chunks_df, _max_plus_product, max_chunks).selectExpr(
        "key", "place + 1 AS place", "value[0] AS reached"
    )
    reverse_idx = (F.col("places") - 1 - F.col("place")).alias("place")
    backpointers_df = chunks_df.join(forward_df, ["key", "place"], "left").select(
        "key", reverse_idx, _backpointers().alias("value")
    )
    # The last chunk has a single exit, so each suffix reduces to one backpointer: its first chunk's entry and exit.
    best_path_df = prefix_scan(
        backpointers_df, _compose_backpointers, max_chunks
    ).selectExpr("key", "place AS from_end", "value[0] AS path")

    backtraced_df = chunks_df.withColumn("from_end", reverse_idx).join(
        best_path_df, ["key", "from_end"]
    )
    segment_text = F.expr(
        "substring(text, entries[path.entry] + 1, exits[path.exit] - entries[path.entry])"
    )
    encoded_df = with_computed_column(
        backtraced_df,
        "ids",
        segment_text,
        lambda batch: lattice.get().encode(batch),
        "array<int>",
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    return encoded_df.groupBy("key").agg(F.flatten(ordered_ids).alias("value"))


def _path_weights(row: Column, matrix: Column, col_idx: Column) -> Column:
    """Return the path weights from ``row`` to one column of ``matrix`` via each intermediate state."""
    return F.zip_with(
        row, matrix, lambda weight, matrix_row: weight + matrix_row[col_idx]
    )


def _max_plus_product(left: Column, right: Column) -> Column:
    return F.transform(
        left,
        lambda row: F.transform(
            right[0], lambda _, col_idx: F.array_max(_path_weights(row, right, col_idx))
        ),
    )


def _backpointers() -> Column:
    """Return a backpointer to the best entry state for each exit state of a chunk."""

    def build_backpointer(_: Column, exit_idx: Column) -> Column:
        weights = _path_weights(
            F.coalesce("reached", F.array(F.lit(0.0))), F.col("value"), exit_idx
        )
        best_entry = F.array_position(weights, F.array_max(weights)) - 1
        return F.struct(best_entry.cast("int").alias("entry"), exit_idx.alias("exit"))

    return F.transform(F.col("value")[0], build_backpointer)


def _compose_backpointers(later: Column, earlier: Column) -> Column:
    return F.transform(later, lambda backpointer: earlier[backpointer["entry"]])


def _split_into_chunks(texts: pa.RecordBatch, lattice: PieceLattice, size: int) -> dict:
    """Split texts into chunks. Each covers ``text[first:last]``, with overlap for pieces that cross a boundary."""
    size = max(size, lattice.longest)
    overlap = lattice.longest
    chunks = []
    for key, text in zip(
        texts["key"].to_pylist(), lattice.normalize(texts["text"]).to_pylist()
    ):
        offsets = range(0, max(len(text), 1), size)
        for chunk_idx, offset in enumerate(offsets):
            start = min(offset, overlap)
            chunks.append(
                (
                    key,
                    chunk_idx,
                    len(offsets),
                    text[offset - start : offset + size + overlap],
                    start,
                    start + size,
                )
            )
    return dict(zip(("key", "place", "places", "text", "first", "last"), zip(*chunks)))


def _compute_transfer_matrices(chunks: pa.RecordBatch, lattice: PieceLattice) -> dict:
    """Add each chunk's transfer matrix and the start offsets of its entry and exit edges."""
    segments = []
    for _, chunk_idx, n_chunks, text, start, stop in zip(*chunks.to_pydict().values()):
        entries = lattice.edges_across(text, start) if chunk_idx else ((0, 0),)
        exits = (
            lattice.edges_across(text, stop)
            if chunk_idx + 1 < n_chunks
            else ((len(text), len(text)),)
        )
        segments.append(TextSegment(text, entries, exits))
    return dict(zip(chunks.column_names, chunks.columns)) | {
        "entries": [
            [edge_start for edge_start, _ in segment.entries] for segment in segments
        ],
        "exits": [
            [edge_start for edge_start, _ in segment.exits] for segment in segments
        ],
        "value": [matrix.tolist() for matrix in lattice.transfers(segments)],
    }
