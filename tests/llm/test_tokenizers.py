from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from shoplake.llm import queries
from shoplake.llm.piece_lattice import PieceLattice
from shoplake.llm.pieces import decode_pieces, encode_and_decode, encode_pieces
from shoplake.llm.scan import prefix_scan
from shoplake.llm.token_counts import count_tokens
from shoplake.session import create_literal_df
from shoplake.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_table,
    with_clashing_columns,
)

SNIPPETS = [*"abcdeht  \n\t\r'sS.,!=-019<|>éßİΣς\x00\x1c\x85\xa0\u0301\u2028日本語😀▁"]
SNIPPETS += ["<|endoftext|>", "<s>", "'ll", "</w>"]
EDGE_CASE_TEXTS = [None, "", " ", " " * 700, "a" * 900, "=" * 777, "日本語" * 200]
EDGE_CASE_TEXTS += [generate_text(1, 300).replace(" ", ""), generate_text(2, 400)]


def generate_noisy_texts(count, max_snippets):
    rng = Random(7)
    return [
        "".join(rng.choices(SNIPPETS, k=rng.randint(1, max_snippets)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def word_file():
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def piece_file():
    return queries.get_tokenizer_path(queries.PIECE_MODEL)


def get_reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(tokens) for tokens in encodings]


def test_multilevel_prefix_scan_preserves_order(spark):
    letters = "abcdefghijklmnopqrstu"
    rows = [
        (key, position, letter)
        for key, n in enumerate((1, 3, 21))
        for position, letter in enumerate(letters[:n])
    ]
    scanned_df = prefix_scan(
        create_literal_df(spark, rows, "key int, place long, value string"),
        F.concat,
        21,
        fan_in=3,
    )
    assert sorted(map(tuple, scanned_df.collect())) == [
        (key, position, letters[: position + 1]) for key, position, _ in rows
    ]


def test_token_counts_match_reference_tokenizer_on_sample_data(
    spark, data_dir, word_file
):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_table(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    actual = (
        queries.token_counts(spark, data_dir).orderBy("doc_id").drop("doc_id").collect()
    )
    expected = [
        (len((t or "").encode()), n, n > 2048)
        for t, n in zip(texts, get_reference_token_counts(word_file, texts))
    ]
    assert list(map(tuple, actual)) == expected


def test_token_counts_are_unaffected_by_chunking_or_short_lookbehind(spark, word_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_noisy_texts(400, 60),
        *(f"a{chr(codepoint)}b {chr(codepoint) * 2}" for codepoint in range(0x250)),
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        word_file,
        long_bytes=60,
        chunk_symbols=23,
        look_behind=4,
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(get_reference_token_counts(word_file, texts))
    )


def test_count_tokens_preserves_duplicate_rows_and_other_columns(spark, word_file):
    long_text = generate_text(3, 15_000)
    docs_df = with_clashing_columns(
        documents(
            spark, [long_text, long_text, "two words", long_text], [1, 1, None, None]
        ),
        "n_tokens",
    )
    counts_df, (expected_count,) = count_tokens(
        docs_df, word_file
    ), get_reference_token_counts(word_file, [long_text])
    assert counts_df.columns == docs_df.columns
    assert (
        sorted(counts_df.select("n_tokens", "text_key").collect())
        == [(2, "text_key")] + [(expected_count, "text_key")] * 3
    )
    assert count_tokens(docs_df.limit(0), word_file).isEmpty()


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            documents(spark, ["text"]), queries.get_tokenizer_path("byte_bpe_50k.json")
        )


def test_piece_ids_match_sentencepiece_and_round_trip_on_sample_data(
    spark, data_dir, piece_file
):
    reference = SentencePieceProcessor(model_file=piece_file)
    expected = {
        row["doc_id"]: reference.encode(row["text"] or "")
        for row in read_sample_table(data_dir, "documents")
    }
    encoded_rows = queries.piece_encodings(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: row["piece_ids"] for row in encoded_rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["piece_ids"])
        for row in encoded_rows
    )


def test_piece_ids_are_unaffected_by_chunk_boundaries(spark, piece_file):
    texts = [*EDGE_CASE_TEXTS, *generate_noisy_texts(150, 80), generate_text(4, 1100)]
    encoded_df = encode_pieces(
        documents(spark, texts), piece_file, long_bytes=60, chunk_chars=19
    )
    expected = SentencePieceProcessor(model_file=piece_file).encode(
        [text or "" for text in texts]
    )
    assert collect_by_id(encoded_df, "piece_ids") == dict(enumerate(expected))


def test_unigram_encoding_finds_viterbi_path_across_chunks(spark, piece_file, tmp_path):
    # Simulate a unigram model by assigning random scores to the sample model's pieces.
    model = ModelProto.FromString(Path(piece_file).read_bytes())
    rng = Random(1)
    model.trainer_spec.model_type, model.normalizer_spec.remove_extra_whitespaces = (
        model.trainer_spec.UNIGRAM,
        True,
    )
    for piece in model.pieces:
        piece.score = -rng.randint(1024, 8192) / 1024 * (piece.type == piece.NORMAL)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [
        generate_text(seed, 50).replace(" ", "", 30) + "  日本😀\n" for seed in range(8)
    ] + [" short  text ", " " * 99]
    encoded_df = encode_pieces(
        documents(spark, texts),
        str(tmp_path / "unigram.model"),
        long_bytes=60,
        chunk_chars=17,
    )
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert collect_by_id(encoded_df, "piece_ids") == dict(
        enumerate(reference.encode(texts))
    )


def test_decoding_matches_sentencepiece_for_control_unknown_and_invalid_byte_pieces(
    piece_file,
):
    id_sequences = [
        [],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [3 + 0xE6, 3 + 0x97, 272],
        [259, 272],
        [2],
    ]
    lattice = PieceLattice(Path(piece_file).read_bytes())
    reference = SentencePieceProcessor(model_file=piece_file)
    decoded = lattice.decode(
        pa.array(
            [*id_sequences, None, [272, None], [-1], [32_000]], pa.list_(pa.int32())
        )
    )
    assert decoded == [
        *(reference.decode(ids) for ids in id_sequences),
        None,
        None,
        None,
        None,
    ]


def test_encoding_preserves_duplicate_rows_and_other_columns(spark, piece_file):
    long_text = generate_text(5, 15_000)
    docs_df = with_clashing_columns(
        documents(spark, [long_text, long_text, None], [1, 1, None]),
        "piece_ids",
        "decoded",
    )
    for decoded_df in (
        decode_pieces(encode_pieces(docs_df, piece_file), piece_file),
        encode_and_decode(docs_df, piece_file),
    ):
        assert decoded_df.columns == docs_df.columns
        assert sorted(decoded_df.select("decoded", "key").collect()) == [
            ("", "key"),
            (long_text, "key"),
            (long_text, "key"),
        ]
    assert encode_pieces(docs_df.limit(0), piece_file).isEmpty()


def test_encodes_and_counts_long_texts_without_word_boundaries(
    spark, piece_file, word_file
):
    texts = ["a" * 500_000, "".join(Random(2).choices("acgt", k=200_000))]
    result_df = count_tokens(
        materialize(encode_pieces(documents(spark, texts), piece_file)), word_file
    )
    expected = zip(
        SentencePieceProcessor(model_file=piece_file).encode(texts),
        get_reference_token_counts(word_file, texts),
    )
    assert result_df.orderBy("doc_id").select(
        "piece_ids", "n_tokens"
    ).collect() == list(expected)
