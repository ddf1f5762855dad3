from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoplake.llm import queries
from shoplake.session import create_literal_df
from tests.llm.corpus import generate_text, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(spark, input_dir, docs, labels, benchmark_items):
    with_clashing_columns(
        create_literal_df(spark, docs, DOCUMENT_SCHEMA), "text_hash"
    ).write.parquet(f"{input_dir}/documents.parquet")
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_literal_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    # The toxic text and the credential are synthetic test data.
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)} | {
        100: None,
        101: "",
        102: generate_text(102, 20_000),
    }
    toxic = {doc_id: f"fool {generate_text(doc_id)} jerk" for doc_id in range(200, 230)}
    duplicates = {300: clean[1], 301: clean[2] + " and more"}
    special_cases = {
        400: f"{generate_text(400)} {generate_text(999, 20)}",
        500: f"{generate_text(500)} password=3fa9c1d07be24c55a1",
        None: "no id",
    }
    docs = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in (clean | toxic | duplicates | special_cases).items()
    ]
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(80), *range(200, 220)]
    ]
    write_inputs(
        spark, tmp_path, docs + docs[:1], labels, [(1, generate_text(999, 20))]
    )

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = clean | {500: f"{generate_text(500)} password=[REDACTED]", None: "no id"}
    assert (
        len(rows) == len(expected)
        and {row.doc_id: row.text for row in rows} == expected
    )
    reference_tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    for row in rows:
        assert (row.piece_ids, row.n_chars) == (
            reference_tokenizer.encode(row.text or ""),
            len(row.text or ""),
        )
        assert (row.text_hash, row.digest, row.listed) == (
            "text_hash",
            "digest",
            "listed",
        )


def test_empty_inputs_produce_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
