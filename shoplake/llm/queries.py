"""Predefined queries that run the corpus operators over full tables in an input directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import build_benchmark_windows, measure_contamination
from shoplake.llm.html_examples import fit_starter_labeller
from shoplake.llm.html_text import extract_main_text
from shoplake.llm.language_model import score_documents
from shoplake.llm.near_duplicates import find_near_duplicate_groups
from shoplake.llm.neighbours import find_nearest_neighbours
from shoplake.llm.pieces import encode_and_decode
from shoplake.llm.secret_examples import fit_starter_model
from shoplake.llm.secret_scan import scan_secrets
from shoplake.llm.sharding import assign_shards, build_group_links
from shoplake.llm.token_counts import count_tokens
from shoplake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from shoplake.sources.inputs import read_input_with_inferred_schema
from shoplake.sources.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048
NUM_SHARDS = 40
NUM_NEIGHBOURS = 20


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of detected secrets in each document, with candidate and secret counts."""
    docs_df = _read_documents(spark, data_dir)
    scanned_df = scan_secrets(docs_df, fit_starter_model(docs_df), path="source")
    return scanned_df.select(
        "doc_id", "n_candidates", F.size("secrets").alias("n_secrets"), "secrets"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the 2,048-token context limit."""
    return count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents in ``data_dir``, holding out 20%."""
    return fit_toxicity(
        _read_documents(spark, data_dir),
        read_input_with_inferred_schema(spark, data_dir, "labels").filter(
            ~_is_held_out(5)
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    return score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir), similarity=0.85)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on 90% of the corpus."""
    scored_df = score_documents(
        _read_documents(spark, data_dir), training=~_is_held_out(10)
    )
    return scored_df.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages_df = read_input_with_inferred_schema(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages_df, fit_starter_labeller(pages_df))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts where possible."""
    metadata_df = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id",
            (_text_bytes() + 16).alias("size"),
            F.crc32(_text()).alias("text_crc32"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
    )
    assignments_df = assign_shards(
        metadata_df.drop("digest"), build_group_links(metadata_df, "digest"), NUM_SHARDS
    )
    return assignments_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark passages and summarise the matched items."""
    windows = build_benchmark_windows(
        read_input_with_inferred_schema(spark, data_dir, "benchmark")
    )
    return measure_contamination(_read_documents(spark, data_dir), windows).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        "piece_ids",
        (F.col("decoded") == _text()).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 approximate nearest neighbours of each one whose id is divisible by 20."""
    embeddings_df = read_input_with_inferred_schema(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 20 == 0), NUM_NEIGHBOURS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input_with_inferred_schema(spark, data_dir, "documents")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _text_bytes() -> Column:
    return F.octet_length(_text()).cast("long")


def _is_held_out(folds: int) -> Column:
    """Return whether a document hashes to the first fold. Null ids are also held out, so they are never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(True))
