"""Pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
input directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
preserves its input columns. Documents with null or empty text pass all filters, are never treated as
duplicates, and produce no token IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import build_benchmark_windows, drop_contaminated
from shoplake.llm.near_duplicates import drop_near_duplicates
from shoplake.llm.pieces import encode_pieces
from shoplake.llm.queries import PIECE_MODEL, get_tokenizer_path, train_toxicity_model
from shoplake.llm.secret_examples import fit_starter_model
from shoplake.llm.secret_scan import redact_secrets
from shoplake.llm.tasks import unique_column_name
from shoplake.llm.toxicity import drop_toxic
from shoplake.sources.inputs import read_input_with_inferred_schema
from shoplake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(
        docs,
        build_benchmark_windows(
            read_input_with_inferred_schema(spark, sf_dir, "benchmark")
        ),
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for modified documents."""
    hash_col = unique_column_name(docs, "text_hash")
    redacted_df = redact_secrets(
        docs.withColumn(hash_col, F.xxhash64("text")),
        fit_starter_model(docs),
        path="source",
    )
    n_chars = F.when(F.xxhash64("text") == F.col(hash_col), F.col("n_chars")).otherwise(
        F.length("text")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token IDs and a token count to each document."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).withColumn(
        "n_tokens", F.size("piece_ids").cast("long")
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``documents`` through all stages. Each result is written to the shared folder and read by the next."""
    docs = read_input_with_inferred_schema(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = PIPELINE_STAGES[-1]
    return last_stage(spark, docs, sf_dir)
