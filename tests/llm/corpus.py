"""Helpers for building small test corpora and querying the sample tables with DuckDB."""

import os
from random import Random

import duckdb
import pyarrow.parquet as pq

from shoplake.session import create_literal_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "row key value digest found hash words start lane shard slot node doc listed candidates text_key".split()


def documents(spark, texts, ids=None):
    """Create a documents DataFrame with the given ``ids``, or sequential ids starting at 0."""
    return create_literal_df(
        spark,
        zip(range(len(texts)) if ids is None else ids, texts),
        "doc_id long, text string",
    )


def with_clashing_columns(docs, *extra_columns):
    """Add columns whose names collide with the operators' internal ones. Each holds its own name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def generate_text(seed, num_words=60):
    """Generate a string of random words, deterministic for a given seed."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def collect_by_id(df, column, key="doc_id"):
    """Collect one column as a dict keyed by id."""
    return dict(zip(*df.select(key, column).toArrow().to_pydict().values()))


def read_sample_table(data_dir, name):
    """Read the rows of a sample table as dicts."""
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def collect_corpus_sql_rows(sql, data_dir, **tables):
    """Run a DuckDB query over the sample documents, the benchmark and the given Arrow tables, returning dicts."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, table in tables.items():
            conn.register(name, table)
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
