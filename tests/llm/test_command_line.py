from shoplake.llm import queries
from shoplake.llm.__main__ import QUERY_NAMES, main
from tests.llm.corpus import collect_by_id, documents


def test_runs_query_by_name_and_writes_output(spark, tmp_path):
    assert all(callable(getattr(queries, name)) for name in QUERY_NAMES)
    documents(spark, ["two words", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_counts", "--input", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert collect_by_id(spark.read.parquet(str(tmp_path / "counts")), "n_tokens") == {
        0: 2,
        1: 0,
    }
