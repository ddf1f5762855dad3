from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from shoplake.sources import scratch
from shoplake.sources.jdbc import (
    SETTINGS_PREFIX,
    Database,
    RowCountMismatchError,
    configured_database,
    create_embedded_database,
)
from shoplake.sources.json_files import read_json, write_json
from tests.rows import Stopped, create_df, stop, values


@pytest.fixture
def awkward(spark):
    rows = [
        (
            2**62,
            "2024-03-10 02:30:00.000001",
            ' "é" عربي 🛒\n\N{LINE SEPARATOR} ',
            "-9999999999999999.99",
        ),
        (-1, "1901-01-01", "", "0.10"),
        (3, "2024-01-01", "x" * 40_000, None),
        (None, None, None, None),
    ]
    return create_df(
        spark,
        "id bigint, placed timestamp_ntz, notes string, total decimal(18,2)",
        rows,
    )


@pytest.fixture(scope="module")
def database(spark):
    return create_embedded_database(spark)


def test_json_round_trip_preserves_values(spark, awkward, tmp_path):
    nested_df = awkward.selectExpr("*", "array(struct(id, notes)) AS parts")
    write_json(nested_df, str(tmp_path / "export"))
    assert values(
        read_json(spark, str(tmp_path / "export"), nested_df.schema)
    ) == values(nested_df)
    text = "".join(file.read_text() for file in (tmp_path / "export").glob("*.json"))
    assert "عربي 🛒" in text and '"total":null' in text


def test_reads_json_files_with_top_level_array(spark, awkward, tmp_path):
    (tmp_path / "records.json").write_text(
        '[\n  {"id": 1},\n  {"id": 2, "placed": "2024-01-01T10:00:00"}\n]'
    )
    result_df = read_json(spark, str(tmp_path), awkward.schema, arrays=True)
    assert values(result_df, "id", "placed") == [(1, None), (2, "2024-01-01 10:00:00")]


def test_jdbc_round_trip_preserves_values(spark, database, awkward):
    assert [
        database.write(awkward, "copied", mode)
        for mode in ("fail", "append", "replace")
    ] == [4, 4, 4]
    with pytest.raises(AnalysisException):
        database.write(awkward, "copied", "fail")
    assert values(database.read(spark, "copied", split_by="id")) == values(awkward)
    sql = "SELECT id FROM {table} WHERE placed >= :since"
    recent_df = database.query(spark, "copied", sql, {"since": datetime(2024, 1, 1)})
    assert values(recent_df, "id") == [3, 2**62]
    assert (
        "*GreaterThanOrEqual(placed"
        in recent_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_embedded_database_accepts_shared_dir_as_path_or_file_uri(
    spark, awkward, tmp_path, monkeypatch, scheme
):
    shared_dir = tmp_path / "shared folder"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{scheme}{shared_dir}")
    database = create_embedded_database(spark)
    database.write(awkward, "copied")
    assert values(database.read(spark, "copied")) == values(awkward)
    assert len(list(shared_dir.glob("*/data"))) == 1


def test_write_detects_duplicate_inserts(spark, database, awkward, monkeypatch):
    original_save, duplicate_flags = Database._save, []

    def save_with_duplicates(self, df, table, mode):
        original_save(self, df, table, mode)
        if duplicate_flags and duplicate_flags.pop(0):
            original_save(self, awkward.limit(1), table, "append")

    monkeypatch.setattr(Database, "_save", save_with_duplicates)
    duplicate_flags += [False, True]
    database.write(awkward, "retried", "replace")
    assert database.read(spark, "retried").count() == 4
    duplicate_flags += [False, True]
    with pytest.raises(RowCountMismatchError):
        database.write(awkward, "retried", "append")


def test_publish_retry_after_crash_does_not_lose_or_duplicate_rows(
    spark, database, monkeypatch
):
    def create_notes_df(*rows):
        return create_df(spark, "id bigint, note string", rows)

    assert (
        database.append_missing(
            create_notes_df((2, "first")), "published", "id", rising=True
        )
        == 1
    )
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Database, "_transaction", stop)
        database.append_missing(
            create_notes_df((2, "again"), (3, "new")), "published", "id", rising=True
        )
    assert (
        database.append_missing(
            create_notes_df((2, "again"), (3, "new")), "published", "id", rising=True
        )
        == 1
    )
    assert (
        database.append_missing(
            create_notes_df((1, "early"), (3, "again")), "published", "id"
        )
        == 1
    )
    database.merge(create_notes_df((3, "merged"), (4, None)), "published", "id")
    assert values(database.read(spark, "published")) == [
        (1, "early"),
        (2, "first"),
        (3, "merged"),
        (4, None),
    ]


def test_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    # Dummy connection settings for this test.
    for name, value in {
        "url": "jdbc:example://db.example/shop",
        "password": "not-a-real-password",
    }.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    db = configured_database(session)
    assert (db.url, db.properties) == (
        "jdbc:example://db.example/shop",
        {"password": "not-a-real-password"},
    )
    assert "password" not in repr(db)
