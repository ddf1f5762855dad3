import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplake.sources.folder import Folder
from shoplake.sources.scratch import materialized, shared_folder
from shoplake.sources.table import (
    SchemaMismatchError,
    Table,
    TableExistsError,
    partition_by_month,
)
from tests.rows import Stopped, create_df, stop, values

SCHEMA = "id bigint, day date"


@pytest.fixture
def table(spark, tmp_path):
    df = create_df(spark, SCHEMA, [(1, "2024-01-05"), (2, "2024-02-05"), (3, None)])
    new_table = Table(
        spark, str(tmp_path / "table"), df.schema, partition_by_month("day", "month")
    )
    assert not new_table.exists() and values(new_table.read()) == []
    assert new_table.write(df, "fail") == 3
    return new_table


def test_table_is_stored_as_parquet_partitioned_by_month(spark, table):
    assert values(spark.read.parquet(table.path), "id", "month") == [
        (1, 202401),
        (2, 202402),
        (3, 0),
    ]
    assert values(table.read([202402, 199901]), "id") == [2]


def test_replace_overwrites_all_existing_rows(spark, table):
    table.write(
        create_df(spark, SCHEMA, [(4, "2024-02-06"), (5, "2024-03-01")]), "replace"
    )
    table.write(create_df(spark, SCHEMA, [(5, "2024-03-01")]), "append")
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.path), "id")
        == [4, 5, 5]
    )
    table.replace(table.read().filter("id < 0"))
    assert table.exists() and values(table.read()) == []


def test_fail_and_unknown_write_modes_leave_table_unchanged(table):
    with pytest.raises(TableExistsError):
        table.write(table.read(), "fail")
    with pytest.raises(ValueError, match="unknown write mode"):
        table.write(table.read(), "merge")
    assert values(table.read(), "id") == [1, 2, 3]


@pytest.mark.parametrize(
    "schema", ["id bigint", "id string, day date", "id bigint, day date, extra int"]
)
def test_append_rejects_schema_mismatch(spark, table, schema):
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(spark, schema, []))


def test_replace_rejects_mismatch_between_declared_and_stored_schema(spark, table):
    mismatched_df = create_df(spark, "name string", [("x",)])
    with pytest.raises(SchemaMismatchError):
        Table(spark, table.path, mismatched_df.schema).replace(mismatched_df)


def test_replace_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    df = create_df(spark, SCHEMA, [(1, None)])
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), df.schema).replace(df)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_rewrite_rejects_rows_for_other_existing_partitions(spark, table):
    with pytest.raises(ValueError, match="not being rewritten"):
        table.rewrite([202401], create_df(spark, SCHEMA, [(9, "2024-02-09")]))
    assert values(table.read(), "id") == [1, 2, 3]


def test_replace_leaves_table_unchanged_when_source_query_fails(table):
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            table.read().withColumn("id", F.raise_error("made to fail").cast("long"))
        )
    assert values(table.read(), "id") == [1, 2, 3]


@pytest.mark.parametrize(("owner", "step"), [(Table, "_empty"), (Folder, "move")])
def test_interrupted_rewrite_does_not_lose_data(spark, table, monkeypatch, owner, step):
    original_move = Folder.move

    def delete_partition_then_fail(*_, **__):
        shutil.rmtree(Path(table.path, "month=202401"), ignore_errors=True)
        stop()

    def move_one_file_then_fail(folder, name, target):
        original_move(folder, name, target)
        return name.endswith(".parquet") and stop()

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(
            owner,
            step,
            delete_partition_then_fail if owner is Table else move_one_file_then_fail,
        )
        table.rewrite(
            [202401, 202402],
            create_df(spark, SCHEMA, [(1, "2024-01-05"), (7, "2024-07-01")]),
        )
    assert values(table.read(), "id") == [1, 3, 7]
    assert values(table.read([202401]), "id") == [1]
    table.append(create_df(spark, SCHEMA, [(8, "2024-01-08")]))
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.path), "id")
        == [1, 3, 7, 8]
    )


def test_append_does_not_commit_stale_files_from_interrupted_write(spark, table):
    stale_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000/month=202401"
    )
    shutil.copytree(
        Path(table.path, "month=202401"), stale_dir, ignore=shutil.ignore_patterns(".*")
    )
    next(stale_dir.iterdir()).rename(stale_dir / "part-leftover.parquet")
    table.append(create_df(spark, SCHEMA, [(4, None)]))
    assert values(table.read(), "id") == [1, 2, 3, 4]


def test_folder_can_only_be_deleted_by_its_creator(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).discard()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create()


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file_path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            file_path.is_relative_to(shared_folder(spark).removeprefix("file:"))
            and df.count() == 3
        )
    assert not file_path.exists()
