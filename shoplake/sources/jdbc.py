"""Read from and write to an external SQL database over JDBC."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, Observation, Row, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.sql_steps import bind
from shoplake.session import is_local
from shoplake.sources.scratch import create_scratch_folder

SETTINGS_PREFIX = "spark.shoplake.jdbc."

_SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
_REPLACE_ATTEMPTS = 3


class RowCountMismatchError(RuntimeError):
    """A table did not grow by the number of rows written, due to a task retry or a concurrent writer."""


@dataclass(frozen=True)
class Database:
    """A JDBC database that every executor can reach.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. No more than
    ``connections`` tasks talk to the database at a time.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 1000

    def write(self, rows: DataFrame, table: str, mode: str = "append") -> int:
        """Insert ``rows`` in batches, one transaction per task, creating the table if needed.

        If an executor is lost just after committing, Spark retries the task and inserts duplicates. A row count
        check detects this: ``replace`` retries the write, and ``append`` raises ``RowCountMismatchError``.
        """
        if mode not in _SAVE_MODES:
            raise ValueError(
                f"unknown write mode {mode!r}; expected one of {', '.join(_SAVE_MODES)}"
            )
        spark = rows.sparkSession
        for _ in range(_REPLACE_ATTEMPTS if mode == "replace" else 1):
            self._save(rows.limit(0), table, _SAVE_MODES[mode])
            count_before = self._size(spark, table)
            observation = Observation()
            self._save(
                rows.repartition(self.connections).observe(
                    observation, F.count("*").alias("rows")
                ),
                table,
                "append",
            )
            if self._size(spark, table) - count_before == observation.get["rows"]:
                return observation.get["rows"]
        raise RowCountMismatchError(
            f"{table} did not grow by the {observation.get['rows']} rows that were written"
        )

    def append_missing(
        self, rows: DataFrame, table: str, key: str, rising: bool = False
    ) -> int:
        """Atomically insert the rows whose integer ``key`` is not in the table, and return the number inserted.

        Set ``rising`` if keys increase monotonically across calls, so only the table's maximum key has to be read.
        """
        spark = rows.sparkSession
        self._save(rows.limit(0), table, "ignore")
        if not rising:
            return self.merge(
                rows.join(self.read(spark, table, key).select(key), key, "left_anti"),
                table,
            )
        (max_key,) = self._one_row(
            spark, f"SELECT MAX({self._quoted(spark, key)}) AS high FROM {table}"
        )
        return self.merge(
            rows if max_key is None else rows.filter(F.col(key) > max_key), table
        )

    def merge(self, rows: DataFrame, table: str, key: str | None = None) -> int:
        """Upsert ``rows`` on ``key``, or append them if no key is given, and return the number written.

        The executors load a staging table in batches, which is then applied to the target in one transaction.
        An interruption or task retry therefore never leaves the target partially written.
        """
        spark = rows.sparkSession
        staging_table = f"{table}_staging"
        self._save(rows.limit(0), table, "ignore")
        row_count = self.write(rows, staging_table, "replace")
        columns = ", ".join(self._quoted(spark, name) for name in rows.columns)
        statements = [
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
            f"DROP TABLE {staging_table}",
        ]
        if key:
            column = self._quoted(spark, key)
            statements.insert(
                0,
                f"DELETE FROM {table} WHERE {column} IN (SELECT {column} FROM {staging_table})",
            )
        self._transaction(spark, table, statements)
        return row_count

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel range partitions on the integer column ``split_by`` if given."""
        reader = self._reader(spark).option("dbtable", table)
        if split_by:
            column = self._quoted(spark, split_by)
            lower, upper = self._one_row(
                spark,
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}",
            )
            if lower is not None:
                reader.options(partitionColumn=split_by, numPartitions=self.connections)
                reader.options(lowerBound=int(lower), upperBound=int(upper))
        return reader.load()

    def query(
        self,
        spark: SparkSession,
        table: str,
        sql: str,
        parameters: Mapping[str, object],
        split_by: str | None = None,
    ) -> DataFrame:
        """Run Spark SQL with ``:name`` parameters against ``{table}``. Filters are pushed down to the database."""
        return spark.sql(
            sql, args=bind(parameters), table=self.read(spark, table, split_by)
        )

    def _transaction(
        self, spark: SparkSession, table: str, statements: list[str]
    ) -> None:
        settings = spark._jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": table}
        )
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def _save(self, rows: DataFrame, table: str, save_mode: str) -> None:
        writer = rows.write.format("jdbc").options(**self.properties)
        writer.options(url=self.url, dbtable=table, batchsize=self.batch_size).mode(
            save_mode
        ).save()

    def _size(self, spark: SparkSession, table: str) -> int:
        return int(
            self._one_row(spark, f"SELECT COUNT(*) AS row_total FROM {table}")[0]
        )

    def _one_row(self, spark: SparkSession, sql: str) -> Row:
        return self._reader(spark).option("query", sql).load().first()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=self.url, preferTimestampNTZ=True)
            .options(**self.properties)
        )


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's ``spark.shoplake.jdbc.url``.

    Other ``spark.shoplake.jdbc.*`` settings become its properties. Without a URL, a local session gets a new
    embedded database that is only accessible from its own process.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    if "url" in settings:
        return Database(settings.pop("url"), settings)
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that every executor can reach"
        )
    return create_embedded_database(spark)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an embedded Derby database in a scratch directory, for local development."""
    # Derby interprets a database name starting with two slashes as a server address.
    db_dir = (
        create_scratch_folder(spark, "database")
        .path.removeprefix("file://")
        .removeprefix("file:")
    )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    return Database(f"jdbc:derby:{db_dir}/data;create=true")
