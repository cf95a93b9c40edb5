"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from icelane.session import is_local_mode
from icelane.sources import filesystem

JDBC_URL_KEY = "spark.icelane.jdbc.url"
JDBC_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3
LABEL_TYPE = "VARCHAR(4000)"


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from all executors. `connections` caps concurrent connections.

    `options`, such as `user` and `password`, are passed through to Spark's JDBC data source.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _options(self, table: str) -> dict[str, object]:
        return {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            "batchsize": JDBC_BATCH_SIZE,
            "fetchsize": JDBC_BATCH_SIZE,
            "preferTimestampNTZ": True,
            **self.options,
        }

    def count(self, spark: SparkSession, table: str) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        count_options = self._options(f"(SELECT COUNT(*) AS n FROM {table}) counted")
        return int(spark.read.format("jdbc").options(**count_options).load().first()[0])

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC connection that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, str(value))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        with self._transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)

    def _quoted(self, spark: SparkSession, *columns: str) -> str:
        with self._transaction(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return ", ".join(f"{quote}{name}{quote}" for name in columns)

    def has(self, spark: SparkSession, table: str) -> bool:
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            namespace = connection.getCatalog(), connection.getSchema()
            return metadata.getTables(*namespace, name, None).next()

    def replace(
        self, table: str, df: DataFrame, varchar_columns: Sequence[str] = ()
    ) -> None:
        """Atomically replace the table's contents with `df`.

        Executors write to a staging table, whose rows replace the target's in one transaction. A
        task lost just after its commit is retried and writes duplicates; a row count check detects
        this and repeats the staging write. An existing table keeps its grants. A missing table is
        created, with `varchar_columns` typed as VARCHAR so that any database can filter on them.
        """
        spark = df.sparkSession
        expected_count = df.count()
        staging = f"{table}_{uuid.uuid4().hex[:12]}"
        staging_writer = df.write.format("jdbc").options(**self._options(staging))
        try:
            for _ in range(MAX_WRITE_ATTEMPTS):
                staging_writer.save(mode="overwrite")
                if self.count(spark, staging) == expected_count:
                    break
            else:
                raise OSError(
                    f"{staging} does not hold the {expected_count} rows written to it"
                )
            ddl_writer = (
                df.limit(0).write.format("jdbc").options(**self._options(table))
            )
            if varchar_columns:
                column_types = ", ".join(
                    f"{name} {LABEL_TYPE}" for name in varchar_columns
                )
                ddl_writer = ddl_writer.option("createTableColumnTypes", column_types)
            ddl_writer.save(mode="ignore")
            columns = self._quoted(spark, *df.columns)
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
            )
            self._execute(spark, f"DELETE FROM {table}", insert_sql)
        finally:
            if self.has(spark, staging):
                self._execute(spark, f"DROP TABLE {staging}")

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read the whole table in parallel, range-partitioned on the integer `partition_column`."""
        column = self._quoted(spark, partition_column)
        bounds_sql = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}) bounds"
        low, high = (
            spark.read.format("jdbc")
            .options(**self._options(bounds_sql))
            .load()
            .first()
        )
        partitioning = {
            "partitionColumn": partition_column,
            "lowerBound": low or 0,
            "upperBound": high or 0,
        }
        return (
            spark.read.format("jdbc")
            .options(**self._options(table), **partitioning)
            .load()
        )


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.icelane.jdbc.url`.

    If it is unset in local mode, fall back to a new embedded Derby database for experimentation.
    An embedded database is visible only to the process that opens it, so it won't work on a cluster.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    if url:
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    folder = urlparse(filesystem.new_working_folder(spark, "database")).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}.log"
    )
    return Database(f"jdbc:derby:{folder};create=true")
