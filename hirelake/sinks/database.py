"""JDBC database access: table creation, inserts, updates and partitioned reads."""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from hirelake.session import is_local

log = logging.getLogger(__name__)

URL_SETTING = "spark.hirelake.jdbc.url"
BATCH_SIZE = 500
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database with connection `properties` (e.g. user and password) and a limit on parallel `connections`."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the session's configured database. In local mode, default to a new in-memory Derby database."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach."
            )
        # Stop Derby from writing a log file to the working directory; its errors are already raised as exceptions.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls(spark, f"jdbc:derby:memory:hirelake_{uuid.uuid4().hex};create=true")

    def text_type(self, max_length: int | None = None) -> str:
        """Return the SQL type for a nullable string of up to `max_length` code points."""
        if self.url.startswith("jdbc:derby:"):
            # Spark binds null strings as CLOBs in Derby, which counts supplementary characters as two UTF-16 units.
            return f"CLOB({2 * max_length})" if max_length else "CLOB"
        return f"VARCHAR({max_length})" if max_length else "TEXT"

    def create_if_absent(self, table: str, columns: Sequence[str]) -> None:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if not metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next():
                connection.createStatement().execute(
                    f"CREATE TABLE {table} ({', '.join(columns)})"
                )

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, partitioned by ranges of the indexed numeric `partition_column`."""
        options = {**self.properties, "fetchsize": str(BATCH_SIZE)}
        bounds_query = f"(SELECT MIN({partition_column}) AS low, MAX({partition_column}) AS high FROM {table}) extent"
        lower_bound, upper_bound = self.spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        partition_args = (
            partition_column,
            lower_bound or 0,
            upper_bound or 0,
            self.connections,
        )
        df = self.spark.read.jdbc(self.url, table, *partition_args, properties=options)
        df = df.toDF(*(name.lower() for name in df.columns))
        return df.limit(0) if lower_bound is None else df

    def add_missing(
        self, table: str, df: DataFrame, keys: Sequence[Sequence[str]]
    ) -> None:
        """Insert rows that do not conflict with existing rows on any of the unique `keys` (primary key first)."""

        def insert_new_rows() -> None:
            existing = self.read(table, keys[0][0])
            new_rows = df
            for key in keys:
                new_rows = new_rows.join(existing.select(*key), list(key), "left_anti")
            # The shuffle also ensures that all reads of the table finish before the first insert locks it.
            sorted_rows = new_rows.repartition(
                self.connections, col(keys[0][0])
            ).sortWithinPartitions(*keys[0])
            sorted_rows.write.jdbc(
                self.url,
                table,
                "append",
                {**self.properties, "batchsize": str(BATCH_SIZE)},
            )

        _with_retries(insert_new_rows, table)

    def update_changed(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Update existing rows that match `df` on `key` (primary key first) and whose values have changed.

        Spark's JDBC writer can only insert, so changes are written to a staging table and applied in a single UPDATE.
        """
        value_columns = [name for name in df.columns if name not in key]
        existing = self.read(table, key[0]).select(
            *key, struct(*value_columns).alias("_stored")
        )
        changed = (
            df.join(existing, list(key))
            .filter(struct(*value_columns) != col("_stored"))
            .drop("_stored")
        )
        if changed.isEmpty():
            return
        staging = f"{table}_changes_{uuid.uuid4().hex}"
        key_match = f"{staging}.{key[0]} = {table}.{key[0]}"
        assignments = ", ".join(
            f"{name} = (SELECT {name} FROM {staging} WHERE {key_match})"
            for name in value_columns
        )
        self._execute(f"CREATE TABLE {staging} AS SELECT * FROM {table} WITH NO DATA")
        try:
            self._execute(f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key[0]})")
            self.add_missing(staging, changed, [key[:1]])
            self._execute(
                f"UPDATE {table} SET {assignments} WHERE {key[0]} IN (SELECT {key[0]} FROM {staging})"
            )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _execute(self, statement: str) -> None:
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    @contextmanager
    def _connection(self) -> Iterator:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            # A JDBC driver loaded via --jars or --packages must be registered before DriverManager can find it.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _with_retries(write_fn: Callable[[], None], table: str) -> None:
    """Retry a failed write. A task lost after committing cannot be replayed, but a new attempt skips committed rows."""
    for _ in range(_MAX_WRITE_ATTEMPTS - 1):
        try:
            return write_fn()
        except Py4JJavaError:
            log.warning(
                "Writing %s failed; trying again with the rows that are still missing",
                table,
                exc_info=True,
            )
    return write_fn()
