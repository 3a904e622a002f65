"""JDBC access to tick and candle tables in a relational database."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tickwright.functions.times import EPOCH, MICROSECOND, in_range, add_clamped
from tickwright.schemas import TableSpec
from tickwright.session import get_settings_by_prefix

SETTINGS_PREFIX = "spark.tickwright.jdbc."
PASSWORD_ENV_VAR = "TICKWRIGHT_JDBC_PASSWORD"

_SQL_TYPES = {"string": "VARCHAR(255)", "timestamp_ntz": "TIMESTAMP"}
# SQLSTATE codes for a missing table in Derby, PostgreSQL, MySQL, SQL Server and Db2.
_TABLE_NOT_FOUND_SQL_STATES = {"42X05", "42Y07", "42P01", "42S02", "S0002", "42704"}
_DERBY_DROPPED_SQL_STATE = "08006"
# Serialize write tasks with a table lock, which is much faster than row-level locking.
_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


class DatabaseWriteError(RuntimeError):
    """Raised when a write fails. It may be partially applied, as each task commits separately."""


@dataclass(frozen=True)
class Database:
    """A JDBC database client. At most ``connections`` tasks use the database concurrently.

    ``table_names`` and ``column_names`` map the library's names to those of an existing schema.
    """

    spark: SparkSession
    url: str
    driver_class: str
    credentials: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    table_names: dict[str, str] = field(default_factory=dict)
    column_names: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from ``spark.tickwright.jdbc.{url,driver,user,connections}``.

        Settings ``table.<name>`` and ``column.<name>`` under the same prefix override names. The
        password is read from the environment variable ``TICKWRIGHT_JDBC_PASSWORD``.
        """
        settings = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        if not {"url", "driver"} <= settings.keys():
            raise ValueError(f"set {SETTINGS_PREFIX}url and {SETTINGS_PREFIX}driver")
        credentials = {
            "user": settings.get("user"),
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        return cls(
            spark,
            settings["url"],
            settings["driver"],
            credentials={name: value for name, value in credentials.items() if value},
            connections=int(settings.get("connections", cls.connections)),
            table_names=get_settings_by_prefix(spark, f"{SETTINGS_PREFIX}table."),
            column_names=get_settings_by_prefix(spark, f"{SETTINGS_PREFIX}column."),
        )

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession, **column_names: str) -> Iterator[Database]:
        """Yield an empty in-memory Derby database for testing, in a ``local[n]`` session's JVM."""
        for name, value in _DERBY_PROPERTIES.items():
            spark.sparkContext._jvm.java.lang.System.setProperty(name, value)
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        driver = "iapi.jdbc.AutoloadedDriver"
        database = cls(
            spark, f"{url};create=true", f"org.apache.derby.{driver}", connections=4
        )
        database.execute()
        try:
            yield replace(database, column_names=column_names)
        finally:
            replace(database, url=f"{url};drop=true")._succeeds(
                [], {_DERBY_DROPPED_SQL_STATE}
            )

    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table exists. Errors other than a missing table are re-raised."""
        return self._succeeds(
            [f"SELECT 1 FROM {self.table(spec)} WHERE 1 = 0"],
            _TABLE_NOT_FOUND_SQL_STATES,
        )

    def create_table(
        self, spec: TableSpec, extra_index_columns: Sequence[str] = ()
    ) -> None:
        """Create the table with a unique key and a time column index if it does not exist."""
        table = self.table(spec)
        key = list(map(self.column, spec.key))
        if self.has_table(spec):
            return
        column_defs = [
            f"{self.column(f.name)} {_build_column_ddl(f, spec.serial)}"
            for f in spec.fields
        ]
        if "symbol" in spec.key and self.url.startswith("jdbc:derby:"):
            # Derby ignores trailing spaces in comparisons, but they are significant in symbols.
            length_expr = f"LENGTH({self.column('symbol')})"
            column_defs.append(f"symbol_length INT GENERATED ALWAYS AS ({length_expr})")
            key.append("symbol_length")
        table_ddl = f"CREATE TABLE {table} ({', '.join(column_defs)}, UNIQUE ({', '.join(key)}))"
        index_ddls = [
            f"CREATE INDEX {table.rpartition('.')[2]}_by_{column} ON {table} ({column})"
            for column in map(self.column, (spec.time_column, *extra_index_columns))
        ]
        self.execute(table_ddl, *index_ddls)

    def read(
        self,
        spec: TableSpec,
        start: datetime | None = None,
        end: datetime | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read rows with ``start <= time < end`` (all by default), one time range per task."""
        time_column = self.column(spec.time_column)
        if start is None or end is None:
            min_time, max_time = self._figures(
                spec, f"MIN({time_column}) AS low, MAX({time_column}) AS high"
            )
            start, end = start or min_time or EPOCH, end or add_clamped(
                max_time or EPOCH, MICROSECOND
            )
        df = self._load(self.table(spec))
        lower_bounds = [
            start + (end - start) * i / self.connections
            for i in range(self.connections)
        ]
        ranges = pairwise([*lower_bounds, end])
        partition_dfs = [df.filter(in_range(time_column, *bounds)) for bounds in ranges]
        cast_columns = [
            F.col(self.column(name)).cast(spec.schema[name].dataType).alias(name)
            for name in columns or spec.columns
        ]
        return reduce(DataFrame.union, partition_dfs).select(cast_columns)

    def count(self, spec: TableSpec) -> int:
        """Return the table's row count, pushing the aggregation down to the database."""
        return self._figures(spec, "COUNT(*) AS total")[0]

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Insert rows in batches; raise :class:`DatabaseWriteError` if any row is rejected."""
        df = df.toDF(*map(self.column, df.columns))
        writer = df.write.format("jdbc").options(**self._options(self.table(spec)))
        try:
            writer.options(numPartitions=self.connections, batchsize=10_000).save(
                mode="append"
            )
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseWriteError(f"writing to table {spec.name} failed") from error

    def execute(self, *statements: str) -> None:
        """Run SQL that Spark has no writer for, such as DDL, in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    with closing(connection.createStatement()) as statement:
                        statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    def table(self, spec: TableSpec) -> str:
        """Return the table's physical name in the database."""
        return self.table_names.get(spec.name, spec.name)

    def column(self, name: str) -> str:
        """Return the column's physical name in the database."""
        return self.column_names.get(name, name)

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self.credentials.items():
            properties.setProperty(name, value)
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return (
            loader.loadClass(self.driver_class)
            .newInstance()
            .connect(self.url, properties)
        )

    def _succeeds(
        self, statements: Sequence[str], expected_sql_states: set[str]
    ) -> bool:
        try:
            self.execute(*statements)
        except Py4JJavaError as error:
            cause = error.java_exception
            if (
                "getSQLState" not in dir(cause)
                or cause.getSQLState() not in expected_sql_states
            ):
                raise
            return False
        return True

    def _figures(self, spec: TableSpec, aggregates: str) -> Row:
        return self._load(
            f"(SELECT {aggregates} FROM {self.table(spec)}) figures"
        ).collect()[0]

    def _load(self, table: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        return reader.options(preferTimestampNTZ=True, fetchsize=10_000).load()

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "driver": self.driver_class,
            "dbtable": table,
        } | self.credentials


def _build_column_ddl(column: StructField, serial: bool) -> str:
    type_name = column.dataType.simpleString()
    clauses = [_SQL_TYPES.get(type_name, type_name)]
    if not column.nullable:
        clauses.append("NOT NULL")
    if column.name == "created_at":
        clauses.append("DEFAULT CURRENT_TIMESTAMP")
    if serial and column.name == "id":
        clauses.append("GENERATED BY DEFAULT AS IDENTITY")
    return " ".join(clauses)
