"""The price store: a root directory containing all tables of a deployment."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tickwright.schemas import (
    LATEST_PRICES,
    LATEST_TICKS,
    PUBLISHED_RECORDS,
    TICKS,
    TableSpec,
    build_candle_layout,
)
from tickwright.session import new_temp_dir
from tickwright.sources.folders import HadoopPath
from tickwright.sources.inputs import read_location
from tickwright.sources.tables import Table

CANDLE_INTERVALS = (1, 5)


class PriceStore:
    """Provides access to the tick, candle, latest-price and job state tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[tuple[str, TableSpec], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> PriceStore:
        """Create an empty store in the session's shared temporary directory."""
        return cls(spark, new_temp_dir(spark, "store"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, layout: TableSpec) -> Table:
        return self._table_in(layout.name, layout)

    def job_table(self, job_name: str, layout: TableSpec) -> Table:
        """Return a job's state table, which must be kept together with its checkpoint."""
        return self._table_in(f"_jobs/{job_name}/{layout.name}", layout)

    def _table_in(self, relative_path: str, layout: TableSpec) -> Table:
        if (relative_path, layout) not in self._tables:
            self._tables[relative_path, layout] = Table(
                self.spark, self.folder(relative_path), layout
            )
        return self._tables[relative_path, layout]

    def read(self, layout: TableSpec) -> DataFrame:
        """Read a table, or a Parquet directory written by a streaming sink."""
        return read_location(self.spark, self.folder(layout.name), layout)

    @property
    def topic(self) -> Table:
        return self.table(PUBLISHED_RECORDS)

    @property
    def ticks(self) -> Table:
        return self.table(TICKS)

    @property
    def latest_prices(self) -> Table:
        return self.table(LATEST_PRICES)

    @property
    def latest_ticks(self) -> Table:
        """The state table of latest prices and their tick IDs."""
        return self.job_table(LATEST_PRICES.name, LATEST_TICKS)

    def candles(self, minutes: int) -> Table:
        return self.table(build_candle_layout(minutes))

    def candle_intervals(self) -> list[int]:
        """Return the intervals, in minutes, for which the store has a candle table."""
        names = HadoopPath(self.spark, self.root).child_names()
        matches = (re.fullmatch(r"stored_candles_(\d+)min", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def main_tables(self) -> list[Table]:
        """Return the tick table, all candle tables and the latest-price table."""
        return [
            self.ticks,
            *map(self.candles, self.candle_intervals()),
            self.latest_prices,
        ]

    def register_in_catalog(self, database: str) -> None:
        """Register the main tables in ``database`` for all sessions that share the Spark catalog.

        Each is a view over its directory, so a query sees the files that exist when it starts.
        """
        if not database.isidentifier():
            raise ValueError(f"{database!r} is not a plain name")
        if not self.spark.catalog.databaseExists(database):
            database_uri = (HadoopPath(self.spark, self.root) / "_catalog").uri.replace(
                "'", r"\'"
            )
            self.spark.sql(f"CREATE DATABASE `{database}` LOCATION '{database_uri}'")
        for table in self.main_tables():
            path = (
                HadoopPath(self.spark, table.path).parent / table.name
            ).path.replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{table.name} WITH SCHEMA TYPE EVOLUTION "
                f"AS SELECT {', '.join(table.layout.columns)} FROM parquet.`{path}`"
            )
