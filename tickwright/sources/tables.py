"""Plain Parquet tables with crash-safe append, overwrite and upsert.

A table's directory contains only its current rows, so any Parquet reader can use it. It is
partitioned by its time column into *periods*. A partition name such as ``period24h=2025033000``
encodes the period's length and starting hour. Partitions are daily unless
``spark.tickwright.partitionHours`` is set when the table is created. Shorter periods suit
high-volume feeds, since an upsert rewrites every affected partition.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import (
    HOUR,
    MICROSECOND,
    floor_datetime,
    in_any_range,
    in_range,
    add_clamped,
    time_ranges,
    utc_now,
)
from tickwright.schemas import TableSpec
from tickwright.session import cached, create_empty_df
from tickwright.sources.folders import HadoopPath
from tickwright.sources.staging import ADDED, REPLACING, BatchKey, StagingArea

PERIOD_SETTING = "spark.tickwright.partitionHours"

_PARTITION_DIR_PATTERN = re.compile(r"period(\d+)h=(\d+)")
# Sentinel partition that no timestamp maps to. It holds an empty file with the table's schema.
_SCHEMA_PERIOD = 0
_WRITERS_PER_HOUR = 8


@dataclass(frozen=True)
class WriteResult:
    """The row count and files of one write. Its rows can be read until they are overwritten."""

    table: Table
    count: int = 0
    files: Collection[str] = ()

    def read(self) -> DataFrame:
        spark = self.table.spark
        schema = self.table.layout.schema.toNullable()
        if not self.files:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(*self.files)


class Table:
    """A Parquet table at ``path``. A missing ``created_at`` column defaults to the current time.

    A write with nulls in a required column raises ``ValueError`` and leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec) -> None:
        self.spark, self.layout = spark, layout
        self._root = HadoopPath(spark, path)
        self._staging = StagingArea(
            self._root, partitioned=layout.time_column is not None
        )
        self._declaration_checked = False
        self._hours = layout.period_hours or int(spark.conf.get(PERIOD_SETTING, "24"))
        if self._hours < 1 or 24 % self._hours:
            raise ValueError(f"{PERIOD_SETTING} must divide a day, got {self._hours}")
        self.periods()

    @property
    def name(self) -> str:
        return self.layout.name

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        return self._root.exists()

    def settled(self) -> Table:
        """Recover any interrupted commit and return this table. Writers call this before reading."""
        self._staging.recover()
        return self

    def has_applied(self, batch_key: BatchKey | None) -> bool:
        return batch_key is not None and self._staging.is_done(batch_key)

    def last_id(self) -> int:
        """Return an upper bound on row IDs, using the stored marker if present to avoid a scan."""
        if markers := (self._staging.folder / "last_id").child_names():
            return int(markers[0])
        return self.read().agg(F.max("id")).first()[0] if self.periods() else 0

    def periods(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[int]:
        """Return the periods of the non-empty partitions that overlap ``[start, end)``."""
        matches = list(
            filter(
                None, map(_PARTITION_DIR_PATTERN.fullmatch, self._root.child_names())
            )
        )
        self._hours = int(matches[0][1]) if matches else self._hours
        return self._overlapping(sorted(int(match[2]) for match in matches), start, end)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows with ``start <= time < end``. Overwriting their partitions invalidates the result."""
        if self.layout.time_column is None:
            return WriteResult(self, files=[self.path] if self.exists() else []).read()
        df = self.read_periods(self.periods(start, end))
        return df.filter(in_range(self.layout.time_column, start, end))

    def read_ranges(self, ranges: Sequence[tuple[datetime, datetime]]) -> DataFrame:
        """Read the rows that fall in any of the half-open ``ranges``."""
        df = self.read_periods(self.periods_in(ranges))
        return df.filter(in_any_range(self.layout.time_column, ranges))

    def periods_in(self, ranges: Sequence[tuple[datetime, datetime]]) -> list[int]:
        all_periods = self.periods()
        return sorted(
            {
                period
                for bounds in ranges
                for period in self._overlapping(all_periods, *bounds)
            }
        )

    def read_periods(self, periods: Collection[int]) -> DataFrame:
        """Read a subset of the table's :meth:`periods` without listing files in other partitions."""
        if not periods:
            return WriteResult(self).read()
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self.path
        )
        df = reader.parquet(
            *[(self._root / self._partition(period)).path for period in periods]
        )
        partition_filter = F.col(self._period_column).between(
            min(periods), max(periods)
        )
        return df.filter(partition_filter).drop(self._period_column)

    def stream(self, **options: str) -> DataFrame:
        """Read the table as a stream. The table must be append-only."""
        self._root.make()
        reader = self.spark.readStream.options(
            **build_stream_options(self.spark, options)
        )
        return reader.schema(self.layout.schema).parquet(self.path)

    def create(self) -> None:
        """Create the table if it does not exist, storing its schema in an empty Parquet file."""
        with self._staging.change() as draft_dir:
            if not self._declaration_in(self._root).exists():
                self._declare(draft_dir / ADDED)

    def append(
        self, df: DataFrame, batch_key: BatchKey | None = None, regroup: bool = True
    ) -> WriteResult:
        """Append rows. Disable ``regroup`` to avoid a shuffle if they are roughly in time order."""
        if self.has_applied(batch_key):
            return WriteResult(self)
        with self._change(batch_key) as draft_dir:
            return self._written(
                self._write(draft_dir / ADDED, df, regroup), draft_dir / ADDED
            )

    def replace(self, df: DataFrame, batch_key: BatchKey | None = None) -> WriteResult:
        """Overwrite the entire table with ``df``."""
        return self.replace_periods(df, self.settled().periods(), batch_key)

    def replace_periods(
        self,
        df: DataFrame,
        periods: Iterable[int] = (),
        batch_key: BatchKey | None = None,
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``periods``."""
        if self.has_applied(batch_key):
            return WriteResult(self)
        with self._change(batch_key, emptied=periods) as draft_dir:
            return self._written(
                self._write(draft_dir / REPLACING, df), draft_dir / REPLACING
            )

    def replace_range(self, df: DataFrame, start: datetime, end: datetime) -> int:
        """Overwrite rows where ``start <= time < end`` with ``df`` and return its row count."""
        periods = self.settled().periods(start, end)
        boundary_periods = {
            self._period_at(add_clamped(start, -MICROSECOND)),
            self._period_at(end),
        }
        with self._change(emptied=periods) as draft_dir:
            row_count = self._write(draft_dir / REPLACING, df)
            if partial_periods := boundary_periods.intersection(periods):
                outside_range = ~in_range(self.layout.time_column, start, end)
                self._write(
                    draft_dir / REPLACING,
                    self.read_periods(partial_periods).filter(outside_range),
                )
        return row_count

    def upsert(self, df: DataFrame) -> int:
        """Upsert ``df``, which must have unique keys, and return its row count."""
        key_columns = list(self.layout.key)
        with self._change() as draft_dir:
            staging_dir = draft_dir / REPLACING
            row_count = self._write(staging_dir, df)
            if self.layout.time_column is None:
                existing_df = self.read() if self.exists() else None
            else:
                staged_partitions = set(staging_dir.child_names())
                affected_periods = [
                    p for p in self.periods() if self._partition(p) in staged_partitions
                ]
                existing_df = (
                    self.read_periods(affected_periods) if affected_periods else None
                )
            if existing_df is not None:
                staged_df = self.spark.read.schema(self.layout.schema).parquet(
                    staging_dir.path
                )
                self._write(
                    staging_dir,
                    existing_df.join(
                        staged_df.select(key_columns), key_columns, "left_anti"
                    ),
                )
        return row_count

    def insert_missing(
        self, df: DataFrame, same_time: str | None = None
    ) -> WriteResult:
        """Append the rows whose keys are not yet in the table. ``df`` must have unique keys.

        Rows with the same key must have equal values in the table's time column and, if given, the
        ``same_time`` column. Only existing rows near the new rows in these columns are scanned.
        """
        if not self.settled().periods():
            return self.append(df)
        with cached(df):
            existing_df = self.read_ranges(time_ranges(df, self.layout.time_column))
            if same_time:
                existing_df = existing_df.filter(
                    in_any_range(same_time, time_ranges(df, same_time))
                )
            join_conditions = [
                F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
                for name in self.layout.key
            ]
            return self.append(
                df.alias("new").join(
                    existing_df.alias("old"), join_conditions, "left_anti"
                )
            )

    @property
    def _period_column(self) -> str:
        return f"period{self._hours}h"

    def _partition(self, period: int) -> str:
        return f"{self._period_column}={period}"

    def _period_at(self, timestamp: datetime) -> int:
        return int(f"{floor_datetime(timestamp, self._hours * HOUR):%Y%m%d%H}")

    def _overlapping(
        self, periods: list[int], start: datetime | None, end: datetime | None
    ) -> list:
        first_period = self._period_at(start or datetime.min)
        last_period = self._period_at(
            add_clamped(end, -MICROSECOND) if end else datetime.max
        )
        return [period for period in periods if first_period <= period <= last_period]

    @contextmanager
    def _change(
        self, batch_key: BatchKey | None = None, emptied: Iterable[int] = ()
    ) -> Iterator[HadoopPath]:
        with self._staging.change(batch_key) as draft_dir:
            yield draft_dir
            for period in emptied:
                (draft_dir / REPLACING / self._partition(period)).make()
            if not self._declaration_checked and self._declares_other_types():
                self._declare(draft_dir / REPLACING)
        self._declaration_checked = True

    def _declaration_in(self, root: HadoopPath) -> HadoopPath:
        return (
            root / self._partition(_SCHEMA_PERIOD) if self.layout.time_column else root
        )

    def _declare(self, staging_dir: HadoopPath) -> None:
        WriteResult(self).read().write.parquet(self._declaration_in(staging_dir).path)

    def _declares_other_types(self) -> bool:
        """Return whether the stored schema's types differ from this writer's.

        For example, candle jobs widen the sum columns of loaded candles.
        """
        schema_dir = self._root / self._partition(_SCHEMA_PERIOD)
        stored_schema = (
            self.spark.read.parquet(schema_dir.path).schema
            if schema_dir.exists()
            else []
        )
        return any(
            field.dataType != self.layout.schema[field.name].dataType
            for field in stored_schema
        )

    def _write(
        self, staging_dir: HadoopPath, df: DataFrame, regroup: bool = True
    ) -> int:
        """Append ``df`` to a staging directory and return the number of rows written."""
        layout = self.layout
        time_column = self.layout.time_column
        column_exprs = {"created_at": utc_now()} | {
            name: F.col(name) for name in df.columns
        }
        df = df.select(
            [
                column_exprs.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                for f in layout.fields
            ]
        )
        partition_columns = [self._period_column] if time_column else []
        cluster_columns = [*partition_columns, *layout.clustered_by]
        if time_column:
            df = df.withColumn(
                self._period_column, _compute_period(time_column, self._hours * HOUR)
            )
            df = (
                _repartition_for_write(df, cluster_columns, time_column)
                if regroup
                else df
            )

        metric_exprs = [
            F.count("*").alias("count"),
            F.count_if(layout.lacks_value()).alias("refused"),
        ]
        if layout.serial:
            # Generate IDs in the write task so that task retries cannot produce duplicates.
            last_id = self.last_id()
            df = df.withColumn(
                "id", F.coalesce("id", F.monotonically_increasing_id() + last_id + 1)
            )
            metric_exprs.append(
                F.greatest(F.max("id"), F.lit(last_id)).alias("last_id")
            )
        observation = Observation()
        df = df.observe(observation, *metric_exprs)
        if time_column and regroup:
            df = df.sortWithinPartitions(*cluster_columns, time_column)
        df.write.partitionBy(*partition_columns).mode("append").parquet(
            staging_dir.path
        )

        metrics = observation.get
        if invalid_count := metrics["refused"]:
            raise ValueError(
                f"{self.name}: {invalid_count} rows lack one of {layout.required_columns}"
            )
        if layout.serial:
            self._note_last_id(str(metrics["last_id"]))
        return metrics["count"]

    def _note_last_id(self, last_id: str) -> None:
        marker_dir = self._staging.folder / "last_id"
        if (markers := marker_dir.child_names()) and markers != [last_id]:
            (marker_dir / markers[0]).move_to(marker_dir / last_id)
        else:
            (marker_dir / last_id).make()

    def _written(self, row_count: int, staging_dir: HadoopPath) -> WriteResult:
        names = staging_dir.child_names()
        if self.layout.time_column:
            names = [
                f"{partition}/{file}"
                for partition in names
                for file in (staging_dir / partition).child_names()
            ]
        return WriteResult(
            self, row_count, [(self._root / name).path for name in names]
        )


def build_stream_options(
    spark: SparkSession, options: dict[str, str]
) -> dict[str, str]:
    """Build file stream options. The micro-batch size limit defaults to 128 MiB per core."""
    explicit_limits = {"maxfilespertrigger", "maxbytespertrigger"} & {
        key.lower() for key in options
    }
    default_limit = (
        {}
        if explicit_limits
        else {"maxBytesPerTrigger": spark.sparkContext.defaultParallelism << 27}
    )
    return {"recursiveFileLookup": "true", **default_limit, **options}


def _compute_period(time_column: str, duration: timedelta) -> Column:
    date_key = (
        F.year(time_column).cast("long") * 10_000
        + F.month(time_column) * 100
        + F.day(time_column)
    )
    return (
        date_key * 100 + F.hour(time_column) - F.hour(time_column) % (duration // HOUR)
    )


def _repartition_for_write(
    df: DataFrame, cluster_columns: Sequence[str], time_column: str
) -> DataFrame:
    """Repartition so that each file covers few hours and range scans can skip most files.

    Each hour is salted across several tasks. AQE coalesces small partitions and splits skewed ones.
    """
    shuffle_keys = {
        "_hour": F.hour(time_column),
        "_salt": F.spark_partition_id() % _WRITERS_PER_HOUR,
    }
    return (
        df.withColumns(shuffle_keys)
        .hint("rebalance", *cluster_columns, *shuffle_keys)
        .drop(*shuffle_keys)
    )
