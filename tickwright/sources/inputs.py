"""Batch and streaming readers that apply each input's declared schema.

A location is a Parquet file or directory, a :class:`~tickwright.sources.tables.Table`, or a
``kafka://`` address for topic records. A data directory contains one location per input, named
``<table>.parquet`` or ``<table>``, so a price store is also a data directory. Batch reads accept
``jdbc:`` as a location or data directory, which selects the database configured on the session.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.times import in_range
from tickwright.schemas import (
    STORED_CANDLES,
    TICKER_FRAMES,
    TOPIC_RECORDS,
    TableSpec,
    build_candle_layout,
)
from tickwright.sources.database import Database
from tickwright.sources.folders import HadoopPath
from tickwright.sources.kafka import KafkaTopic, is_kafka
from tickwright.sources.tables import Table, build_stream_options

JDBC_PREFIX = "jdbc:"

# Candles written by this library use wider types for their sum columns than recorded candles.
_STORAGE_LAYOUTS = {
    layout: build_candle_layout(minutes) for minutes, layout in STORED_CANDLES.items()
}


def read_location(
    spark: SparkSession,
    path: str,
    layout: TableSpec,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read rows with ``start <= time < end`` from ``path``, pushing the filter down to the scan."""
    if is_kafka(path):
        df = KafkaTopic.from_address(spark, path).read()
    elif path == JDBC_PREFIX:
        return Database.from_settings(spark).read(
            _STORAGE_LAYOUTS.get(layout, layout), start, end
        )
    elif table := _find_table(spark, path, layout):
        return table.read(start, end)
    else:
        df = spark.read.schema(layout.schema).parquet(str(path)).select(layout.columns)
    return df.filter(in_range(layout.time_column, start, end))


def location_exists(spark: SparkSession, path: str, layout: TableSpec) -> bool:
    """Return whether the location exists. Kafka topics are assumed to exist."""
    if path == JDBC_PREFIX:
        return Database.from_settings(spark).has_table(layout)
    return is_kafka(path) or HadoopPath(spark, path).exists()


def read_with_inferred_schema(
    spark: SparkSession, path: str, layout: TableSpec
) -> DataFrame:
    """Read ``path`` for schema validation, inferring the schema unless it is a :class:`Table`."""
    table = _find_table(spark, path, layout)
    return table.read() if table else spark.read.parquet(str(path))


def _find_table(spark: SparkSession, path: str, layout: TableSpec) -> Table | None:
    if HadoopPath(spark, path).is_file():
        return None
    table = Table(spark, path, _STORAGE_LAYOUTS.get(layout, layout))
    is_empty = table.exists() and not HadoopPath(spark, path).child_names()
    return table if is_empty or table.periods() else None


def stream_location(
    spark: SparkSession, path: str, layout: TableSpec, **options: str
) -> DataFrame:
    """Read ``path`` as a stream, oldest file first.

    ``options`` are passed to the source. For files, ``maxBytesPerTrigger`` sets the batch size.
    """
    if is_kafka(path):
        return KafkaTopic.from_address(spark, path).stream(**options)
    location = HadoopPath(spark, path)
    reader = spark.readStream.schema(layout.schema).options(
        **build_stream_options(spark, options)
    )
    if not location.is_file():
        return reader.parquet(location.path)
    # The file source requires a directory or a glob, so pass a single file as a glob.
    df = reader.parquet(
        location.path.removesuffix(location.name) + "{" + location.name + "}"
    )
    return (
        _repartition_for_parsing(df) if layout in (TICKER_FRAMES, TOPIC_RECORDS) else df
    )


def stream_lines(spark: SparkSession, directory: str, **options: str) -> DataFrame:
    """Stream the text files under ``directory`` as one ``(file, payload)`` row per line."""
    lines_df = spark.readStream.options(**build_stream_options(spark, options)).text(
        str(directory)
    )
    return lines_df.selectExpr("_metadata.file_path AS file", "value AS payload")


def _repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition a single compressed file across all cores; JSON parsing costs more than a shuffle."""
    return messages_df.repartition(
        messages_df.sparkSession.sparkContext.defaultParallelism
    )


def resolve_input_path(spark: SparkSession, data_dir: str, layout: TableSpec) -> str:
    """Return the location of an input table in ``data_dir``."""
    if data_dir == JDBC_PREFIX:
        return JDBC_PREFIX
    table_dir = HadoopPath(spark, data_dir) / layout.name
    return table_dir.path if table_dir.exists() else f"{table_dir.path}.parquet"


def read_input(spark: SparkSession, data_dir: str, layout: TableSpec) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_location(spark, resolve_input_path(spark, data_dir, layout), layout)


def read_for_parsing(
    spark: SparkSession, data_dir: str, layout: TableSpec
) -> DataFrame:
    """Read frames or topic records, repartitioning single-file inputs for parallel parsing."""
    path = resolve_input_path(spark, data_dir, layout)
    messages_df = read_location(spark, path, layout)
    return (
        _repartition_for_parsing(messages_df)
        if HadoopPath(spark, path).is_file()
        else messages_df
    )


def stream_input(
    spark: SparkSession, data_dir: str, layout: TableSpec, **options: str
) -> DataFrame:
    """Read an input table from ``data_dir`` as a stream."""
    return stream_location(
        spark, resolve_input_path(spark, data_dir, layout), layout, **options
    )
