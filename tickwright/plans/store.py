"""Jobs that initialise a price store and check its data flow."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.decimals import AMOUNT
from tickwright.operators.monitoring import summarise_stage
from tickwright.operators.quality import enforce_constraints
from tickwright.operators.topic import sum_end_offsets
from tickwright.plans.candles import refresh_latest
from tickwright.schemas import (
    REJECTED_ROWS,
    STORED_CANDLES,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.session import run_concurrently
from tickwright.sources.inputs import resolve_input_path, location_exists, read_location
from tickwright.sources.store import CANDLE_INTERVALS, PriceStore
from tickwright.sources.tables import BatchKey, Table

logger = logging.getLogger(__name__)

_INITIAL_LOAD_BATCH = BatchKey("initial-load", 0)
_FLOW_METRICS_SCHEMA = "total long, newest_at timestamp_ntz"


def create_store(
    store: PriceStore,
    ticks: DataFrame | None = None,
    candles: Mapping[int, DataFrame] | None = None,
    database: str = "default",
) -> dict[str, int]:
    """Create missing tables, run the initial load once and register the tables in the catalog.

    ``candles`` maps each interval to its existing rows. Their sum columns keep their types until a
    candle job first writes to the table and widens them. Rows that violate a constraint are written
    to ``refused_<table>``. Tables are registered under ``database``.
    Returns the number of rows loaded per table.
    """

    def load_ticks() -> int:
        loaded_count = _load_once(store, store.ticks, ticks)
        if loaded_count or not store.latest_prices.exists():
            refresh_latest(store.ticks.read(), store)
        return loaded_count

    actions = {store.ticks.name: load_ticks}
    for minutes, rows in {**dict.fromkeys(CANDLE_INTERVALS), **(candles or {})}.items():
        table = store.candles(minutes)
        has_narrow_decimals = (
            rows is not None and rows.schema["total_volume"].dataType == AMOUNT
        )
        if has_narrow_decimals and not table.periods():
            table = store.table(replace(table.layout, fields=STORED_CANDLES[1].fields))
        actions[table.name] = partial(_load_once, store, table, rows)
    loaded_counts = run_concurrently(store.spark, actions)
    store.register_in_catalog(database)
    return loaded_counts


def refused_rows(store: PriceStore, table: Table) -> Table:
    """Return the table of rows rejected during the initial load of ``table``."""
    return store.table(REJECTED_ROWS.named(f"refused_{table.name}"))


def _load_once(store: PriceStore, table: Table, rows: DataFrame | None) -> int:
    table.create()
    if rows is None or table.has_applied(_INITIAL_LOAD_BATCH):
        return 0
    unique_keys = dict.fromkeys([("id",), table.layout.key])
    valid_rows, rejected_rows = enforce_constraints(
        rows, table.read(), table.layout, list(unique_keys)
    )
    row_json = F.to_json(
        F.struct(*[F.col(name).cast("string") for name in rows.columns])
    )
    refused_rows(store, table).replace(
        rejected_rows.withColumn("row_json", row_json).hint("rebalance")
    )
    return table.append(valid_rows, _INITIAL_LOAD_BATCH).count


def describe_store(store: PriceStore, database: str = "default") -> DataFrame:
    """Return the required flag, row count and non-null count for each catalog table column."""
    table_profiles = [
        _describe_table(table, store.spark.table(f"{database}.{table.name}"))
        for table in store.main_tables()
    ]
    return reduce(DataFrame.unionByName, table_profiles)


def _describe_table(table: Table, rows: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(name in table.layout.required_columns).alias("is_required"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_count"),
        )
        for name in rows.columns
    ]
    return rows.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def check_data_flow(
    spark: SparkSession,
    data_dir: str,
    frames_path: str | None = None,
    topic_path: str | None = None,
) -> DataFrame:
    """Report each stage's row count and latest timestamp, and the sum of the topic's end offsets.

    ``frames_path`` and ``topic_path`` locate those stages if they are outside ``data_dir``. A
    missing stage is reported with a null ``total``.
    """
    path_overrides = {TICKER_FRAMES: frames_path, TOPIC_RECORDS: topic_path}
    metrics = {}
    for layout in (TICKER_FRAMES, TOPIC_RECORDS, TICKS, *STORED_CANDLES.values()):
        path = path_overrides.get(layout) or resolve_input_path(spark, data_dir, layout)
        if not location_exists(spark, path, layout):
            logger.warning("%s is missing: nothing at %s", layout.name, path)
            metrics[layout.name] = spark.createDataFrame(
                [(None, None)], _FLOW_METRICS_SCHEMA
            )
            continue
        rows = read_location(spark, path, layout)
        metrics[layout.name] = summarise_stage(rows, layout.time_column)
        if layout == TOPIC_RECORDS:
            metrics["topic_end_offsets"] = sum_end_offsets(rows)
    labelled_metrics = [
        df.select(F.lit(name).alias("item"), "*") for name, df in metrics.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_metrics
    )
