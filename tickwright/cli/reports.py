"""Reporting commands that query data without modifying it."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators.charts import filtered_panels
from tickwright.operators.ticks import filter_by_symbol_and_time
from tickwright.plans.store import check_data_flow
from tickwright.queries.catalog import REPORTS
from tickwright.schemas import DASHBOARD_FILTERS, TICKS
from tickwright.sources.inputs import resolve_input_path, read_location
from tickwright.sources.store import PriceStore


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=False)


def monitor(
    spark: SparkSession, data: str, frames: str | None = None, topic: str | None = None
) -> None:
    """Print each pipeline stage's row count and latest timestamp, and flag missing stages."""
    for stage, row_count, latest_timestamp in check_data_flow(
        spark, data, frames, topic
    ).collect():
        count_text = "MISSING" if row_count is None else f"{row_count:,}"
        print(f"{stage:<22}{count_text:>18}  {latest_timestamp or ''}".rstrip())


def report(
    spark: SparkSession,
    name: str,
    data: str,
    symbol: str | None = None,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a built-in report, and print the first rows or write the full result."""
    report_kwargs = {} if symbol is None else {"symbol": symbol}
    if report_kwargs and "symbol" not in inspect.signature(REPORTS[name]).parameters:
        raise ValueError(f"{name} covers all symbols")
    _write_or_show(REPORTS[name](spark, data, **report_kwargs), output, rows)


def panels(
    spark: SparkSession,
    data: str,
    symbols: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
    filters: str | None = None,
    filter_id: int | None = None,
    panel: str | None = None,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Show dashboard panels for the given symbols and time range, or for saved filters."""
    ticks_df = read_location(
        spark, resolve_input_path(spark, data, TICKS), TICKS, start, end
    )
    filters_df = spark.createDataFrame(
        [(0, None, None, None)], DASHBOARD_FILTERS.schema
    )
    if filters:
        filters_df = read_location(spark, filters, DASHBOARD_FILTERS)
    if filter_id is not None:
        filters_df = filters_df.filter(F.col("filter_id") == filter_id)
    _write_or_show(
        filtered_panels(
            filter_by_symbol_and_time(ticks_df, symbols), filters_df, panel
        ),
        output,
        rows,
    )


def sql(
    store: PriceStore, statement: str, output: str | None = None, rows: int = 20
) -> None:
    """Run SQL on the store's tables, and print the first rows or write the full result."""
    with ExitStack() as stack:
        for table in store.main_tables():
            table.read().createOrReplaceTempView(table.name)
            # Drop the temp view on exit so it does not shadow the catalog table of the same name.
            stack.callback(store.spark.catalog.dropTempView, table.name)
        _write_or_show(store.spark.sql(statement), output, rows)


COMMANDS = (monitor, report, panels, sql)
