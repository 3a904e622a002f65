"""Registry of all reports, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwright.queries import (
    alerts,
    candles,
    charts,
    messages,
    operations,
    prices,
    series,
    ticks,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (messages, ticks, candles, prices, charts, alerts, series, operations)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_reports() -> str:
    """Return a listing of report names, each followed by its indented docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(report)}" for name, report in REPORTS.items()
    )
