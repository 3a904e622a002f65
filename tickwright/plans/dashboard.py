"""Scheduled jobs that refresh dashboard panels and evaluate alert rules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.alerts import rule_statuses
from tickwright.operators.charts import dashboard_panels
from tickwright.schemas import DASHBOARD_PANELS, NOTIFICATIONS
from tickwright.session import checkpoint_df
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import WriteResult


def refresh_dashboard(
    ticks: DataFrame, store: PriceStore, now: datetime, featured_symbol: str
) -> WriteResult:
    """Overwrite all panels atomically so that readers never see a partial refresh."""
    return store.table(DASHBOARD_PANELS).replace(
        dashboard_panels(ticks, now, featured_symbol)
    )


def check_alerts(rules: DataFrame, ticks: DataFrame, store: PriceStore) -> DataFrame:
    """Return every rule's status and queue a notification for each firing rule.

    Notifications are deduplicated by rule and tick, so rechecking the same prices is idempotent.
    The latest-price table can also be passed as ``ticks``.
    """
    statuses = checkpoint_df(rule_statuses(rules, ticks))
    store.table(NOTIFICATIONS).insert_missing(
        statuses.filter(F.col("status") == "firing")
    )
    return statuses.drop("tick_id")
