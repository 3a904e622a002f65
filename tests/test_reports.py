"""Test reports against their reference SQL on recorded, edge-case and empty datasets."""

from __future__ import annotations

import importlib
from functools import partial

import pytest

from tests.comparison import assert_matches_sql, physical_plan
from tickwright.queries.catalog import REPORTS
from tickwright.session import run_concurrently


def get_report_sql(name: str) -> str | None:
    sql_module = importlib.import_module(f"{REPORTS[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


REPORTS_WITH_SQL = [name for name in REPORTS if get_report_sql(name)]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(
    spark, recorded_data, awkward_data, empty_data, name
):
    def check_report(data_dir: str):
        result = REPORTS[name](spark.newSession(), data_dir)
        assert_matches_sql(result, get_report_sql(name), data_dir)
        return result

    checks = {
        path: partial(check_report, path)
        for path in (recorded_data, awkward_data, empty_data)
    }
    plan = physical_plan(run_concurrently(spark, checks)[recorded_data])
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan
