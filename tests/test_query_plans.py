"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

import re

import pytest

from marketloom.queries import dashboards, intraday, layers, prices
from marketloom.session import session_settings
from tests.compare import get_physical_plan


@pytest.fixture
def plan(archive):
    """Provide a function that returns a query's physical plan with AQE disabled and full scan metadata."""

    def explain_query(query):
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(archive.spark, settings):
            return get_physical_plan(query(archive.spark, archive.folder))

    return explain_query


def _count_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, pushed",
    [
        (
            dashboards.price_history,
            ["EqualTo(symbol,QVXA)", "GreaterThanOrEqual(date,2024-01-03)"],
        ),
        (dashboards.intraday_history, ["EqualTo(symbol,QVXA)"]),
        (dashboards.compare_indicators, ["In(symbol, [CPI_US,US_10Y])"]),
        (
            dashboards.return_vs_indicator,
            ["EqualTo(symbol,LUMQ.EX)", "LessThanOrEqual(date,2025-12-01)"],
        ),
    ],
)
def test_dashboards_scan_one_gold_table_with_predicate_pushdown(plan, query, pushed):
    dashboard_plan = plan(query)
    assert _count_operators("Scan", dashboard_plan) == 1 and "_gold." in dashboard_plan
    filters = " ".join(re.findall("PushedFilters: .*", dashboard_plan))
    assert all(condition in filters for condition in pushed)


def test_panel_scans_each_table_once_with_column_pruning(plan):
    panel_plan = plan(layers.monthly_panel)
    assert (
        _count_operators("Scan", panel_plan),
        _count_operators("BroadcastHashJoin", panel_plan),
    ) == (2, 1)
    assert (
        "struct<load_id:bigint,symbol:string,date:date,adj_close:double,ingested_at:timestamp>"
        in panel_plan
    )


@pytest.mark.parametrize(
    "query, limits", [(prices.maximum_drawdown, 1), (prices.top_monthly_movers, 2)]
)
def test_deduplication_and_ranking_apply_window_group_limit_before_shuffle(
    plan, query, limits
):
    assert len(re.findall(r"row_number\(\), \d+, Partial", plan(query))) == limits


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (intraday.intraday_candles, 1),
        (intraday.time_bucket_means, 2),
        (intraday.multi_width_candles, 5),
        (prices.trailing_monthly_returns, 2),
        (prices.rolling_price_statistics, 2),
        (prices.maximum_drawdown, 2),
    ],
)
def test_reports_scan_once_without_extra_shuffles(plan, query, shuffles):
    report_plan = plan(query)
    assert (
        _count_operators("Scan", report_plan),
        _count_operators("Exchange", report_plan),
    ) == (1, shuffles)
    assert "SinglePartition" not in report_plan
