"""Tests for silver and gold jobs, quarantine, both end-to-end pipelines, and dashboards."""

import re

import pytest
from pyspark.sql.functions import col, raise_error

from marketloom import sizing
from marketloom.operators.selection import Between
from marketloom.plans import refresh, serving
from marketloom.plans.bronze import land
from marketloom.plans.gold import FACTS, SILVER_BARS, Fact, build_fact, run_gold
from marketloom.plans.quarantine import quarantine_bars, quarantine_documents
from marketloom.plans.silver import SilverSpec, refresh_dataset, retract
from marketloom.sources.archive import SCHEMAS
from marketloom.sources.lakehouse import BRONZE, GOLD, LAYERS, SILVER
from marketloom.sources.landing import DOCUMENT_FILE_SCHEMA, RECORD_FILE_SCHEMA
from marketloom.sources.tables import MissingTableError
from tests.builders import (
    PRICES_SCHEMA,
    SERIES_SCHEMA,
    TRADES_SCHEMA,
    trading_day_at,
    day,
    month,
    observation_list,
    trade_message,
)
from tests.compare import assert_rows, get_physical_plan, collect_rows


def _bars(rows, ingested_at, *prices):
    """Build a single load of daily bars from (symbol, date, price) tuples."""
    return rows(
        SCHEMAS["daily_bars"],
        *(
            (1, s, date, *[price] * 5, 1, None, ingested_at)
            for s, date, price in prices
        ),
    )


def _clear_catalog(lake):
    """Drop all tables but keep their files, simulating a new session without a persistent catalog."""
    for layer in LAYERS:
        for table in lake.spark.catalog.listTables(lake.namespace(layer)):
            lake.spark.sql(f"DROP TABLE {lake.namespace(layer)}.{table.name}")


def _land_trades(lake, rows, batch_id, *times):
    message = trade_message(*(("A", time, 1.0, 1.0) for time in times))
    land(
        lake,
        "live",
        "trades",
        rows(
            RECORD_FILE_SCHEMA, (None, message, "topic", 0, 0, trading_day_at("12:00"))
        ),
        batch_id,
    )


def test_silver_tasks_are_sized_by_observation_count_not_bytes(lake, rows, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    body = observation_list(*((f"2025-01-{n:02}", "1") for n in range(1, 31)))
    documents = rows(
        DOCUMENT_FILE_SCHEMA, *((n, f"S{n}", "2025-12-01", body) for n in range(50))
    )
    land(lake, "list", "observations", documents, "first")
    silver = refresh_dataset(
        lake,
        "list",
        "observations",
        catalog=rows("symbol string, frequency string, geo string"),
    )
    rows_per_file = [
        row_count
        for _, row_count in silver.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 1500 and max(rows_per_file) < 150


def test_silver_refresh_preserves_lineage_and_is_idempotent(lake, rows):
    bodies = [
        observation_list(("2025-01-01", "1"), ("2025-02-01", "2")),
        observation_list(("2025-02-01", ".")),
    ]
    documents = rows(
        DOCUMENT_FILE_SCHEMA,
        *((n, "A", "2025-12-01", body) for n, body in enumerate(bodies)),
    )
    land(lake, "list", "observations", documents, "first")
    catalog = rows(
        "symbol string, frequency string, geo string", ("A", "monthly", "US")
    )
    first_run_rows = collect_rows(
        refresh_dataset(lake, "list", "observations", catalog=catalog)
    )
    silver = refresh_dataset(lake, "list", "observations", catalog=catalog)
    assert_rows(silver, first_run_rows)
    has_lineage = (
        col("_source_file").contains("/first/") & col("_ingested_at").isNotNull()
    )
    assert_rows(
        silver.select("month", "value", "geo", has_lineage),
        [(1, 1.0, "US", True), (2, None, "US", True)],
    )
    assert all("/year=2025/month=" in path for path in silver.inputFiles())


def test_partial_refresh_filters_by_landing_month_and_rewrites_only_affected_partitions(
    lake, rows
):
    def land_and_refresh(ingested_at, *prices, where=None):
        land(
            lake, "prices", "daily_bars", _bars(rows, ingested_at, *prices), ingested_at
        )
        return refresh_dataset(lake, "prices", "daily_bars", where=where)

    silver = land_and_refresh(
        "2025-06-01", ("A", month(1), 1), ("A", month(2), 2), ("B", month(2), 3)
    )
    january_files = [path for path in silver.inputFiles() if "/month=1/" in path]
    land(
        lake,
        "prices",
        "daily_bars",
        _bars(rows, "2025-10-01", ("A", month(1), 99)),
        "too-late",
    )
    for _ in range(2):
        silver = land_and_refresh(
            "2025-07-01",
            ("A", month(2), 20),
            ("A", month(3), 30),
            where={"_landed_month": [7, 8]},
        )
        expected = [("A", 1, 1), ("A", 2, 20), ("B", 2, 3), ("A", 3, 30)]
        assert_rows(silver.select("symbol", "month", "close"), expected)
        assert january_files and set(january_files) < set(silver.inputFiles())


def test_dataset_requires_transform_and_accepts_custom_spec(lake, rows):
    land(lake, "prices", "^A.B", _bars(rows, "2025-06-01", ("A", month(1), 2)), "first")
    with pytest.raises(ValueError, match="has no transform"):
        refresh_dataset(lake, "prices", "^A.B")
    assert not lake.table(BRONZE, "prices", "^A.B").exists()

    def convert_prices(bronze, rate):
        return bronze.select("symbol", "load_id", (col("close") * rate).alias("close"))

    custom_spec = SilverSpec(
        convert_prices, keys=["symbol"], order=["load_id"], partition_by=[]
    )
    assert_rows(
        refresh_dataset(lake, "prices", "^A.B", refinement=custom_spec, rate=1.5),
        [("A", 1, 3.0)],
    )


def test_gold_rejects_unknown_facts_and_missing_inputs(lake, rows):
    with pytest.raises(ValueError, match="unknown fact"):
        run_gold(lake, "weekly_wishes")
    with pytest.raises(ValueError, match="has no input quotes"):
        run_gold(lake, "daily_prices", inputs={"quotes": rows(PRICES_SCHEMA)})
    for fact in (
        "daily_prices",
        "indicator_series",
        "monthly_panel",
        "intraday_candles",
    ):
        with pytest.raises(MissingTableError):
            run_gold(lake, fact)
    for inputs in (
        {"prices": rows(PRICES_SCHEMA)},
        {"prices": None, "indicators": rows(SERIES_SCHEMA)},
    ):
        with pytest.raises(MissingTableError):
            run_gold(lake, "monthly_panel", inputs=inputs)


def test_price_refresh_overwrites_affected_days_within_filter(lake, rows):
    def refresh_prices(*prices, where=None):
        run_gold(
            lake,
            "daily_prices",
            inputs={"bars": _bars(rows, "2026-01-01", *prices)},
            where=where,
        )
        return lake.table(GOLD, "daily_prices").read().select("symbol", "day", "close")

    refresh_prices(*((symbol, f"2025-01-0{n}", 1) for symbol in "AB" for n in (1, 2)))
    after_date_refresh = refresh_prices(
        ("A", "2025-01-01", 5),
        ("A", "2025-01-02", 2),
        where={"date": Between(day("2025-01-02"))},
    )
    assert_rows(after_date_refresh, [("A", 1, 1), ("B", 1, 1), ("A", 2, 2)])
    after_symbol_refresh = refresh_prices(
        ("A", "2025-01-01", 3), ("B", "2025-01-01", 3), where={"symbol": "A"}
    )
    assert_rows(after_symbol_refresh, [("A", 1, 3), ("B", 1, 1), ("A", 2, 2)])


def test_partial_rebuild_reads_history_but_rewrites_only_selected_months(lake, rows):
    table = lake.table(GOLD, "monthly_returns")
    old_bars, new_bars = (
        rows(PRICES_SCHEMA, *(("A", month(n), base * 2**n) for n in (1, 2, 3)))
        for base in (1, 10)
    )
    run_gold(lake, "monthly_returns", inputs={"bars": old_bars})
    unaffected_files = {
        path for path in table.read().inputFiles() if "/month=2/" not in path
    }
    for _ in range(2):
        run_gold(
            lake,
            "monthly_returns",
            inputs={"bars": new_bars},
            where={"year": 2023, "month": [2]},
        )
        expected = [(1, 2, None), (2, 40, 100), (3, 8, 100)]
        assert_rows(
            table.read().select("month", "adj_close", "market_return"), expected
        )
    assert unaffected_files < set(table.read().inputFiles())


def test_transform_error_fails_job_without_writing(lake, archive):
    def failing_transform(bars, message):
        return bars.withColumn("check", raise_error(message).cast("int"))

    fact = Fact("own", failing_transform, {"bars": SILVER_BARS})
    with pytest.raises(Exception, match="made-up failure"):
        run_gold(
            lake,
            fact,
            inputs={"bars": archive.read("daily_bars")},
            message="made-up failure",
        )
    assert not lake.table(GOLD, "own").exists()


def test_quarantine_splits_bars_without_data_loss(lake, archive):
    bars = archive.current_bars()
    valid, quarantined = quarantine_bars(lake, bars)
    assert not quarantined.isEmpty()
    assert_rows(valid.unionByName(quarantined.drop("reasons")), bars)


def test_invalid_documents_are_quarantined_with_raw_body(lake, rows):
    status_by_body = {None: "blank", "{": "invalid_json", '{"error_code":429}': "error"}
    documents = rows(
        DOCUMENT_FILE_SCHEMA,
        *(
            (n, "A", "2026-01-01", body)
            for n, body in enumerate([*status_by_body, "{}"])
        ),
    )
    ledger, quarantined = quarantine_documents(
        lake, documents, rows(DOCUMENT_FILE_SCHEMA)
    )
    assert ledger.count() == 4
    assert_rows(quarantined.select("body", "status"), status_by_body.items())


def _list_year_files(lake, year):
    tables = [
        (SILVER, "prices", "daily_bars"),
        (GOLD, "daily_prices"),
        (GOLD, "monthly_panel"),
    ]
    return {
        path
        for table in tables
        for path in lake.table(*table).read().inputFiles()
        if f"year={year}" in path
    }


def test_retry_with_same_run_id_recovers_from_failure_before_panel(
    lake, rows, monkeypatch
):
    def make_indicator_loads(*months):
        loads = (
            (1, "CPI_US", month(n), 100 + n, None, "US", None, None, "2025-01-01")
            for n in months
        )
        return rows(SCHEMAS["indicator_values"], *loads)

    def simulate_crash(*_args):
        raise RuntimeError("made-up crash before the panel")

    bars = _bars(rows, "2025-01-01", ("A", month(1), 1), ("A", month(14), 2))
    refresh.merge_loads_and_refresh(
        lake, bars, make_indicator_loads(1, *range(3, 15)), run=1
    )
    late_loads = bars.limit(0), make_indicator_loads(2)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(refresh, "monthly_panel", simulate_crash)
        refresh.merge_loads_and_refresh(lake, *late_loads, run=2)
    refresh.merge_loads_and_refresh(lake, *late_loads, run=2)
    panel = (
        lake.table(GOLD, "monthly_panel")
        .read()
        .select("CPI_US", "first_run", "changed_run")
    )
    assert_rows(panel, [(None, 1, 1), ((114 / 102 - 1) * 100, 1, 2)])


def test_retraction_restores_previous_versions_and_persists_across_refreshes(
    lake, rows
):
    loads = [(1, month(1)), (1, month(2)), (2, month(2)), (3, month(2)), (3, month(3))]
    bars = rows(
        SCHEMAS["daily_bars"],
        *((load_id, "A", date, *[1] * 7, "2025-01-01") for load_id, date in loads),
    )
    land(lake, "prices", "daily_bars", bars, "first")
    january_files = {
        path
        for path in refresh_dataset(lake, "prices", "daily_bars").inputFiles()
        if "/month=1/" in path
    }
    for load_id in (2, 3, 3):
        retract(lake, "prices", "daily_bars", rows("load_id bigint", (load_id,)))
    silver = lake.table(SILVER, "prices", "daily_bars").read()
    assert_rows(silver.select("load_id", "date"), loads[:2])
    assert january_files < set(silver.inputFiles())
    assert_rows(
        refresh_dataset(lake, "prices", "daily_bars").select("load_id", "date"),
        loads[:2],
    )


def test_partial_rebuild_pushes_down_date_bounds_and_finds_base_price_across_gap(
    lake, rows
):
    prices = lake.table(SILVER, "prices")
    prices.append(
        rows(PRICES_SCHEMA, *(("A", month(n), n) for n in (1, 2, 20, 21, 22)))
    )
    where = {"year": 2024, "month": [8, 9]}
    rebuilt = build_fact(FACTS["monthly_returns"], {"bars": prices.read()}, where)
    assert_rows(rebuilt.select("month", "market_return"), [(8, 900), (9, 5)])
    scans = re.findall("PushedFilters: .*", get_physical_plan(rebuilt))
    assert scans and all(
        re.search(r"LessThanOrEqual\(date,2024-0(8-01|9-30)", scan) for scan in scans
    )


def test_candles_close_after_one_minute_by_default(lake, rows):
    trades = rows(
        TRADES_SCHEMA,
        (1, "A", trading_day_at("10:04"), 1, 1),
        (2, "A", trading_day_at("10:06"), 1, 1),
    )
    lake.table(SILVER, "live", "trades").append(trades)
    run_gold(lake, "intraday_candles")
    dashboard = serving.intraday_history(
        lake.table(GOLD, "intraday_candles").read(), "A"
    )
    assert_rows(dashboard.detail, [(1, trading_day_at("10:00"), "A", 1, 1, 1, 1, 1, 1)])
    assert_rows(dashboard.chart, [(trading_day_at("10:00"), 1)])
    assert serving.serve_dashboard(
        lake, "intraday_history", symbol="A", start="2026-01-05"
    ).detail.isEmpty()


def test_price_dashboard_binds_parameters_and_prunes_partitions(lake, rows):
    bars = _bars(
        rows,
        "2026-01-01",
        *(
            (symbol, month(n), n)
            for symbol in ("O'R", "B")
            for n in (1, 13, 14, 15, 16)
        ),
    )
    run_gold(lake, "daily_prices", inputs={"bars": bars})
    dashboard = serving.price_history(
        lake.table(GOLD, "daily_prices").read(), "O'R", month(13), month(15)
    )
    assert [(row.row_no, row.close) for row in dashboard.detail.collect()] == [
        (1, 15),
        (2, 14),
    ]
    assert_rows(dashboard.chart, [(month(14), "O'R", 14), (month(15), "O'R", 15)])
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(dashboard.detail)


def test_indicator_dashboard_applies_date_range_to_both_symbols(rows):
    fact = rows(
        f"{SERIES_SCHEMA}, frequency string, geo string",
        *((s, month(n), n) for s in "ABC" for n in (1, 2, 3)),
    )
    dashboard = serving.compare_indicators(fact, "B", "A", month(1), month(2))
    assert_rows(dashboard.detail.select("row_no", "symbol"), [(1, "A"), (2, "B")])
    assert_rows(dashboard.chart, [(month(2), "A", 2), (month(2), "B", 2)])


def test_chart_averages_rows_with_same_date(rows):
    bars = _bars(rows, "2026-01-01", ("A", month(2), 1), ("A", month(2), 4))
    assert_rows(
        serving.price_history(bars, "A", month(1), month(2)).chart,
        [(month(2), "A", 2.5)],
    )


def test_scatter_dashboard_includes_full_panel_rows(rows):
    panel = rows(
        "date date, symbol string, market_return double, VIX double, CPI_US double",
        (month(2), "A", 1, 2, 3),
    )
    dashboard = serving.return_vs_indicator(panel, "A", month(1), month(2), "CPI_US")
    assert_rows(dashboard.detail, [(1, month(2), "A", 1, 2, 3)])
    assert_rows(dashboard.chart, [(1, month(2), "A", 3, 1)])
