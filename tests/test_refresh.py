"""Tests for shuffle behavior during a fact table refresh."""

from marketloom.plans.refresh import merge_loads_and_refresh
from marketloom.sources.archive import SCHEMAS
from marketloom.sources.lakehouse import GOLD, SILVER
from marketloom.sources.tables import Table
from tests.builders import month
from tests.compare import assert_rows, get_physical_plan


def test_price_fact_refresh_shuffles_bars_once(lake, rows, monkeypatch):
    original_insert = Table._insert
    shuffle_counts = {}

    def insert_spy(table, df, *args):
        shuffle_counts[table.name] = get_physical_plan(df).count(") Exchange\n")
        original_insert(table, df, *args)

    monkeypatch.setattr(Table, "_insert", insert_spy)
    for load_id in (1, 2):
        bars = rows(
            SCHEMAS["daily_bars"],
            (load_id, "A", month(1), *[load_id] * 7, "2025-01-01"),
        )
        merge_loads_and_refresh(lake, bars, rows(SCHEMAS["indicator_values"]))
    silver = lake.table(SILVER, "prices", "daily_bars")
    fact = lake.table(GOLD, "daily_prices")
    assert (shuffle_counts[silver.name], shuffle_counts[fact.name]) == (1, 0)
    assert_rows(fact.read().select("symbol", "close"), [("A", 2)])
