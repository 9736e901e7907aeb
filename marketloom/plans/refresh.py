"""Incremental refresh of the batch facts: only data that a silver change can affect is rewritten.

Each step depends only on the changed rows and the stored tables, never on what an earlier step did. A
refresh is therefore idempotent and can be safely restarted after any step.
"""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from marketloom.operators.bars import standardize_bars
from marketloom.operators.facts import (
    PANEL_FACT_RULES,
    daily_prices,
    indicator_series,
    monthly_panel,
)
from marketloom.operators.joins import join_lookup
from marketloom.operators.versions import SERIES_KEY
from marketloom.plans.gold import fact_table, silver_indicators
from marketloom.plans.silver import merge_indicator_loads, merge_silver, silver_table
from marketloom.sources.lakehouse import Lakehouse
from marketloom.sources.tables import Table

# Value changes within this absolute tolerance do not update changed_run.
CHANGE_TOLERANCE = 1e-9


def merge_loads_and_refresh(
    lake: Lakehouse, bars: DataFrame, indicator_loads: DataFrame, run: int | None = None
) -> None:
    """Merge new price loads and typed indicator loads into silver, and propagate the changes to the panel."""
    changed_bars = standardize_bars(bars)
    merge_silver(lake, "prices", "daily_bars", changed_bars)
    merge_indicator_loads(lake, indicator_loads)
    refresh_facts(lake, changed_bars, indicator_loads, run=run)


def refresh_facts(
    lake: Lakehouse,
    changed_bars: DataFrame | None = None,
    changed_indicators: DataFrame | None = None,
    *,
    catalog: DataFrame | None = None,
    instruments: DataFrame | None = None,
    run: int | None = None,
    is_retraction: bool = False,
) -> None:
    """Refresh the price fact, the indicator fact and the panel from newly merged silver rows.

    Prices are rebuilt for the months of the changed bars, and indicators for the full history of the changed
    series, because each value is the baseline for later ones. With a ``run`` number, panel rows record the run
    that inserted them (``first_run``) and last changed them (``changed_run``). With ``is_retraction``, the changed
    rows are treated as retracted, and orphaned gold rows are deleted.
    """
    bars_table = silver_table(lake, "prices", "daily_bars")
    prices_table = fact_table(lake, "daily_prices")
    months = set() if changed_bars is None else bars_table.partitions_of(changed_bars)
    new_prices = daily_prices(bars_table.read_partitions(months), instruments)
    if is_retraction:
        prices_table.rewrite_partitions(months, new_prices)
    elif instruments is None:
        prices_table.copy_partitions(new_prices)
    else:
        prices_table.overwrite_partitions(new_prices, allow_empty=True)

    indicators_table = fact_table(lake, "indicator_series")
    if changed_indicators is not None:
        changed_symbols = changed_indicators.select("symbol").distinct()

        def filter_changed_series(series: DataFrame) -> DataFrame:
            return join_lookup(series, changed_symbols, ["symbol"], "left_semi")

        rebuilt_df = indicator_series(
            silver_indicators(lake, filter_changed_series), catalog, PANEL_FACT_RULES
        )
        indicators_table.declare(rebuilt_df.schema)
        if is_retraction:
            _delete_stale_rows(
                indicators_table,
                filter_changed_series(indicators_table.read()),
                rebuilt_df,
            )
        updates_df = rebuilt_df.subtract(
            filter_changed_series(indicators_table.read()).select(rebuilt_df.columns)
        )
        indicators_table.replace_groups(updates_df, SERIES_KEY)

    panel_table = fact_table(lake, "monthly_panel")
    refreshed_prices = prices_table.read_partitions(months)
    if is_retraction:
        _delete_stale_rows(
            panel_table,
            panel_table.read().where(_is_in_months(months)),
            monthly_panel(refreshed_prices, indicators_table.read()),
        )
    _refresh_panel(panel_table, refreshed_prices, months, indicators_table.read(), run)


def _delete_stale_rows(
    table: Table, affected_df: DataFrame, current_df: DataFrame
) -> None:
    table.delete_groups(
        affected_df.join(current_df, list(SERIES_KEY), "left_anti"), SERIES_KEY
    )


def _is_in_months(months: Collection[tuple]) -> Column:
    return (col("year") * 12 + col("month")).isin(
        [year * 12 + month for year, month in months]
    )


def _refresh_panel(
    panel_table: Table,
    new_prices: DataFrame,
    months: Collection[tuple],
    indicators: DataFrame,
    run: int | None,
) -> None:
    """Upsert new and changed panel rows. Closing prices outside ``months`` come from the panel, not from daily rows."""
    audit_cols = (
        {} if run is None else dict.fromkeys(["first_run", "changed_run"], lit(run))
    )
    panel_table.declare(
        monthly_panel(new_prices, indicators).withColumns(audit_cols).schema
    )
    existing_df = panel_table.read()
    close_cols = [*SERIES_KEY, "adj_close"]
    unaffected_df = existing_df.where(~_is_in_months(months))
    rebuilt_df = monthly_panel(
        unaffected_df.select(close_cols).union(new_prices.select(close_cols)),
        indicators,
    )
    value_cols = [name for name, dtype in rebuilt_df.dtypes if dtype == "double"]

    def has_changed(tolerance: float) -> Column:
        pairs = [(col(name), col("old")[name]) for name in value_cols]
        conditions = (
            coalesce(F.abs(new - old) > tolerance, ~new.eqNullSafe(old))
            for new, old in pairs
        )
        return reduce(or_, conditions, col("old").isNull())

    if audit_cols:
        audit_cols = {
            "first_run": coalesce("old.first_run", lit(run)),
            "changed_run": when(has_changed(CHANGE_TOLERANCE), run).otherwise(
                col("old.changed_run")
            ),
        }
    joined_df = rebuilt_df.join(
        existing_df.select(*SERIES_KEY, struct("*").alias("old")),
        list(SERIES_KEY),
        "left",
    )
    panel_table.replace_groups(
        joined_df.where(has_changed(0)).withColumns(audit_cols).drop("old"), SERIES_KEY
    )
