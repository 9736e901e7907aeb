"""Batch fact tables for the gold layer: daily prices, indicator series and the monthly panel."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, max_by, when

from marketloom.functions.dates import calendar_parts, month_start
from marketloom.functions.nested import lookup, quoted
from marketloom.operators.bars import BAR_FIELDS
from marketloom.operators.joins import join_by_month, join_lookup
from marketloom.operators.returns import monthly_returns
from marketloom.operators.series import tagged_union, yoy_where
from marketloom.operators.versions import SERIES_KEY, latest_per_key

INDICATOR_COLUMNS = ("symbol", "date", "value", "frequency", "geo")

# Monthly aggregation rule for each panel indicator, in column order.
PANEL_RULES = {
    "VIX": "mean",
    "US_10Y": "mean",
    "FED_FUNDS": "last",
    "CPI_US": "last",
    "HICP_EU": "last",
    "INDUSTRIAL_PRODUCTION_EU": "yoy",
    "BUSINESS_SENTIMENT_EU": "last",
}

# Transformations that the panel and dashboards expect for these series in the indicator fact table.
PANEL_FACT_RULES = dict.fromkeys(PANEL_RULES, "level") | {"CPI_US": "yoy"}


def daily_prices(bars: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """Build the price fact table: current bars with calendar parts, filtered to ``instruments`` if given."""
    if instruments is not None:
        bars = join_lookup(bars, instruments, ["symbol"], "left_semi")
    return bars.select(*SERIES_KEY, *BAR_FIELDS).withColumns(calendar_parts("date"))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union indicator tables and deduplicate by symbol and date; later arguments take precedence."""
    combined = tagged_union(feeds, range(len(feeds)), INDICATOR_COLUMNS, "_priority")
    return latest_per_key(combined, SERIES_KEY, ["_priority"]).drop("_priority")


def indicator_series(
    indicators: DataFrame,
    catalog: DataFrame | None = None,
    fixed_rules: Mapping[str, str] | None = None,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Build the indicator fact table from the current values of every series with a transformation rule.

    A rule in ``fixed_rules`` takes precedence over the catalog's ``fact_rule``. The ``yoy`` rule
    replaces an index with its percent change over twelve rows of the same ``geo``.
    With ``keep_unlisted``, series without a rule are also kept, as levels.
    """
    if catalog is None and not fixed_rules:
        raise ValueError("the indicator fact needs a catalogue or fixed rules")
    df = indicators.select(*INDICATOR_COLUMNS)
    rule = lookup(fixed_rules or {}, "symbol")
    is_included = lit(keep_unlisted) | col("symbol").isin(list(fixed_rules or {}))
    if catalog is not None:
        catalog_rules = catalog.select(
            "symbol", coalesce("fact_rule", lit("level")).alias("fact_rule")
        )
        df = df.join(catalog_rules, "symbol", "left")
        rule = coalesce(rule, "fact_rule")
        is_included = is_included | col("fact_rule").isNotNull()
    transformed = df.where(is_included).withColumn(
        "value", yoy_where(rule == "yoy", "geo")
    )
    return transformed.select(*INDICATOR_COLUMNS).withColumns(calendar_parts("date"))


def monthly_indicators(
    indicators: DataFrame, rules: Mapping[str, str] = PANEL_RULES
) -> DataFrame:
    """Pivot the indicator fact table to one row per month and one column per indicator, in a single pass.

    ``mean`` averages the month, ``last`` takes its latest value, and ``yoy`` takes the latest percent
    change over twelve rows, as column ``<symbol>_YOY``.
    """
    if not rules or set(rules.values()) - {"mean", "last", "yoy"}:
        raise ValueError(
            f"each indicator needs one of the rules mean, last and yoy: {dict(rules)}"
        )

    def build_aggregate(symbol: str, rule: str) -> Column:
        matches_symbol = col("symbol") == symbol
        if rule == "mean":
            return avg(when(matches_symbol, col("value"))).alias(symbol)
        latest = max_by("value", when(matches_symbol, col("observed")))
        return latest.alias(f"{symbol}_YOY" if rule == "yoy" else symbol)

    yoy_symbols = [symbol for symbol, rule in rules.items() if rule == "yoy"]
    return (
        indicators.where(col("symbol").isin(list(rules)))
        .select(
            "symbol",
            col("date").alias("observed"),
            yoy_where(col("symbol").isin(yoy_symbols)).alias("value"),
        )
        .groupBy(month_start("observed").alias("date"))
        .agg(*(build_aggregate(symbol, rule) for symbol, rule in rules.items()))
    )


def monthly_panel(
    prices: DataFrame, indicators: DataFrame, rules: Mapping[str, str] = PANEL_RULES
) -> DataFrame:
    """Join each instrument's month-end price and return with that month's indicators.

    An indicator is null for months without data; values are not forward-filled.
    """
    pivoted = monthly_indicators(indicators, rules)
    indicator_cols = [quoted(name) for name in pivoted.columns if name != "date"]
    return join_by_month(monthly_returns(prices), pivoted).select(
        "date", "symbol", "adj_close", "market_return", *indicator_cols, "year", "month"
    )
