"""Data quality checks for invalid and missing feed data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    make_date,
    map_entries,
    max_by,
    row_number,
    struct,
    when,
)

from marketloom.functions.dates import (
    hour_parts,
    month_label,
    month_number,
    month_start,
    parse_day,
    utc_date,
)
from marketloom.functions.nested import length_or_zero, parse_json_object, utf8_text
from marketloom.functions.numbers import parse_decimal, relative_change
from marketloom.operators.bars import PRICE_FIELDS
from marketloom.operators.cubes import cell_capacity, is_valid_cell
from marketloom.operators.documents import OBSERVATION_LIST_SCHEMA, has_body
from marketloom.operators.joins import join_lookup
from marketloom.operators.ordered import (
    BLOCK_ROWS,
    number_blocks,
    previous_row,
    with_running,
)
from marketloom.operators.series import series_window
from marketloom.operators.trades import clean_trades, filter_valid_trades
from marketloom.operators.versions import SERIES_KEY

UNREADABLE_STATUSES = ("blank", "invalid_json", "error")


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add a ``reasons`` array of failed validation rules, empty for valid bars. Nulls do not fail comparisons."""
    high, low = col("high"), col("low")
    rules = {
        "null_price": greatest(*map(isnull, PRICE_FIELDS)),
        "nonpositive_price": least(*PRICE_FIELDS) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest("open", "close") > high)
        | (least("open", "close") < low),
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
    }
    rule_results = array(
        *(
            when(is_violated, reason).otherwise("")
            for reason, is_violated in rules.items()
        )
    )
    return bars.withColumn("reasons", array_remove(rule_results, ""))


def validate_documents(lists: DataFrame, cubes: DataFrame) -> DataFrame:
    """Assign a ``status`` to each landed document and count its total and usable entries.

    The status is the first match among ``blank``, ``invalid_json``, ``error`` (the provider returned
    an error code), ``empty``, ``partial`` and ``ok``. ``body`` is retained only for the first three.
    """

    def is_valid_observation(element: Column) -> Column:
        return (
            parse_day(element["date"]).isNotNull()
            & parse_decimal(element["value"]).isNotNull()
        )

    def is_valid_cube_entry(entry: Column) -> Column:
        return is_valid_cell(
            entry["key"], entry["value"], cell_capacity(col("payload.size"))
        )

    cube_schema = "size array<bigint>, value map<string, double>, error_code bigint"
    return _validate_feed(
        lists,
        "list",
        OBSERVATION_LIST_SCHEMA,
        col("payload.observations"),
        is_valid_observation,
    ).unionByName(
        _validate_feed(
            cubes,
            "cube",
            cube_schema,
            map_entries("payload.value"),
            is_valid_cube_entry,
        )
    )


def _validate_feed(
    documents: DataFrame,
    feed: str,
    members: str,
    entries: Column,
    is_usable: Callable[[Column], Column],
) -> DataFrame:
    is_error = col("payload.error_code").isNotNull()
    data_entries = when(~is_error, entries)
    counts = {
        "entry_count": length_or_zero(data_entries),
        "usable_count": length_or_zero(F.filter(data_entries, is_usable)),
    }
    status = (
        when(~has_body(), "blank")
        .when(col("is_corrupt"), "invalid_json")
        .when(is_error, "error")
        .when(col("entry_count") == 0, "empty")
        .when(col("usable_count") < col("entry_count"), "partial")
        .otherwise("ok")
    )
    return (
        documents.select(
            "doc_id", "dataset", "body", parse_json_object(col("body"), members)
        )
        .withColumns({name: count.cast("bigint") for name, count in counts.items()})
        .withColumn("status", status)
        .withColumn("body", when(col("status").isin(*UNREADABLE_STATUSES), col("body")))
        .select(lit(feed).alias("feed"), "doc_id", "dataset", "status", *counts, "body")
    )


def audit_log(records: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Report the offset range and counts of replayed, missing and corrupt records per topic and partition."""
    partition_keys = ["topic", "msg_partition"]
    offsets = (
        records.select(
            *partition_keys,
            "msg_offset",
            parse_json_object(utf8_text(col("msg_value")), "")
        )
        .groupBy(*partition_keys, "msg_offset")
        .agg(
            (F.count("*") - 1).alias("replays"), F.max("is_corrupt").alias("is_corrupt")
        )
    )
    block = number_blocks("msg_offset", block_rows)
    with_previous = with_running(
        offsets,
        partition_keys,
        ["msg_offset"],
        block,
        {"before": previous_row("msg_offset")},
    )
    gap_size = coalesce(col("msg_offset") - col("before.msg_offset") - 1, lit(0))
    return with_previous.groupBy(*partition_keys).agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count("*").alias("message_count"),
        F.sum("replays").alias("replay_count"),
        count_if(gap_size > 0).alias("gap_count"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        count_if("is_corrupt").alias("unreadable_count"),
    )


def find_affected_partitions(trades: DataFrame) -> DataFrame:
    """List the hourly partitions affected per arrival date. ``is_backfill`` flags partitions from earlier days."""
    partition_cols = hour_parts("trade_timestamp")
    is_backfill = make_date("year", "month", "day") < col("arrival_date")
    return (
        trades.withColumns({"arrival_date": utc_date("received_at"), **partition_cols})
        .groupBy("arrival_date", *partition_cols)
        .agg(F.count("*").alias("row_count"))
        .withColumn("is_backfill", coalesce(is_backfill, lit(False)))
    )


def find_missing_months(indicators: DataFrame) -> DataFrame:
    """Return a backfill range for each gap between months that have a non-null value."""
    observed_months = indicators.where(col("value").isNotNull()).select(
        "symbol", month_start("date").alias("date")
    )
    return (
        observed_months.withColumn("before", lag("date").over(series_window()))
        .select(
            "symbol",
            month_label(add_months("before", 1)).alias("first_month"),
            month_label(add_months("date", -1)).alias("last_month"),
            (month_number("date") - month_number("before") - 1).alias("month_count"),
        )
        .where(col("month_count") > 0)
    )


def find_missing_trading_days(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the ranges of venue trading days missing between each instrument's non-null closes.

    A venue's trading days are the dates on which any of its instruments has a bar. Gaps are detected
    from the row numbers of those dates, which avoids a cross join of instruments and dates.
    """
    venues = instruments.where(col("venue").isNotNull()).select("symbol", "venue")
    venue_bars = bars.select(*SERIES_KEY, "close").join(venues, "symbol")
    venue_window = Window.partitionBy("venue").orderBy("date")
    calendar_cols = {
        "number": row_number().over(venue_window),
        "day_before": lag("date").over(venue_window),
        "day_after": lead("date").over(venue_window),
    }
    calendar = venue_bars.select("venue", "date").distinct().withColumns(calendar_cols)
    return (
        venue_bars.where(col("close").isNotNull())
        .join(calendar, ["venue", "date"])
        .select(
            "symbol",
            "venue",
            lag("day_after").over(series_window()).alias("first_date"),
            col("day_before").alias("last_date"),
            (col("number") - lag("number").over(series_window()) - 1).alias(
                "day_count"
            ),
        )
        .where(col("day_count") > 0)
    )


def reconcile(trades: DataFrame, bars: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reconcile the live feed's daily close and volume with the bars, for the dates the feed covers."""
    trade_date = utc_date("trade_timestamp").alias("date")
    daily_feed = (
        clean_trades(trades)
        .groupBy("symbol", trade_date)
        .agg(
            max_by("price", struct("trade_timestamp", "trade_id")).alias("feed_close"),
            F.sum("volume").alias("feed_volume"),
        )
    )
    covered_bars = join_lookup(
        bars,
        filter_valid_trades(trades).select(trade_date).distinct(),
        ["date"],
        "left_semi",
    ).select(
        *SERIES_KEY,
        col("close").alias("bar_close"),
        col("volume").alias("bar_volume"),
        lit(True).alias("bar")
    )
    status = (
        when(col("bar").isNull(), "trades_only")
        .when(col("feed_close").isNull(), "bar_only")
        .when(col("bar_close").isNull() | (col("bar_close") <= 0), "no_close")
        .when(F.abs(relative_change("feed_close", "bar_close")) > tolerance, "differs")
        .otherwise("agrees")
    )
    return (
        daily_feed.join(covered_bars, list(SERIES_KEY), "full")
        .withColumn("status", status)
        .drop("bar")
    )
