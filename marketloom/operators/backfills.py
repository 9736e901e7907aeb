"""Validate a table of backfill requests and process them all in one job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exists,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from marketloom.functions.dates import month_label, month_start, parse_day, parse_month
from marketloom.functions.nested import length_or_zero
from marketloom.operators.joins import join_lookup
from marketloom.operators.versions import LOAD_ORDER, latest_per_key


def _is_non_empty(col_name: str) -> Column:
    return coalesce(col(col_name) != "", lit(False))


def _month_sequence(start: Column, end: Column) -> Column:
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def classify_month_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``status`` and its parsed ``first_month``, ``last_month`` and ``months``.

    ``conflict``, ``half_range``, ``bad_format`` and ``reversed`` are validation errors, checked in that order.
    ``range``, ``list`` and ``all`` are the valid request types.
    """
    has_start = _is_non_empty("start_date")
    has_end = _is_non_empty("end_date")
    has_list = length_or_zero("periods") > 0
    start = col("first_month")
    end = col("last_month")
    has_invalid_bound = has_start & (start.isNull() | end.isNull())
    has_invalid_period = has_list & exists("months", lambda month: month.isNull())
    status = (
        when(has_list & (has_start | has_end), "conflict")
        .when(has_start != has_end, "half_range")
        .when(has_invalid_bound | has_invalid_period, "bad_format")
        .when(start > end, "reversed")
        .when(has_start, "range")
        .when(has_list, "list")
        .otherwise("all")
    )
    parsed_cols = {
        "first_month": parse_month(col("start_date")),
        "last_month": parse_month(col("end_date")),
        "months": array_distinct(transform("periods", parse_month)),
    }
    return requests.withColumns(parsed_cols).withColumn("status", status)


def expand_month_requests(requests: DataFrame) -> DataFrame:
    """Explode range and list requests into one row per month (``period``); others get one row with a null period."""
    status = col("status")
    range_months = _month_sequence(col("first_month"), col("last_month"))
    months = when(status == "range", range_months).when(status == "list", col("months"))
    return (
        classify_month_requests(requests)
        .select("request_id", "symbol", "status", explode_outer(months).alias("month"))
        .select("request_id", "symbol", "status", month_label("month").alias("period"))
    )


def answer_month_requests(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the current values for each valid monthly request's symbol and selected months."""

    def build_date_range(first_month: Column, last_month: Column) -> Column:
        return struct(
            first_month.alias("first_day"), last_day(last_month).alias("last_day")
        )

    status = col("status")
    full_range = array(build_date_range(col("first_month"), col("last_month")))
    listed_ranges = transform("months", lambda month: build_date_range(month, month))
    date_ranges = classify_month_requests(requests).select(
        "request_id",
        "symbol",
        lit(False).alias("newest_only"),
        inline(
            when(status == "list", listed_ranges).when(
                status.isin("range", "all"), full_range
            )
        ),
    )
    return _range_join_by_month(date_ranges, loads, ["symbol"])


def answer_date_requests(requests: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the current values for each request's ``feed`` and symbol within its inclusive date range.

    A missing bound leaves the range open-ended; if both are missing, only the latest observation is returned.
    A request with a bound that is not a valid ``YYYY-MM-DD`` date returns no rows.
    """
    has_start = _is_non_empty("start_date")
    has_end = _is_non_empty("end_date")
    start = parse_day(col("start_date"))
    end = parse_day(col("end_date"))
    date_ranges = requests.where(
        (has_start == start.isNotNull()) & (has_end == end.isNotNull())
    ).select(
        "request_id",
        "feed",
        "symbol",
        (~has_start & ~has_end).alias("newest_only"),
        start.alias("first_day"),
        end.alias("last_day"),
    )
    return _range_join_by_month(date_ranges, loads, ["feed", "symbol"])


def _range_join_by_month(
    date_ranges: DataFrame, loads: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Run a range join as an equi-join on month.

    Each date range is clipped to its series' history and exploded into months. This limits the candidate rows
    to the requested months, and reduces skew by spreading a frequently requested symbol over one key per month.
    """
    series_bounds = loads.groupBy(*join_keys).agg(
        F.min("date").alias("oldest"), F.max("date").alias("newest")
    )
    clipped_bounds = {
        "first_day": when(col("newest_only"), col("newest")).otherwise(
            greatest("first_day", "oldest")
        ),
        "last_day": least("last_day", "newest"),
    }
    start, end = col("first_day"), col("last_day")
    request_months = (
        join_lookup(date_ranges, series_bounds, join_keys)
        .withColumns(clipped_bounds)
        .withColumn("_month", explode(when(start <= end, _month_sequence(start, end))))
    )
    latest_records = latest_per_key(loads, [*join_keys, "date"], LOAD_ORDER).withColumn(
        "_month", month_start("date")
    )
    # Force a sort-merge join: Spark estimates exploded rows by their pre-explode size and would otherwise broadcast them.
    return (
        request_months.hint("merge")
        .join(latest_records, [*join_keys, "_month"])
        .where(col("date").between(start, end))
        .select("request_id", "symbol", "date", "value")
    )
