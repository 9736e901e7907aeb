"""Daily price bars: header cleaning, price adjustment and resampling."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_divide,
)

from marketloom.functions.dates import calendar_parts
from marketloom.operators.selection import require_columns

PRICE_FIELDS = ("adj_close", "close", "high", "low", "open")
BAR_FIELDS = (*PRICE_FIELDS, "volume")
BAR_PERIODS = ("week", "month", "quarter")

# Matches a multi-level header as flattened by DataFrame libraries, e.g. ('Adj Close', 'QVXA').
_NESTED_HEADER_PATTERN = re.compile(r"""\((['"])(?P<field>.*?)\1,.*\)""", re.DOTALL)


def clean_headers(df: DataFrame) -> DataFrame:
    """Keep the first level of each header and replace spaces with underscores, preserving case."""
    names = []
    for header in df.columns:
        nested_match = _NESTED_HEADER_PATTERN.fullmatch(header)
        names.append(
            (nested_match["field"] if nested_match else header).replace(" ", "_")
        )
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"headers are not distinct once cleaned: {df.columns}")
    return df.toDF(*names)


def standardize_bars(loads: DataFrame) -> DataFrame:
    """Lowercase the column names of price loads and add calendar columns, leaving numeric values unchanged.

    ``_ingested_at`` is set to the load's ingestion time, which together with ``load_id`` orders restatements.
    """
    renamed = loads.toDF(*(name.lower() for name in clean_headers(loads).columns))
    require_columns(
        renamed, ["symbol", "date", *BAR_FIELDS, "load_id", "ingested_at"], "price"
    )
    return renamed.select(
        "symbol",
        col("date").cast("date"),
        *BAR_FIELDS,
        "load_id",
        col("ingested_at").alias("_ingested_at"),
        *(["_source_file"] if "_source_file" in renamed.columns else []),
    ).withColumns(calendar_parts("date"))


def adjust_bars(
    bars: DataFrame, fields: Sequence[str] = ("open", "high", "low")
) -> DataFrame:
    """Add the adjustment ``factor`` (``adj_close / close``) and ``adj_<field>`` for each price field."""
    factor = try_divide("adj_close", "close")
    return bars.withColumns(
        {"factor": factor, **{f"adj_{name}": col(name) * factor for name in fields}}
    )


def resample_bars(bars: DataFrame, periods: Sequence[str] = BAR_PERIODS) -> DataFrame:
    """Resample current bars with a non-null close to weeks (starting Monday), months, quarters or years."""
    invalid_periods = set(periods) - {*BAR_PERIODS, "year"}
    if invalid_periods or not periods:
        raise ValueError(
            f"periods must be among week, month, quarter and year, not {list(periods)}"
        )
    period_starts = [
        struct(lit(p).alias("period"), trunc("date", p).alias("period_start"))
        for p in periods
    ]
    return (
        bars.where(col("close").isNotNull())
        .select("symbol", "date", *BAR_FIELDS, inline(array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            max_by("adj_close", "date").alias("adj_close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
    )
