"""Revision tracking across loads and point-in-time views of the data."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    median,
    nullifzero,
    product,
    sequence,
    struct,
    when,
)

from marketloom.functions.dates import DAY, floor_time, utc_date
from marketloom.operators.bars import BAR_FIELDS
from marketloom.operators.facts import PANEL_RULES
from marketloom.operators.joins import join_lookup
from marketloom.operators.ordered import (
    BLOCK_ROWS,
    next_row,
    previous_row,
    running_sum,
    time_blocks,
    with_running,
)
from marketloom.operators.series import series_window
from marketloom.operators.versions import (
    LOAD_ORDER,
    SERIES_KEY,
    deduplicate_loads,
    latest_per_key,
)


def revision_history(loads: DataFrame, block_seconds: int = DAY) -> DataFrame:
    """Build an SCD Type 2 history of each observation, with each version valid from its ingestion until the next.

    A load with an unchanged value does not create a version. ``revision`` is the change from the previous version.
    """
    deduplicated = latest_per_key(
        loads, [*SERIES_KEY, "ingested_at"], ["load_id"]
    ).select(*SERIES_KEY, "value", col("ingested_at").alias("valid_from"))
    window_args = SERIES_KEY, ["valid_from"], floor_time("valid_from", block_seconds)
    with_previous = with_running(
        deduplicated, *window_args, {"before": previous_row("value")}
    )
    changes = with_previous.where(
        col("before").isNull() | ~col("value").eqNullSafe(col("before.value"))
    )
    return with_running(
        changes,
        *window_args,
        {"version": running_sum(lit(1)), "after": next_row("valid_from")},
    ).select(
        *SERIES_KEY,
        col("version").cast("int"),
        "value",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
        (col("value") - col("before.value")).alias("revision"),
    )


def restatements(
    loads: DataFrame, block_seconds: int = DAY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Count new, restated and unchanged bars per price load and symbol, and report the earliest affected date."""
    bars = loads.select(*SERIES_KEY, *LOAD_ORDER, *BAR_FIELDS).distinct()
    block = time_blocks(loads, SERIES_KEY, LOAD_ORDER, block_seconds, block_rows)
    with_previous = with_running(
        bars, SERIES_KEY, LOAD_ORDER, block, {"before": previous_row(*BAR_FIELDS)}
    )
    is_new = col("before").isNull()
    is_unchanged = col("before").eqNullSafe(struct(*BAR_FIELDS))
    return with_previous.groupBy("load_id", "symbol").agg(
        count_if(is_new).alias("new_count"),
        count_if(~is_new & ~is_unchanged).alias("restated_count"),
        count_if(is_unchanged).alias("unchanged_count"),
        F.min(when(~is_unchanged, col("date"))).alias("rebuild_from"),
    )


def rebase_adjusted_closes(loads: DataFrame) -> DataFrame:
    """Rebase each symbol's adjusted closes to the dividend basis of its latest bar, regardless of download date.

    Adjustment factors (``adj_close / close``) are relative to the load date, so only their ratios are comparable
    across loads. Each date is chain-linked to the next using the latest load with a factor for both
    (``link_load_id``), or a ratio of 1 if there is none. The rebased factor is the cumulative product of these
    ratios, working backwards from the last date's factor.
    """
    factor = when(
        (col("adj_close") > 0) & (col("close") > 0), col("adj_close") / col("close")
    )
    bars = loads.select(
        *SERIES_KEY, *LOAD_ORDER, "close", "adj_close", factor.alias("factor")
    ).distinct()
    latest_bars = (
        deduplicate_loads(bars)
        .dropna(subset="factor")
        .withColumn("next_date", lead("date").over(series_window()))
    )

    factors = bars.dropna(subset="factor")
    current_factors = join_lookup(
        factors, latest_bars.select(*SERIES_KEY, "next_date"), SERIES_KEY
    )
    next_factors = factors.select(
        "load_id",
        "symbol",
        col("date").alias("next_date"),
        col("factor").alias("next_factor"),
    )
    link = struct(*LOAD_ORDER, (col("factor") / col("next_factor")).alias("ratio"))
    links = (
        current_factors.join(next_factors, ["load_id", "symbol", "next_date"])
        .groupBy(*SERIES_KEY)
        .agg(F.max(link).alias("link"))
    )

    multiplier = when(col("next_date").isNull(), col("factor")).otherwise(
        coalesce("link.ratio", lit(1.0))
    )
    rebased_factor = (
        product(multiplier)
        .over(Window.partitionBy("symbol").orderBy(desc("date")))
        .alias("rebased_factor")
    )
    return (
        latest_bars.join(links, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            "close",
            "adj_close",
            col("link.load_id").alias("link_load_id"),
            rebased_factor,
        )
        .withColumn("rebased_close", col("close") * col("rebased_factor"))
    )


def first_releases(loads: DataFrame) -> DataFrame:
    """Return ``released_on``, ``first_value`` and the current value of each observation that was ever non-null."""
    version = struct(*LOAD_ORDER, "value")
    return (
        loads.groupBy(*SERIES_KEY)
        .agg(
            F.min(when(col("value").isNotNull(), version)).alias("first"),
            F.max(version).alias("last"),
        )
        .where(col("first").isNotNull())
        .select(
            *SERIES_KEY,
            utc_date("first.ingested_at").alias("released_on"),
            col("first.value").alias("first_value"),
            "last.value",
        )
    )


def revision_summary(loads: DataFrame) -> DataFrame:
    """Summarise how many observations in each series were revised since first release, and by how much.

    The means exclude withdrawn observations, so ``mean_revision`` measures first-release bias.
    """
    revision = col("value") - col("first_value")
    return (
        first_releases(loads)
        .groupBy("symbol")
        .agg(
            count("*").alias("figure_count"),
            count_if(revision != 0).alias("revised_count"),
            count_if(col("value").isNull()).alias("withdrawn_count"),
            avg(revision).alias("mean_revision"),
            avg(F.abs(revision)).alias("mean_absolute_revision"),
        )
    )


def release_schedule(loads: DataFrame) -> DataFrame:
    """Estimate each series' next release date from the median number of days between past releases.

    ``days_overdue`` is measured as of the latest load date across all series and helps detect stale
    feeds. It is null for a series with a single release.
    """
    as_of_date = lit(last_load_day(loads))
    gap_days = datediff(
        "released_on",
        lag("released_on").over(Window.partitionBy("symbol").orderBy("released_on")),
    )
    due_date = date_add("last_release", "usual_gap_days")
    return (
        first_releases(loads)
        .withColumn("gap", nullifzero(gap_days))
        .groupBy("symbol")
        .agg(
            F.max("released_on").alias("last_release"),
            ceil(median("gap")).cast("int").alias("usual_gap_days"),
        )
        .withColumns(
            {
                "next_release": due_date,
                "days_overdue": datediff(greatest(as_of_date, due_date), due_date),
            }
        )
    )


def last_load_day(loads: DataFrame) -> dt.date | None:
    """Return the latest UTC ingestion date."""
    return loads.agg(F.max(utc_date("ingested_at"))).first()[0]


def daily_versions(loads: DataFrame) -> DataFrame:
    """Return each observation's end-of-day value per ``known_on``, the later of its date and its ingestion date."""
    dated_loads = loads.withColumn(
        "known_on", greatest("date", utc_date("ingested_at"))
    )
    return latest_per_key(dated_loads, [*SERIES_KEY, "known_on"], LOAD_ORDER).select(
        *SERIES_KEY, "known_on", "value"
    )


def latest_known_values(versions: DataFrame) -> DataFrame:
    """Return each symbol's latest known observation as of each date (``since``) on which it may change.

    ``latest`` is a struct with the observation's date and value, computed as a running maximum over versions in the
    order they became known. A withdrawal must fall back to an older observation, so the few versions that are later
    withdrawn are excluded from the running maximum and exploded over only the days on which they were valid.
    """
    observation_window = Window.partitionBy(*SERIES_KEY)
    withdrawn_on = F.max(when(col("value").isNull(), col("known_on"))).over(
        observation_window
    )
    has_value = col("value").isNotNull()
    never_withdrawn = col("lasts")
    flagged_versions = versions.withColumns(
        {
            "lasts": coalesce(withdrawn_on < col("known_on"), lit(True)),
            "stood_until": date_sub(
                lead("known_on").over(observation_window.orderBy("known_on")), 1
            ),
        }
    )
    effective_dates = sequence(
        "known_on",
        when(has_value & ~never_withdrawn, col("stood_until")).otherwise(
            col("known_on")
        ),
    )
    version = when(has_value, struct("date", "known_on", "value"))
    events = (
        flagged_versions.withColumn("since", explode(effective_dates))
        .groupBy("symbol", "since")
        .agg(
            F.max(when(never_withdrawn, version)).alias("lasting"),
            F.max(when(~never_withdrawn, version)).alias("passing"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("since")
    return events.select(
        "symbol",
        "since",
        greatest(F.max("lasting").over(symbol_window), "passing").alias("latest"),
    )


def point_in_time_panel(
    bars: DataFrame, loads: DataFrame, symbols: Sequence[str] = tuple(PANEL_RULES)
) -> DataFrame:
    """Join each daily price to the indicator values known by the end of that day, avoiding look-ahead bias.

    The as-of lookup runs once per distinct bar date, regardless of the observations' date range.
    """
    changes = latest_known_values(
        daily_versions(loads.where(col("symbol").isin(list(symbols))))
    )
    lookup_keys = (
        bars.select(col("date").alias("since"))
        .distinct()
        .withColumn("symbol", explode(lit(list(symbols))))
    )
    last_change = last("change", ignorenulls=True).over(
        Window.partitionBy("symbol").orderBy("since")
    )
    daily_indicators = (
        changes.select("symbol", "since", struct("latest.value").alias("change"))
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("value", last_change["value"])
        .where(col("change").isNull())
        .groupBy(col("since").alias("date"))
        .agg(
            *(
                F.max(when(col("symbol") == name, col("value"))).alias(name)
                for name in symbols
            )
        )
    )
    return join_lookup(
        bars.select(*SERIES_KEY, "adj_close"), daily_indicators, ["date"], "left"
    )
