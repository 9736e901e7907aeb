"""Nowcasts of unpublished monthly values, using the data available as of each day.

The models are bridge equations. Every series, daily or monthly, is aggregated to point-in-time monthly
means, so a daily series provides a signal for the current month and a revision takes effect only once it
has arrived. For each target concept, two ridge models are trained across all regions: one for the next
release, and one for all longer horizons, which are too rare to model separately.

There is one example per series, day and unpublished month. Examples are stored and shuffled only as *spans*: date
ranges from ``since`` to ``through`` in which nothing changes. The task that consumes them explodes them into days.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    explode_outer,
    greatest,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    nullifzero,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.analytics.revisions import (
    daily_versions,
    last_load_day,
    latest_known_values,
)
from marketloom.functions.dates import as_date, month_number, month_start
from marketloom.functions.numbers import clamp
from marketloom.models.forecasts import MAX_STEP
from marketloom.models.linear import fit_ridge, prediction
from marketloom.operators.versions import LOAD_ORDER, SERIES_KEY, latest_per_key
from marketloom.session import cut_lineage, session_settings, store_columns
from marketloom.sizing import (
    estimate_slice_count,
    estimate_task_count,
    limit_scan_partition_size,
)

TARGET_CONCEPTS = ("production", "inflation")
SIGNAL_CONCEPTS = ("volatility", "bond_yield", "policy_rate", "sentiment", "employment")
GAUGE_CONCEPTS = (
    "power_use",
    "road_freight",
    "shelf_prices",
    "grocery_prices",
    "shop_visits",
)

# Each month yields about thirty near-duplicate examples, so the penalty is scaled accordingly.
_RIDGE_PENALTY = 100.0

# The covariances of a dozen features exceed Spark's default field limit for whole-stage code generation.
_WIDE_AGGREGATE_CONF = {"spark.sql.codegen.maxFields": "400"}


def _version_delta(column: str) -> Column:
    """Return the change to a running ``total`` and ``count`` when a version replaces the previous one."""
    value = col(column)
    previous = lag(column).over(Window.partitionBy(*SERIES_KEY).orderBy("known_on"))
    return struct(
        (zeroifnull(value) - zeroifnull(previous)).alias("total"),
        (value.isNotNull().cast("int") - previous.isNotNull().cast("int")).alias(
            "count"
        ),
    )


def _point_in_time_means(
    deltas: DataFrame, keys: Sequence[str], filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean of the rows matching each named filter, per key and as of each ``known_on`` date.

    Each row contributes its ``difference``, so running sums give the mean of the versions current on that date.
    """
    running_window = Window.partitionBy(*keys).orderBy("known_on")

    def cumsum(field: str, condition: Column) -> Column:
        return F.sum(F.sum(when(condition, col("difference")[field]))).over(
            running_window
        )

    means = (
        try_divide(cumsum("total", cond), cumsum("count", cond)).alias(name)
        for name, cond in filters.items()
    )
    return deltas.groupBy(*keys, "known_on").agg(*means)


def monthly_vintages(versions: DataFrame) -> DataFrame:
    """Return a vintage of each month's mean (``level``) and month-over-month ``change`` whenever either is updated.

    No version is known before its date, so updates to the base month up to the start of a month form one vintage.
    """
    shifted = (
        versions.withColumn("difference", _version_delta("value"))
        .withColumn("shift", explode(lit([0, 1])))
        .withColumn("date", add_months(month_start("date"), "shift"))
        .withColumn("known_on", greatest("known_on", "date"))
    )
    means = _point_in_time_means(
        shifted, SERIES_KEY, {"level": col("shift") == 0, "base": col("shift") == 1}
    )
    return means.select(
        *SERIES_KEY, "known_on", "level", (col("level") - col("base")).alias("change")
    )


def _scale_and_clamp(change: Column) -> Column:
    return clamp(change / col("scale"), MAX_STEP)


def _scaled_vintages(
    loads: DataFrame, metadata: DataFrame, test_from: dt.date
) -> DataFrame:
    """Build vintages for the series in ``metadata``, with their ``scale`` and the ``difference`` in the monthly step.

    Everything is computed per series, so the loads are shuffled only once.
    """
    num_partitions = estimate_task_count(loads.sparkSession, loads.count())
    series = (
        metadata.repartition(num_partitions, "symbol").distinct().hint("shuffle_hash")
    )
    by_series = loads.select(*SERIES_KEY, *LOAD_ORDER, "value").repartition(
        num_partitions, "symbol"
    )
    replaced_on = lead("known_on").over(
        Window.partitionBy(*SERIES_KEY).orderBy("known_on")
    )
    is_current_at_cutoff = (col("known_on") < test_from) & coalesce(
        replaced_on >= test_from, lit(True)
    )
    return (
        monthly_vintages(
            daily_versions(by_series.join(series.select("symbol"), "symbol"))
        )
        .withColumn("learnt_change", when(is_current_at_cutoff, col("change")))
        .withColumn(
            "scale",
            nullifzero(avg(F.abs("learnt_change")).over(Window.partitionBy("symbol"))),
        )
        .withColumn("step", _scale_and_clamp(col("change")))
        .withColumn("difference", _version_delta("step"))
        .join(series, "symbol")
        .drop("learnt_change", "step")
    )


def _filter_relevant_vintages(
    vintages: DataFrame, targets: Sequence[str], signals: Sequence[str]
) -> DataFrame:
    """Keep ``level`` and ``change`` for targets, and non-zero ``difference`` values for signals."""
    is_target = col("concept").isin(list(targets))
    is_signal_update = col("concept").isin(list(signals)) & (
        (col("difference.total") != 0) | (col("difference.count") != 0)
    )
    masks = {"level": is_target, "change": is_target, "difference": is_signal_update}
    return vintages.where(is_target | is_signal_update).withColumns(
        {name: when(masks[name], col(name)) for name in masks}
    )


def _outcomes(vintages: DataFrame, test_from: dt.date) -> DataFrame:
    """Return each month's latest level as ``actual``, and its last level known before ``test_from``."""
    before_test = when(col("known_on") < test_from, col("known_on"))
    return vintages.groupBy(*SERIES_KEY).agg(
        max_by("level", "known_on").alias("actual"),
        max_by("level", before_test).alias("learnt_level"),
    )


def _clip_spans(
    spans: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Clip spans to the inclusive range ``start`` to ``end``. A null bound on a span or the range is open-ended."""
    since = greatest("since", lit(start).cast("date"))
    through = least("through", lit(end).cast("date"))
    return spans.where(coalesce(since <= through, lit(True))).withColumns(
        {"since": since, "through": through}
    )


def _unpublished_month_spans(vintages: DataFrame, end: dt.date | None) -> DataFrame:
    """Return spans up to ``end`` in which a series' month is unpublished, with the last published level and change."""
    published_value = when(
        col("level").isNotNull(), struct(col("level").alias("previous"), "change")
    )
    replaced_on = lead("since").over(Window.partitionBy("symbol").orderBy("since"))
    months_behind = month_number("through") - month_number("latest.date")
    return (
        latest_known_values(
            vintages.select(*SERIES_KEY, "known_on", published_value.alias("value"))
        )
        .withColumn("through", least(date_sub(replaced_on, 1), lit(end).cast("date")))
        .where((col("since") <= col("through")) & (months_behind >= 1))
        .withColumn("horizon", explode(sequence(lit(1), months_behind)))
        .withColumn("date", add_months("latest.date", "horizon"))
        .select(
            "symbol",
            greatest("since", "date").alias("since"),
            "through",
            "date",
            "horizon",
            "latest.value.*",
        )
    )


def _target_spans(
    vintages: DataFrame, metadata: DataFrame, test_from: dt.date, end: dt.date | None
) -> DataFrame:
    """Return the spans of the targets' unpublished months, joined with series metadata and outcomes."""
    by_series = vintages.repartition(
        estimate_task_count(vintages.sparkSession, vintages.count()), "symbol"
    )
    # Spark estimates the size of exploded rows from their pre-explode size; the hints prevent a broadcast join.
    series = (
        vintages.select("symbol", "scale")
        .distinct()
        .join(metadata, "symbol")
        .hint("shuffle_hash")
    )
    outcomes = _outcomes(by_series, test_from).hint("shuffle_hash")
    return (
        _unpublished_month_spans(by_series, end)
        .join(series, "symbol")
        .join(outcomes, list(SERIES_KEY), "left")
    )


def _regional_steps(vintages: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Return spans covering all dates for each region and month, with each signal's point-in-time step."""
    num_partitions = estimate_task_count(vintages.sparkSession, vintages.count())
    filters = {name: col("concept") == name for name in signals}
    vintage_window = Window.partitionBy("geo", "date").orderBy("known_on")
    is_first = lag("known_on").over(vintage_window).isNull()
    is_known = col("is_known")
    return (
        _point_in_time_means(
            vintages.repartition(num_partitions, "geo", "date"),
            ["geo", "date"],
            filters,
        )
        .withColumns(
            {"is_first": is_first, "replaced_on": lead("known_on").over(vintage_window)}
        )
        .withColumn(
            "is_known",
            explode(when(col("is_first"), lit([False, True])).otherwise(lit([True]))),
        )
        .select(
            "geo",
            "date",
            when(is_known, col("known_on")).alias("since"),
            date_sub(
                when(is_known, col("replaced_on")).otherwise(col("known_on")), 1
            ).alias("through"),
            *(when(is_known, col(name)).alias(name) for name in signals),
        )
    )


def _join_signal_steps(
    spans: DataFrame, steps: DataFrame, signals: Sequence[str]
) -> DataFrame:
    """Join ``signals`` to the target spans by region and month, splitting spans wherever a step changes.

    Spans and steps are co-partitioned by region, so steps are shuffled once rather than once per series. Only
    regions with too many days for one task are salted by series, with the steps replicated to each ``slice``.
    """
    join_keys = ["geo", "slice"]
    total_days = F.sum(datediff("through", "since") + 1)
    num_partitions = estimate_task_count(
        spans.sparkSession, spans.agg(zeroifnull(total_days)).first()[0] + steps.count()
    )
    # Safe to broadcast: there are fewer skewed regions than tasks.
    skewed_regions = broadcast(
        spans.groupBy("geo")
        .agg(estimate_slice_count(total_days).alias("slices"))
        .where(col("slices") > 1)
    )
    num_slices = coalesce("slices", lit(1))

    def repartition_with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_regions, "geo", "left")
            .withColumn("slice", salt)
            .drop("slices")
            .repartition(num_partitions, *join_keys)
        )

    timelines = (
        repartition_with_salt(steps, explode(sequence(lit(0), num_slices - 1)))
        .groupBy(*join_keys, "date")
        .agg(collect_list(struct("since", "through", *signals)).alias("steps"))
        .groupBy(*join_keys)
        .agg(map_from_entries(collect_list(struct("date", "steps"))).alias("months"))
    )
    since = greatest("since", "known.since")
    through = least("through", "known.through")
    return (
        repartition_with_salt(spans, pmod(xxhash64("symbol"), num_slices))
        .join(timelines.hint("shuffle_hash"), join_keys, "left")
        .withColumn("known", explode_outer(col("months")[col("date")]))
        .where(since <= through)
        .withColumns(
            {"since": since, "through": through}
            | {name: col("known")[name] for name in signals}
        )
        .drop("months", "known")
    )


def _build_examples(
    spans: DataFrame, steps: DataFrame, signals: Sequence[str]
) -> DataFrame:
    """Build one row per series, ``day`` and unpublished month, with the features and the training label ``move``."""
    horizon_window = Window.partitionBy("geo", "slice", "symbol", "day").orderBy(
        "horizon"
    )
    features = {"step": zeroifnull(_scale_and_clamp(col("change")))}
    features |= {name: zeroifnull(F.sum(name).over(horizon_window)) for name in signals}
    label = _scale_and_clamp(
        (col("learnt_level") - col("previous")) / col("horizon")
    ) * col("horizon")
    return (
        _join_signal_steps(spans, steps, signals)
        .withColumn("day", explode(sequence("since", "through")))
        .withColumns(features | {"move": label, "is_next": col("horizon") == 1})
    )


def nowcast(
    loads: DataFrame,
    catalog: DataFrame,
    test_from: str | dt.date,
    targets: Sequence[str] = TARGET_CONCEPTS,
    signals: Sequence[str] = SIGNAL_CONCEPTS,
    stale_after: int = 4,
) -> DataFrame:
    """Forecast each target series' unpublished months for every ``as_of`` date from ``test_from`` to the last load.

    Forecasts cover the months after the last published value, ``previous``, up to the current month; ``horizon``
    numbers them. A series more than ``stale_after`` months behind is flagged ``is_stale`` and may be discontinued.
    The features are the series' own last step and the cumulative step of each regional signal since then.
    ``actual`` is the value published later, if any, and ``scale`` is the series' mean absolute step. A series
    with no change before the test period carries its last value forward. Except for ``actual``, a row uses only
    data available on its ``as_of`` date.
    """
    test_from = as_date(test_from)
    is_relevant = col("geo").isNotNull() & col("concept").isin([*targets, *signals])
    metadata = catalog.where(is_relevant).select("symbol", "geo", "concept")
    with limit_scan_partition_size(loads.sparkSession):
        vintages = store_columns(
            _filter_relevant_vintages(
                _scaled_vintages(loads, metadata, test_from), targets, signals
            )
        )
        target_vintages = vintages.where(col("concept").isin(list(targets)))
        spans = store_columns(
            _target_spans(target_vintages, metadata, test_from, last_load_day(loads))
        )
        steps = store_columns(
            _regional_steps(vintages.where(col("difference").isNotNull()), signals)
        )

    def build_examples_between(start: dt.date | None, end: dt.date | None) -> DataFrame:
        return _build_examples(
            _clip_spans(spans, start, end), _clip_spans(steps, start, end), signals
        )

    features = ["step", *signals]
    model_key = ["concept", "is_next"]
    with limit_scan_partition_size(loads.sparkSession), session_settings(
        loads.sparkSession, _WIDE_AGGREGATE_CONF
    ):
        training_examples = build_examples_between(
            None, test_from - dt.timedelta(days=1)
        )
        models = cut_lineage(
            fit_ridge(training_examples, features, "move", model_key, _RIDGE_PENALTY)
        )
    months_behind = month_number("day") - month_number("date") + col("horizon")
    # Safe to broadcast: there are at most two models per target concept.
    return (
        build_examples_between(test_from, None)
        .join(broadcast(models), model_key, "left")
        .select(
            "geo",
            "concept",
            "symbol",
            col("day").alias("as_of"),
            "date",
            "horizon",
            (months_behind > stale_after).alias("is_stale"),
            "previous",
            (col("previous") + zeroifnull("scale") * prediction(features)).alias(
                "forecast"
            ),
            "actual",
            "scale",
        )
    )


def nowcast_with_gauges(
    loads: DataFrame, catalog: DataFrame, gauges: DataFrame, test_from: str | dt.date
) -> DataFrame:
    """Run ``nowcast`` with daily regional activity gauges as additional signals. Gauge rows carry their own region."""
    valid_gauges = gauges.dropna(subset=["geo", "concept"])
    latest_gauges = latest_per_key(valid_gauges, ["symbol"], [*LOAD_ORDER, "date"])
    # Checkpoint first, or Spark would push the join below the ranking and shuffle every reading for it.
    with limit_scan_partition_size(gauges.sparkSession):
        gauge_catalog = cut_lineage(latest_gauges.select("symbol", "geo", "concept"))
    full_catalog = gauge_catalog.join(catalog, "symbol", "left_anti").union(
        catalog.select(gauge_catalog.columns)
    )
    columns = [*SERIES_KEY, *LOAD_ORDER, "value"]
    all_loads = loads.select(columns).union(gauges.select(columns))
    return nowcast(
        all_loads,
        cut_lineage(full_catalog),
        test_from,
        signals=[*SIGNAL_CONCEPTS, *GAUGE_CONCEPTS],
    )
