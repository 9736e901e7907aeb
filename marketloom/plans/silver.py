"""Silver layer: one typed row per observation, bar, cube cell or trade."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import month_parts
from marketloom.operators.bars import standardize_bars
from marketloom.operators.cubes import PUBLICATION_COLUMNS, monthly_table, slice_series
from marketloom.operators.documents import enrich_series, explode_observations
from marketloom.operators.facts import INDICATOR_COLUMNS
from marketloom.operators.joins import join_lookup
from marketloom.operators.members import OTHER_MEMBERS, as_declared
from marketloom.operators.selection import FilterSpec
from marketloom.operators.trades import unpack_trades
from marketloom.operators.versions import (
    DOCUMENT_ORDER,
    LOAD_ORDER,
    SERIES_KEY,
    latest_per_key,
)
from marketloom.plans.bronze import get_feed, run_bronze
from marketloom.plans.evolving import run_evolving_bronze
from marketloom.session import cut_lineage
from marketloom.sources.lakehouse import BRONZE, SILVER, Lakehouse
from marketloom.sources.streams import StreamSource
from marketloom.sources.tables import Table
from marketloom.streaming.sinks import AVAILABLE_NOW, append_stream, start_foreach_batch

MONTH_PARTITION_COLUMNS = ("year", "month")
HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

TYPED_INDICATORS = ("indicators", "loads")

# The dimensions that, with the month, identify a cell in each family of cubes.
INFLATION_CODES = ("geo", "coicop", "unit")
SENTIMENT_CODES = ("geo", "indic", "s_adj")
PRODUCTION_CODES = ("indic_bt", "nace_r2", "s_adj", "unit", "geo")


@dataclass(frozen=True)
class SilverSpec:
    """Configuration for a dataset's bronze-to-silver transform.

    With ``keys``, rows are deduplicated to the latest per key by ``order``; the keys must determine
    the partition. Without keys, all rows are kept.
    """

    transform: Callable[..., DataFrame]
    keys: Sequence[str] = ()
    order: Sequence[str] = DOCUMENT_ORDER
    partition_by: Sequence[str] = MONTH_PARTITION_COLUMNS


@dataclass(frozen=True)
class DownstreamStep:
    """A callback that receives each transformed batch after it is merged. The batch is redelivered on failure."""

    name: str
    carry_on: Callable[[DataFrame], None]


def observation_rows(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return typed observations enriched with series catalog metadata."""
    return enrich_series(explode_observations(lists), catalog)


def cube_series_rows(cubes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Extract the catalog's series from cubes, with the same schema as observations."""
    return enrich_series(slice_series(cubes, catalog), catalog)


def inflation_rows(cubes: DataFrame) -> DataFrame:
    """Return inflation cells with code and label columns and a lowercase frequency."""
    labels = {"frequency": "freq"} | {f"{name}_label": name for name in INFLATION_CODES}
    cells = monthly_table(cubes, INFLATION_CODES, labels, PUBLICATION_COLUMNS)
    return cells.withColumn("frequency", lower("frequency"))


def sentiment_rows(cubes: DataFrame) -> DataFrame:
    """Return business sentiment cells with labels for the indicator and its seasonal adjustment."""
    labels = {
        "frequency": "freq",
        "geo_label": "geo",
        "indicator": "indic",
        "seasonal_adjustment": "s_adj",
    }
    return monthly_table(cubes, SENTIMENT_CODES, labels, PUBLICATION_COLUMNS)


def production_rows(cubes: DataFrame) -> DataFrame:
    """Return industrial production cells with their dimension codes."""
    return monthly_table(cubes, PRODUCTION_CODES, {}).withColumn(
        "frequency", lit("monthly")
    )


SILVER_SPECS = {
    ("list", "observations"): SilverSpec(observation_rows, SERIES_KEY),
    ("cube", "series"): SilverSpec(cube_series_rows, SERIES_KEY),
    ("cube", "inflation"): SilverSpec(
        inflation_rows, ("dataset", *INFLATION_CODES, "date")
    ),
    ("cube", "sentiment"): SilverSpec(
        sentiment_rows, ("dataset", *SENTIMENT_CODES, "date")
    ),
    ("cube", "production"): SilverSpec(
        production_rows, ("dataset", *PRODUCTION_CODES, "date")
    ),
    ("prices", "daily_bars"): SilverSpec(
        standardize_bars, SERIES_KEY, ("_ingested_at", "load_id")
    ),
    ("live", "trades"): SilverSpec(unpack_trades, partition_by=HOUR_PARTITION_COLUMNS),
}


def _get_silver_spec(feed: str, dataset: str) -> SilverSpec:
    if (feed, dataset) not in SILVER_SPECS:
        raise ValueError(
            f"dataset {dataset!r} of feed {feed!r} has no transform; pass a Refinement"
        )
    return SILVER_SPECS[feed, dataset]


def silver_table(
    lake: Lakehouse, feed: str, dataset: str, refinement: SilverSpec | None = None
) -> Table:
    """Return the silver table for a dataset."""
    return lake.table(
        SILVER,
        feed,
        dataset,
        partition_by=(refinement or _get_silver_spec(feed, dataset)).partition_by,
    )


def merge_silver(
    lake: Lakehouse,
    feed: str,
    dataset: str,
    updates_df: DataFrame,
    refinement: SilverSpec | None = None,
) -> None:
    """Upsert transformed rows into a dataset's silver table."""
    spec = refinement or _get_silver_spec(feed, dataset)
    silver_table(lake, feed, dataset, spec).upsert(updates_df, spec.keys, spec.order)


def merge_indicator_loads(lake: Lakehouse, loads: DataFrame) -> None:
    """Upsert indicator loads into their silver table. They arrive already typed, so they bypass bronze."""
    updates_df = loads.select(*INDICATOR_COLUMNS, *LOAD_ORDER).withColumns(
        month_parts("date")
    )
    lake.table(SILVER, *TYPED_INDICATORS, partition_by=MONTH_PARTITION_COLUMNS).upsert(
        updates_df, SERIES_KEY, LOAD_ORDER
    )


def run_silver(
    lake: Lakehouse,
    feed: str,
    dataset: str,
    *,
    where: FilterSpec | None = None,
    incremental: bool = False,
    downstream: DownstreamStep | None = None,
    refinement: SilverSpec | None = None,
    run_mode: str = AVAILABLE_NOW,
    **options: object,
) -> StreamingQuery | None:
    """Transform a dataset's bronze table, with a declared or inferred schema, into its silver table.

    A spec with keys does a full refresh by default. It can instead read part of bronze and upsert it into
    the affected partitions: the rows matching ``where`` or, if ``incremental``, those not yet processed by an
    incremental run for the same ``downstream`` step. A spec without keys always appends new rows.
    Runs are idempotent. Streaming runs use ``run_mode`` and return their query. ``options`` are passed to the transform.
    """
    spec = refinement or _get_silver_spec(feed, dataset)
    bronze = lake.table(BRONZE, feed, dataset)
    silver = silver_table(lake, feed, dataset, spec)

    def apply_transform(df: DataFrame) -> DataFrame:
        return spec.transform(_get_active_rows(lake, feed, dataset, df), **options)

    def merge_batch(batch_df: DataFrame, _batch_id: int | None = None) -> None:
        merge_silver(lake, feed, dataset, apply_transform(batch_df), spec)
        if downstream:
            downstream.carry_on(apply_transform(batch_df))

    if not spec.keys:
        return append_stream(
            apply_transform(bronze.stream(where)).hint("rebalance", *spec.partition_by),
            silver,
            run_mode,
        )
    if incremental:
        silver.declare(apply_transform(bronze.read()).schema)
        checkpoint_table = (
            lake.table(SILVER, feed, dataset, "for", downstream.name)
            if downstream
            else silver
        )
        return start_foreach_batch(
            bronze.stream(where), checkpoint_table, merge_batch, run_mode
        )
    if where:
        merge_batch(bronze.read(where))
    else:
        silver.overwrite_latest(apply_transform(bronze.read()), spec.keys, spec.order)
    return None


def refresh_dataset(
    lake: Lakehouse,
    feed: str,
    dataset: str,
    *,
    source: StreamSource | None = None,
    infer_schema: bool = False,
    refinement: SilverSpec | None = None,
    **silver_options: object,
) -> DataFrame:
    """Ingest a dataset's new data into bronze, call ``run_silver``, and return the silver table."""
    spec = refinement or _get_silver_spec(feed, dataset)
    (run_evolving_bronze if infer_schema else run_bronze)(
        lake, feed, dataset, source=source
    )
    run_silver(lake, feed, dataset, refinement=spec, **silver_options)
    return lake.table(SILVER, feed, dataset).read()


def retract(
    lake: Lakehouse,
    feed: str,
    dataset: str,
    retracted_ids: DataFrame,
    *,
    on_retract: Callable[[DataFrame], None] | None = None,
    refinement: SilverSpec | None = None,
    **options: object,
) -> None:
    """Retract from silver the bronze rows that match ``retracted_ids`` on ``load_id`` or ``doc_id``.

    Superseded versions are restored, and keys with no other version are deleted. Only partitions that still contain
    retracted rows are rewritten. Bronze is unchanged; the retraction is recorded so that later runs do not undo it.
    ``on_retract`` then receives the retracted rows, transformed from bronze so that a retry passes the same rows.
    """
    spec = refinement or _get_silver_spec(feed, dataset)
    silver = silver_table(lake, feed, dataset, spec)
    retractions = _retractions_table(lake, feed, dataset)
    retractions.upsert(retracted_ids, retracted_ids.columns, retracted_ids.columns)
    bronze_df = lake.table(BRONZE, feed, dataset).read()
    removed_df = cut_lineage(
        silver.read().join(retractions.read(), retracted_ids.columns, "left_semi")
    )
    if partitions := silver.partitions_of(removed_df):
        active_df = _get_active_rows(lake, feed, dataset, bronze_df)
        candidates_df = join_lookup(
            spec.transform(active_df, **options),
            removed_df.select(*spec.keys),
            spec.keys,
            "left_semi",
        )
        retained_df = silver.read_partitions(partitions).join(
            retractions.read(), retracted_ids.columns, "left_anti"
        )
        silver.rewrite_partitions(
            partitions,
            retained_df.unionByName(
                latest_per_key(candidates_df, spec.keys, spec.order)
            ),
        )
    if on_retract:
        retracted_df = _conform_to_feed_schema(feed, dataset, bronze_df).join(
            retracted_ids, retracted_ids.columns, "left_semi"
        )
        on_retract(spec.transform(retracted_df, **options))


def _retractions_table(lake: Lakehouse, feed: str, dataset: str) -> Table:
    return lake.table(SILVER, feed, dataset, "withdrawn")


def _conform_to_feed_schema(feed: str, dataset: str, bronze_df: DataFrame) -> DataFrame:
    return (
        as_declared(bronze_df, get_feed(feed, dataset).members)
        if OTHER_MEMBERS in bronze_df.columns
        else bronze_df
    )


def _get_active_rows(
    lake: Lakehouse, feed: str, dataset: str, bronze_df: DataFrame
) -> DataFrame:
    """Return bronze rows conformed to the feed's declared schema, excluding retracted rows."""
    bronze_df = _conform_to_feed_schema(feed, dataset, bronze_df)
    retractions = _retractions_table(lake, feed, dataset)
    return (
        bronze_df.join(retractions.read(), retractions.read().columns, "left_anti")
        if retractions.exists()
        else bronze_df
    )
