"""Parse JSON documents from the landing zone and flatten observation lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when

from marketloom.functions.dates import calendar_parts, parse_day
from marketloom.functions.nested import parse_json_object
from marketloom.functions.numbers import parse_decimal
from marketloom.operators.joins import join_lookup

# Observation values arrive as strings, with placeholders for missing values.
OBSERVATION_LIST_SCHEMA = (
    "observations array<struct<date: string, value: string, realtime_start: string, realtime_end: string>>, "
    "error_code bigint"
)

LINEAGE_COLUMNS = ("_ingested_at", "_source_file")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns present in ``df``, for transforms to pass through."""
    return [name for name in LINEAGE_COLUMNS if name in df.columns]


def has_body() -> Column:
    """Check that a document's ``body`` is neither null nor empty."""
    return col("body").isNotNull() & (col("body") != "")


def parse_documents(documents: DataFrame, members: str) -> DataFrame:
    """Replace ``body`` with the parsed fields of the ``members`` schema and an ``is_corrupt`` flag.

    Corrupt documents are kept, with null fields and their raw text in ``_corrupt_body``.
    """
    other_cols = [name for name in documents.columns if name != "body"]
    return documents.select("*", parse_json_object(col("body"), members)).select(
        *other_cols,
        "is_corrupt",
        "payload.*",
        when(col("is_corrupt"), col("body")).alias("_corrupt_body"),
    )


def explode_observations(documents: DataFrame) -> DataFrame:
    """Explode parsed observation lists into one typed row per observation with a valid date.

    Placeholder values become null and their rows are kept, so that a withdrawn value can supersede an
    older one. ``landed_at``, ``doc_id`` and ``position`` determine which version is the latest.
    """
    passthrough_cols = ["landed_at", "doc_id", *get_lineage_columns(documents)]
    element = col("element")
    return (
        documents.select(
            "dataset",
            *passthrough_cols,
            posexplode("observations").alias("position", "element"),
        )
        .select(
            col("dataset").alias("symbol"),
            parse_day(element["date"]).alias("date"),
            parse_decimal(element["value"]).alias("value"),
            parse_day(element["realtime_start"]).alias("realtime_start"),
            parse_day(element["realtime_end"]).alias("realtime_end"),
            "position",
            *passthrough_cols,
        )
        .where(col("date").isNotNull())
    )


def enrich_series(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add calendar parts and the catalog's ``frequency`` and ``geo`` (null for symbols not in the catalog)."""
    # Use a shuffle hash join to avoid sorting the much larger exploded side.
    series_metadata = catalog.select("symbol", "frequency", "geo").hint("shuffle_hash")
    return join_lookup(series, series_metadata, ["symbol"], "left").withColumns(
        calendar_parts("date")
    )
