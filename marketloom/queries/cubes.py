"""Queries that decode the archived statistical cubes without dataset-specific logic."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.cubes import (
    CUBE_SCHEMA,
    code_lists,
    flatten_cubes,
    slice_series,
)
from marketloom.operators.documents import parse_documents
from marketloom.operators.versions import DOCUMENT_ORDER, SERIES_KEY, latest_per_key
from marketloom.sources.archive import Archive


def _read_cubes(archive: Archive) -> DataFrame:
    return parse_documents(archive.documents("cube_docs"), CUBE_SCHEMA)


def decode_any_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten every cube to one row per value, with its coordinates on each of the cube's dimensions."""
    return flatten_cubes(_read_cubes(Archive(spark, folder)))


def slice_cube_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each catalog series from its cubes by dimension codes, keeping the latest document's value per key."""
    archive = Archive(spark, folder)
    versions = slice_series(_read_cubes(archive), archive.read("series_catalog"))
    return latest_per_key(versions, SERIES_KEY, DOCUMENT_ORDER).select(
        *SERIES_KEY, "value", "doc_id"
    )


def cube_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return a lookup table of all dimension codes received, with their current labels."""
    return code_lists(_read_cubes(Archive(spark, folder)))
