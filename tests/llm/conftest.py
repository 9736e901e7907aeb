"""Fixtures for the sample corpus with edge-case rows and for building small document DataFrames."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.llm.corpus import SCHEMAS
from marketloom.session import session_settings
from tests.builders import arrow_table
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_CORPUS_ROWS


@pytest.fixture(scope="session")
def corpus(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return the path to a copy of the sample corpus with a file of edge-case rows added to each table."""
    sample_dir = Path(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--scale", "sf0.001")
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        table_dir = corpus_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            pq.read_table(sample_dir / table_dir.name), table_dir / "sample.parquet"
        )
        pq.write_table(
            arrow_table(schema, EDGE_CASE_CORPUS_ROWS[name]), table_dir / "odd.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def documents(rows: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Build documents from (doc_id, text, lang), adding columns whose names collide with operator columns."""
    extra_columns = {name: lit("mine") for name in CLASHING_NAMES}
    return lambda *values: rows(SCHEMAS["documents"], *values).withColumns(
        extra_columns
    )


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and shrink Arrow batches to simulate how a large dataset is split."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        yield
