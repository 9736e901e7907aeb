"""Shared fixtures for the Spark session, sample archive, DataFrame factory and lakehouse."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from marketloom.session import build_session
from marketloom.sources.archive import SCHEMAS, Archive
from marketloom.sources.lakehouse import Lakehouse
from tests.awkward import EDGE_CASE_ROWS
from tests.builders import arrow_table

# Use a half-hour UTC offset to expose results that depend on the session time zone.
SESSION_ZONE = "America/St_Johns"
SAMPLE_SCALE = "sf0.001"


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default=SAMPLE_SCALE,
        help="folder in TEST_DATA_DIR that archive tests start from",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": SESSION_ZONE,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The remaining settings only reduce overhead across hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archive(
    spark: SparkSession,
    pytestconfig: pytest.Config,
    tmp_path_factory: pytest.TempPathFactory,
) -> Archive:
    """Return a copy of the sample archive with a file of edge-case rows added to each table."""
    sample_dir = Path(
        os.environ["TEST_DATA_DIR"], pytestconfig.getoption("--scale", SAMPLE_SCALE)
    )
    archive_dir = tmp_path_factory.mktemp("archive")
    for name, schema in SCHEMAS.items():
        table_dir = archive_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(
            pq.read_table(sample_dir / table_dir.name), table_dir / "sample.parquet"
        )
        pq.write_table(
            arrow_table(schema, EDGE_CASE_ROWS[name]), table_dir / "awkward.parquet"
        )
    return Archive(spark, str(archive_dir))


@pytest.fixture(scope="session")
def rows(spark: SparkSession) -> Callable[..., DataFrame]:
    """Build a DataFrame from a DDL schema and tuples. Dates and UTC timestamps may be ISO strings."""
    return lambda schema, *values: spark.createDataFrame(arrow_table(schema, values))


@pytest.fixture
def lake(spark: SparkSession) -> Iterator[Lakehouse]:
    yield Lakehouse.scratch(spark)
    for query in spark.streams.active:
        query.stop()
