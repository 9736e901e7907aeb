"""Structured Streaming sources for files and Kafka topics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

FILE_FORMATS = ("json", "parquet", "text")
BROKER_FORMATS = ("kafka",)

_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class StreamSource:
    """Stream source configuration. File sources require ``path`` and ``schema``; Kafka has a fixed schema."""

    format: str
    path: str | None = None
    schema: StructType | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    adapt: Callable[[DataFrame], DataFrame] | None = None
    """Optional transform that prepares the stream for the job, such as by renaming columns."""

    def __post_init__(self) -> None:
        if self.format not in FILE_FORMATS + BROKER_FORMATS:
            raise ValueError(f"unknown source format {self.format!r}")
        if self.format in FILE_FORMATS and not (self.path and self.schema):
            raise ValueError(f"a {self.format} source needs a path and a schema")

    def stream(self, spark: SparkSession, *, name_files: bool = False) -> DataFrame:
        """Return a streaming DataFrame. For file sources, ``name_files`` adds a ``_source_file`` column."""
        reader = spark.readStream.format(self.format).options(**self.options)
        if self.format in BROKER_FORMATS:
            df = reader.load()
        else:
            df = reader.schema(self.schema).load(self.path)
            if name_files:
                df = df.withColumn("_source_file", col("_metadata.file_path"))
        return self.adapt(df) if self.adapt else df

    def new_files(self, spark: SparkSession) -> DataFrame:
        """Stream the ``path`` of each new file without reading its contents."""
        reader = spark.readStream.format("binaryFile").options(**self.options)
        return reader.schema(_BINARY_FILE).load(self.path).select("path")


def topic_source(
    bootstrap_servers: str, topic: str, options: Mapping[str, str] | None = None
) -> StreamSource:
    """Return a Kafka source that starts at the earliest offsets and includes headers. Pass credentials in ``options``."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    return StreamSource("kafka", options=defaults | dict(options or {}))
