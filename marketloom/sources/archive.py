"""Archive reader: a directory with one Parquet table, ``NAME.parquet``, per feed or manually maintained list."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.selection import FilterSpec, filter_by_spec
from marketloom.operators.versions import deduplicate_loads
from marketloom.sources.streams import StreamSource

SCHEMAS = {
    "trades": (
        "trade_id bigint, symbol string, price double, volume double, trade_timestamp timestamp, "
        "conditions array<string>, received_at timestamp, msg_partition int, msg_offset bigint"
    ),
    "trade_messages": (
        "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
        "msg_timestamp timestamp, timestamp_type int, headers array<struct<key: string, value: binary>>"
    ),
    "socket_frames": "frame_id bigint, received_at timestamp, frame string",
    "daily_bars": (
        "load_id bigint, symbol string, date date, adj_close double, close double, high double, low double, "
        "open double, volume bigint, dividend double, ingested_at timestamp"
    ),
    "observation_docs": "doc_id bigint, dataset string, landed_at timestamp, body string",
    "cube_docs": "doc_id bigint, dataset string, family string, landed_at timestamp, body string",
    "indicator_values": (
        "load_id bigint, symbol string, date date, value double, frequency string, geo string, "
        "realtime_start date, realtime_end date, ingested_at timestamp"
    ),
    "activity_values": (
        "load_id bigint, symbol string, date date, value double, geo string, concept string, ingested_at timestamp"
    ),
    "series_catalog": (
        "symbol string, feed string, dataset string, frequency string, geo string, concept string, "
        "fact_rule string, panel_rule string, dim_filter array<struct<dimension: string, code: string>>, "
        "title string"
    ),
    "instruments": (
        "symbol string, name string, kind string, venue string, currency string, sector string, "
        "peer_group string"
    ),
    "load_requests": (
        "request_id bigint, feed string, symbol string, start_date string, end_date string, "
        "periods array<string>, requested_at timestamp"
    ),
}

# Maps archive column names to their Kafka source equivalents.
_ENVELOPE_COLUMN_MAP = {
    "msg_key": "key",
    "msg_value": "value",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}


@dataclass(frozen=True)
class Archive:
    """Reads archive tables with their declared schemas. A table is a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def documents(self, name: str) -> DataFrame:
        """Read a table of JSON documents, repartitioning if needed for parallel parsing."""
        return self._for_all_cores(name, self.read(name))

    def current_bars(self) -> DataFrame:
        """Return the most recently loaded bar for each symbol and trading day."""
        return deduplicate_loads(self.read("daily_bars"))

    def current_indicators(self) -> DataFrame:
        """Return the most recently loaded value for each indicator and date."""
        return deduplicate_loads(self.read("indicator_values"))

    def source(
        self, name: str, adapt: Callable[[DataFrame], DataFrame] | None = None
    ) -> StreamSource:
        """Return a stream source that reads a table in place, in a single micro-batch."""
        # File streams require a directory or a glob. The braces form a glob that matches a file or a directory.
        return StreamSource(
            "parquet", f"{self.folder}/{{{name}.parquet}}", SCHEMAS[name], adapt=adapt
        )

    def document_source(
        self, name: str, where: FilterSpec | None = None
    ) -> StreamSource:
        """Return a stream source of a table's JSON documents that match the filter spec."""
        return self.source(
            name, lambda df: self._for_all_cores(name, filter_by_spec(df, where))
        )

    def broker_source(self) -> StreamSource:
        """Return the archived trade topic as a stream source with Kafka column names."""
        return self.source(
            "trade_messages", lambda df: df.withColumnsRenamed(_ENVELOPE_COLUMN_MAP)
        )

    def _for_all_cores(self, name: str, documents: DataFrame) -> DataFrame:
        """Repartition documents if their table has fewer files than there are cores.

        Documents compress so well that Spark's size-based file splits would produce too few parsing tasks.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            documents.repartition(num_cores, "doc_id")
            if len(self.read(name).inputFiles()) < num_cores
            else documents
        )
