"""Forwarding of live feed frames to the message broker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import translate
from pyspark.sql.streaming import StreamingQuery

from marketloom.operators.messages import encode_records, route_frames
from marketloom.sources.lakehouse import Lakehouse, identifier
from marketloom.sources.landing import DATE_PARTITION_COLUMNS, date_partition_values
from marketloom.streaming.sinks import AVAILABLE_NOW, start_stream

TRADE_TOPIC = "market_trades"


def relay_frames(
    lake: Lakehouse,
    frames: DataFrame,
    sink_format: str,
    sink_options: Mapping[str, str],
    topic: str = TRADE_TOPIC,
    run_mode: str = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Publish trade frames as broker records and archive them in the landing zone, partitioned by arrival date.

    Any streaming sink is supported, such as ``kafka`` with bootstrap servers or ``parquet`` with a ``path``.
    Each sink has its own query and checkpoint, so an outage in one does not block the other.
    """
    trade_frames = route_frames(frames)
    record_writer = (
        encode_records(trade_frames, topic)
        .writeStream.format(sink_format)
        .options(**sink_options)
    )
    # Valid JSON only allows raw line breaks between tokens, so replacing them with spaces is safe.
    json_lines = trade_frames.withColumns(date_partition_values("received_at")).select(
        translate("frame", "\r\n", "  ").alias("frame"), *DATE_PARTITION_COLUMNS
    )
    landing_writer = (
        json_lines.writeStream.format("text")
        .partitionBy(*DATE_PARTITION_COLUMNS)
        .option("path", lake.landing("frames", topic))
    )
    query_names = {
        sink: f"{lake.name}_relay.{identifier(topic)}_{sink}"
        for sink in ("records", "copies")
    }
    return [
        start_stream(
            lake.spark, writer, name, f"{lake.landing()}/_checkpoints/{name}", run_mode
        )
        for name, writer in (
            (query_names["records"], record_writer),
            (query_names["copies"], landing_writer),
        )
    ]
