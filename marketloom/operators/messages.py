"""Route live feed frames to the message broker and decode broker records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketloom.functions.nested import length_or_zero, parse_json_object, utf8_text

# Trade fields: conditions (c), price (p), symbol (s), epoch milliseconds (t) and volume (v).
TRADE_MESSAGE_SCHEMA = "type string, data array<struct<c: array<string>, p: double, s: string, t: bigint, v: double>>"

VALUE_FORMATS = ("json", "string")


def route_frames(frames: DataFrame, frame_type: str = "trade") -> DataFrame:
    """Keep frames that contain a single JSON object of the given type, adding ``trade_count``.

    Pings, other types and malformed frames are dropped without failing the stream.
    """
    parsed = frames.select(
        "*", parse_json_object(col("frame"), "type string, data array<string>")
    )
    return parsed.where(col("payload.type") == frame_type).select(
        *frames.columns, length_or_zero("payload.data").alias("trade_count")
    )


def encode_records(frames: DataFrame, topic: str) -> DataFrame:
    """Replace ``frame`` with the ``topic``, null ``key`` and UTF-8 ``value`` that a broker sink expects."""
    record_cols = {
        "topic": lit(topic),
        "key": lit(None).cast("binary"),
        "value": col("frame").cast("binary"),
    }
    return frames.withColumns(record_cols).drop("frame")


def decode_records(
    records: DataFrame, value_format: str = "json", members: str = TRADE_MESSAGE_SCHEMA
) -> DataFrame:
    """Prefix every envelope column with ``_`` and deserialize the record value.

    ``json`` adds one column per field of the ``members`` schema, all null unless the value is one UTF-8 JSON object.
    ``string`` adds the value as ``text``. No record is dropped, and ``_value`` keeps the raw bytes.
    """
    if value_format not in VALUE_FORMATS:
        raise ValueError(
            f"unsupported value format {value_format!r}; expected one of {VALUE_FORMATS}"
        )
    envelope = records.toDF(*(f"_{name}" for name in records.columns))
    text = utf8_text(col("_value"))
    if value_format == "string":
        return envelope.withColumn("text", text)
    return envelope.select("*", parse_json_object(text, members)).select(
        *envelope.columns, "payload.*"
    )
