"""Tests for socket frames, broker records, trades and candles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, greatest, least, lit

from marketloom.operators.candles import (
    CANDLE_FIELDS,
    build_candles,
    combine_candles,
    gap_filled_candles,
    multi_width_candles,
)
from marketloom.operators.messages import decode_records, encode_records, route_frames
from marketloom.operators.trades import clean_trades, unpack_trades
from tests.builders import TRADES_SCHEMA, trading_day_at, trade_message
from tests.compare import assert_rows

_TICKS = [
    ("10:00:00.100", 12, 1),
    ("10:00:00.900", 10, 2),
    ("10:02:00", 15, 3),
    ("10:04:59.100", 14, 4),
    ("10:04:59.900", 9, 5),
    ("10:05:00", 20, 6),
]


@pytest.fixture
def trades(rows):
    return rows(
        TRADES_SCHEMA,
        *(
            (trade_id, "A", trading_day_at(time), *price_and_volume)
            for trade_id, (time, *price_and_volume) in enumerate(_TICKS)
        )
    )


def test_trade_frame_is_encoded_decoded_and_parsed_into_typed_trade(rows):
    frame = trade_message(("A", "10:00:00.999", 2.5, 0.5)).decode()
    frames = rows(
        "frame string",
        (frame,),
        ('{"type":"ping"}',),
        ('{"type":"Trade"}',),
        (frame[:-1],),
        (None,),
    )
    records = encode_records(route_frames(frames), "live")
    assert_rows(records, [(1, "live", None, frame.encode())])
    messages = decode_records(records)
    assert_rows(
        unpack_trades(messages),
        [("A", 2.5, 0.5, trading_day_at("10:00:00"), None, "live", 2026, 1, 5, 10)],
    )
    assert_rows(
        unpack_trades(messages, whole_seconds=False).select("trade_timestamp"),
        [(trading_day_at("10:00:00.999"),)],
    )


def test_decode_records_preserves_prefixed_envelope_for_valid_and_malformed_values(
    rows,
):
    records = rows(
        "key string, value binary", ("k1", b'{"a":"A","b":"B"}'), ("k2", b"\xff")
    )
    decoded = decode_records(records, members="a string, b string")
    assert decoded.columns == ["_key", "_value", "a", "b"]
    assert_rows(decoded.drop("_value"), [("k1", "A", "B"), ("k2", None, None)])
    assert_rows(
        decode_records(records, "string").select("text"),
        [('{"a":"A","b":"B"}',), (None,)],
    )
    with pytest.raises(ValueError, match="avro"):
        decode_records(records, "avro")


@pytest.mark.parametrize("whole_seconds, first, last", [(True, 10, 14), (False, 12, 9)])
def test_same_second_trades_are_ordered_by_price_unless_subsecond_precision_is_kept(
    trades, whole_seconds, first, last
):
    assert_rows(
        build_candles(trades, whole_seconds=whole_seconds).select(
            "window_start", *CANDLE_FIELDS
        ),
        [
            (trading_day_at("10:00"), first, 15, 9, last, 15, 5),
            (trading_day_at("10:05"), 20, 20, 20, 20, 6, 1),
        ],
    )


def test_combined_partial_candles_match_full_aggregation(archive):
    trades = archive.read("trades")
    is_small = coalesce(col("volume") < 10, lit(True))
    partial_candles = build_candles(trades.where(is_small)).unionByName(
        build_candles(trades.where(~is_small))
    )
    expected_df = build_candles(trades.repartition(5))
    assert_rows(
        combine_candles(partial_candles).select(*expected_df.columns), expected_df
    )


def test_candle_totals_match_across_window_widths(archive):
    cleaned_trades = clean_trades(archive.read("trades"))
    candles = multi_width_candles(cleaned_trades, [2, 30, 1440])
    is_valid_ohlc = (least("open", "close") >= col("low")) & (
        greatest("open", "close") <= col("high")
    )
    totals = candles.groupBy("width_minutes").agg(
        F.sum("volume"), F.sum("trade_count"), every(is_valid_ohlc)
    )
    expected = cleaned_trades.agg(F.sum("volume"), count("*")).first()
    assert_rows(totals, [(width, *expected, True) for width in (2, 30, 1440)])
    with pytest.raises(ValueError, match="multiple"):
        multi_width_candles(cleaned_trades, [2, 5])


def test_empty_windows_are_gap_filled_only_within_same_day(rows):
    times = ["2026-01-04 23:41", "2026-01-04 23:52", "2026-01-05 00:07"]
    trades = rows(
        TRADES_SCHEMA, *((n, "A", time, n + 1, 1) for n, time in enumerate(times))
    )
    assert_rows(
        gap_filled_candles(trades).select("open", "close", "trade_count", "is_filled"),
        [(1, 1, 1, False), (1, 1, 0, True), (2, 2, 1, False), (3, 3, 1, False)],
    )
