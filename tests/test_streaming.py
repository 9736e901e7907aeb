"""Tests for streaming jobs across restarts, replays and late-arriving data."""

import itertools
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, spark_partition_id

from marketloom.operators.candles import CANDLE_FIELDS, build_candles
from marketloom.session import session_settings
from marketloom.sources.archive import SCHEMAS
from marketloom.sources.lakehouse import GOLD
from marketloom.sources.landing import (
    DOCUMENT_FILE_SCHEMA,
    write_delivery,
    delivery_source,
)
from marketloom.streaming import upserts, windows
from marketloom.streaming.arrivals import (
    ARRIVAL_PARTITION_COLUMNS,
    append_distinct_trades,
    record_arrivals,
)
from marketloom.streaming.relay import TRADE_TOPIC, relay_frames
from marketloom.streaming.replay import compute_even_cutoffs, split_by_arrival
from marketloom.streaming.sinks import (
    ROCKSDB_STATE_CONF,
    append_stream,
    repartition_for_write,
    default_state_conf,
    start_foreach_batch,
)
from tests.builders import (
    RECEIVED_TRADES_SCHEMA,
    SERIES_LOADS_SCHEMA,
    trading_day_at,
    month,
    observation_list,
)
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def arrive(lake):
    """Return a function that writes a batch to a landing directory and returns a stream over it."""
    delivery_ids = itertools.count()

    def deliver_batch(batch):
        write_delivery(batch, lake.landing("inbox"), str(next(delivery_ids)))
        return delivery_source(lake.landing("inbox"), batch.schema).stream(lake.spark)

    return deliver_batch


@pytest.fixture
def trades(rows):
    """Return a factory for single-symbol, unit-volume trades from (id, time, price) tuples and an arrival time."""

    def make_trades(*ticks, arrival="12:00"):
        return rows(
            RECEIVED_TRADES_SCHEMA,
            *(
                (
                    trade_id,
                    "A",
                    time and trading_day_at(time),
                    price,
                    1,
                    trading_day_at(arrival),
                )
                for trade_id, time, price in ticks
            ),
        )

    return make_trades


@pytest.fixture
def table(lake):
    return lake.table(GOLD, "live")


@pytest.fixture
def seen(lake):
    return lake.table(GOLD, "seen", partition_by=ARRIVAL_PARTITION_COLUMNS)


def test_late_trades_are_counted_until_watermark_closes_window(arrive, trades, table):
    runs = [
        (["10:00", "10:04", "10:06"], []),
        (["10:01", "10:07"], [(trading_day_at("10:00"), 3)]),
        (
            ["10:02", "10:20"],
            [(trading_day_at("10:00"), 3), (trading_day_at("10:05"), 2)],
        ),
    ]
    for times, expected in runs:
        stream = arrive(trades(*((0, time, 1) for time in times)))
        query = append_stream(build_candles(stream, watermark="2 minutes"), table)
        assert_rows(table.read().select("window_start", "trade_count"), expected)
    assert (
        sum(
            progress.stateOperators[0].numRowsDroppedByWatermark
            for progress in query.recentProgress
        )
        == 1
    )


def test_deduplicates_across_restarts_without_dropping_late_trades(
    arrive, trades, seen
):
    initial_df = trades(
        (1, "00:01", 1), (1, "00:01", 1), (2, None, None), arrival="10:00"
    )
    late_df = initial_df.union(trades((4, "00:01", 1), arrival="10:30"))
    for batch in [initial_df, trades((3, "00:01", 1), arrival="15:00"), late_df]:
        query = append_distinct_trades(arrive(batch), seen)
    assert not query.lastProgress.stateOperators
    assert_rows(seen.read().select("trade_id"), [(1,), (2,), (3,), (4,)])


def test_deduplication_reads_only_hour_partitions_in_batch(trades, seen):
    record_arrivals(seen, trades((1, "00:01", 1), arrival="10:00"), 0)
    for path in Path(seen.path.removeprefix("file:")).rglob("part-*"):
        path.write_text("made up, and not Parquet")
    assert_rows(
        record_arrivals(seen, trades((2, "00:01", 1), arrival="11:00"), 1).select(
            "trade_id"
        ),
        [(2,)],
    )


def test_sliding_windows_stay_open_across_restart(arrive, trades, table):
    windows.append_sliding_vwap(
        arrive(trades((1, "10:01", 10), (1, "10:01", 10))), table
    )
    assert table.read().isEmpty()
    windows.append_sliding_vwap(
        arrive(trades((1, "10:01", 10), (2, "10:06", 20), (3, "10:12", 99))), table
    )
    expected = [(trading_day_at("10:05"), 1, 10), (trading_day_at("10:10"), 2, 15)]
    assert_rows(table.read().select("window_end", "trade_count", "vwap"), expected)


@pytest.mark.parametrize("state", [{}, ROCKSDB_STATE_CONF], ids=["heap", "disk"])
def test_burst_session_spans_restart_and_gap_of_exactly_one_minute(
    spark, arrive, trades, table, state
):
    with session_settings(spark, state):
        windows.append_trading_bursts(arrive(trades((1, "10:00", 1))), table)
    next_batch = trades((2, "10:01", 1), (3, "10:02:00.001", 1), (4, "10:05:00.001", 1))
    windows.append_trading_bursts(arrive(next_batch), table)
    assert_rows(
        table.read().select("first_trade", "last_trade", "trade_count"),
        [
            (trading_day_at("10:00"), trading_day_at("10:01"), 2),
            (trading_day_at("10:02:00.001"), trading_day_at("10:02:00.001"), 1),
        ],
    )


def test_default_state_conf_depends_on_master_and_respects_session_overrides():
    def get_defaults(master, conf):
        context = SimpleNamespace(master=master, defaultParallelism=4)
        return default_state_conf(SimpleNamespace(sparkContext=context, conf=conf))

    assert get_defaults("local[4]", {}) == {"spark.sql.shuffle.partitions": "4"}
    assert get_defaults("local[4]", {"spark.sql.shuffle.partitions": "9"}) == {}
    assert get_defaults("yarn", {}) == ROCKSDB_STATE_CONF


def test_complete_mode_aggregate_overwrites_table(arrive, trades, table):
    for expected in (1, 2):
        counts = arrive(trades((expected, "10:00", 1))).groupBy("symbol").count()
        start_foreach_batch(
            counts,
            table,
            lambda batch, _: table.overwrite(batch),
            output_mode="complete",
        )
        assert_rows(table.read(), [("A", expected)])


def test_merge_candles_is_idempotent_for_replayed_batches(lake, trades):
    table = lake.table(GOLD, "candles", partition_by=["day", "hour"])
    batches = [
        trades((1, "10:01", 5), (2, "11:00", 1)),
        trades((3, "10:00", 7), (4, "10:06", None)),
    ]
    for batch_id in (0, 0, 1, 1, 0):
        upserts.merge_candles(table, batches[batch_id], batch_id)
    assert_rows(
        table.read().select("window_start", *CANDLE_FIELDS),
        [
            (trading_day_at("10:00"), 7, 7, 5, 5, 2, 2),
            (trading_day_at("10:05"), None, None, None, None, 1, 1),
            (trading_day_at("11:00"), 1, 1, 1, 1, 1, 1),
        ],
    )


def test_failure_between_write_and_checkpoint_does_not_double_count(
    lake, arrive, trades, seen, monkeypatch
):
    table = lake.table(GOLD, "candles", partition_by=["day"])
    original_merge = upserts.merge_candles

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise RuntimeError("made-up crash before the checkpoint")

    upserts.maintain_candles(arrive(trades((1, "10:00", 1))), table, seen)
    stream = arrive(
        trades((1, "10:00", 1)).union(trades(*[(2, "10:01", 2)] * 50, arrival="10:30"))
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(upserts, "merge_candles", merge_then_fail)
        upserts.maintain_candles(stream, table, seen)
    assert upserts.maintain_candles(stream, table, seen).lastProgress.batchId == 1
    assert_rows(table.read().select("close", "trade_count"), [(2, 2)])


def test_older_trade_does_not_overwrite_last_price(lake, trades):
    table = lake.table(GOLD, "last", partition_by=["bucket"])
    newer_df = trades((1, "10:00:00.2", 5), (9, "11:00", 0))
    older_df = trades((2, "10:00:00.1", 6))
    for batch in (newer_df, older_df, newer_df):
        upserts.merge_last_prices(table, batch)
        assert_rows(table.read().select("trade_id", "price"), [(1, 5)])


def test_late_arriving_earlier_breach_replaces_alert(lake, rows, trades):
    table = lake.table(GOLD, "alerts", partition_by=["date"])
    closes = {"2025-06-01": 100, "2026-01-04": 0, "2026-01-05": 110}
    bars = rows(
        "symbol string, date date, close double",
        *(("A", *close) for close in closes.items()),
    )
    steps = [(trades((1, "09:00", 102)), []), (trades((2, "11:00", 110)), [(2, 10)])]
    steps += [
        (trades((3, "10:00", 95)), [(3, -5)]),
        (trades((2, "11:00", 110)), [(3, -5)]),
    ]
    for batch, expected_alerts in steps:
        upserts.merge_alerts(table, batch, upserts.close_ranges(bars))
        assert_rows(table.read().select("trade_id", "move_percent"), expected_alerts)


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_merged_indicators_are_independent_of_batch_order(lake, rows, order):
    table = lake.table(GOLD, "indicators", partition_by=["year"])
    load_dates = {1: "2025-01-01", 2: "2025-01-01", 3: "2025-06-02", 4: "2025-06-03"}
    upserts.seed_indicators(
        table,
        rows(
            SERIES_LOADS_SCHEMA,
            *(("A", month(n), 1, load_date, 1) for n, load_date in load_dates.items()),
        ),
    )
    documents = [
        (
            1,
            "A",
            "2025-06-01",
            observation_list(("2023-01-01", "9"), ("2023-05-01", "9")),
        ),
        (
            2,
            "A",
            "2025-06-02",
            observation_list(*((str(month(n)), str(n)) for n in range(1, 6))),
        ),
    ]
    for index in order:
        upserts.merge_observations(table, rows(DOCUMENT_FILE_SCHEMA, documents[index]))
    assert_rows(
        table.read().select("month", "value", "outcome"),
        [
            (1, 1, "confirmed"),
            (2, 2, "revised"),
            (3, 3, "revised"),
            (4, 1, "kept"),
            (5, 5, "inserted"),
        ],
    )


def test_single_revised_observation_rewrites_only_one_partition(lake, rows):
    table = lake.table(GOLD, "indicators", partition_by=["year", "month", "bucket"])
    observations = (
        (symbol, month(n), 1, "2025-01-01", 1) for symbol in "ABCDEF" for n in (1, 2)
    )
    upserts.seed_indicators(table, rows(SERIES_LOADS_SCHEMA, *observations))
    files_before = set(table.read().inputFiles())
    revision = observation_list(("2023-01-01", "9"))
    upserts.merge_observations(
        table, rows(DOCUMENT_FILE_SCHEMA, (1, "A", "2025-06-01", revision))
    )
    assert (
        len(files_before) > 4
        and len(files_before - set(table.read().inputFiles())) == 1
    )


def test_relay_forwards_and_lands_each_trade_frame_once(lake, rows, arrive):
    topic_path = lake.landing("topic")
    frame = '{"type":\r\n"trade","note":"a\\nb"}'
    batches = [
        [(1, "2026-01-08 23:59", frame), (2, "2026-01-08", '{"type":"ping"}')],
        [(3, "2026-01-09", frame)],
        [],
    ]
    for batch in batches:
        relay_frames(
            lake,
            arrive(rows(SCHEMAS["socket_frames"], *batch)),
            "parquet",
            {"path": topic_path},
        )
    assert_rows(
        lake.spark.read.parquet(topic_path).select("frame_id", "value"),
        [(1, frame.encode()), (3, frame.encode())],
    )
    landed_rows = (
        lake.spark.read.text(lake.landing("frames", TRADE_TOPIC))
        .orderBy("day")
        .collect()
    )
    assert [(row.day, json.loads(row.value)) for row in landed_rows] == [
        (8, json.loads(frame)),
        (9, json.loads(frame)),
    ]


def test_replay_delivers_every_row_once_in_order(rows):
    arrivals = rows(
        "n int, at timestamp", *((n, trading_day_at(f"10:00:0{n}")) for n in range(7))
    )
    batches = split_by_arrival(arrivals, "at", compute_even_cutoffs(arrivals, "at", 3))
    assert [[n for n, _ in collect_rows(batch)] for _, batch in batches] == [
        [0, 1],
        [2, 3],
        [4, 5, 6],
    ]
    assert compute_even_cutoffs(arrivals.limit(0), "at", 3) == []


def test_hot_partition_write_parallelism_scales_with_shuffle_partitions(spark, lake):
    single_hour_df = spark.range(1000).withColumn("hour", lit(9))
    table = lake.table(GOLD, "busy", partition_by=["hour"])
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_ids = set(
            repartition_for_write(single_hour_df, table)
            .select(spark_partition_id())
            .collect()
        )
    assert 4 < len(partition_ids) <= 8
