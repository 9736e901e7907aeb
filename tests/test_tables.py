"""Tests for catalog tables, the lakehouse layout and the shared checkpoint directory."""

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from marketloom import sizing
from marketloom.session import session_settings, shared_folder
from marketloom.sources.lakehouse import GOLD, LAYERS, SILVER, identifier
from marketloom.sources.tables import EmptyBatchError, MissingTableError, Table
from marketloom.streaming.sinks import append_stream
from tests.compare import assert_rows, get_physical_plan

_SCHEMA = "key string, version int, y string, m int"
_STORED_ROWS = [
    ("a", 1, "2020", 1),
    ("b", 1, "2020", 1),
    ("c", 1, "2021", None),
    ("d", 1, "O'R", 3),
    ("e", 1, None, None),
]


@pytest.fixture
def table(lake, rows):
    table = lake.table(SILVER, "feed", "items", partition_by=["y", "m"])
    table.append(rows(_SCHEMA, *_STORED_ROWS))
    return table


def _list_partition_files(table, partition=""):
    return {path for path in table.read().inputFiles() if partition in path}


def test_append_evolves_schema_without_rewriting_existing_files(
    spark, rows, tmp_path, lake
):
    table = Table(
        spark,
        f"{lake.name}_own.items",
        str(tmp_path / "it's here"),
        ["y"],
        options={"compression": "gzip"},
    )
    table.append(rows("n bigint, y int", (1, 2020)))
    files_before = _list_partition_files(table)
    table.append(rows("y int, extra string, n int", (2020, "x", 2)))
    table.append(rows("y int", (2021,)))
    assert_rows(
        spark.table(table.name), [(1, None, 2020), (2, "x", 2020), (None, None, 2021)]
    )
    assert files_before < _list_partition_files(table)
    assert len(list(Path(table.path).rglob("*.gz.parquet"))) == 3


def test_overwrites_only_batch_partitions_including_null_keys(table, rows):
    untouched_files = _list_partition_files(table, "y=2020")
    batch = [
        ("x", 2, "2021", None),
        ("y", 2, "O'R", 3),
        ("z", 2, None, None),
        ("n", 2, "2022", 1),
    ]
    table.overwrite_partitions(rows(_SCHEMA, *batch))
    assert_rows(table.read(), _STORED_ROWS[:2] + batch)
    assert _list_partition_files(table, "y=2020") == untouched_files


def test_invalid_batches_are_rejected_and_leave_table_unchanged(table, rows):
    with pytest.raises(EmptyBatchError):
        table.overwrite_partitions(rows(_SCHEMA))
    with pytest.raises(ValueError, match="unknown partition columns: m"):
        table.overwrite_partitions(rows("key string, y string", ("x", "2020")))
    with pytest.raises(ValueError, match="is partitioned by"):
        replace(table, partition_by=["y"]).overwrite_partitions(
            rows(_SCHEMA, *_STORED_ROWS)
        )
    assert_rows(table.read(), _STORED_ROWS)


def test_rejects_mismatched_location_or_directory_with_unrelated_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of any table")
    with pytest.raises(ValueError, match="lies at"):
        replace(table, path=str(tmp_path)).overwrite(table.read())
    with pytest.raises(ValueError, match="lies at"):
        replace(table, path=str(tmp_path)).read()
    with pytest.raises(ValueError, match="do not belong"):
        replace(table, path=str(tmp_path), name=f"{table.name}_new").overwrite(
            table.read()
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_rejects_mixing_streaming_and_batch_writes(lake, table):
    target_table = lake.table(GOLD, "copy")
    append_stream(table.stream(), target_table)
    with pytest.raises(ValueError, match="both by a stream and by batches"):
        target_table.append(table.read())
    with pytest.raises(ValueError, match="both by a stream and by batches"):
        append_stream(target_table.stream(), table)


def test_full_overwrite_replaces_all_rows(table, rows):
    with session_settings(
        table.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.overwrite(table.read({"key": "a"}))
    assert_rows(table.read(), _STORED_ROWS[:1])
    table.overwrite(rows(_SCHEMA))
    assert_rows(table.read(), [])


@pytest.mark.parametrize(
    "write", [Table.append, Table.overwrite, Table.overwrite_partitions]
)
def test_failed_write_leaves_table_unchanged(table, write):
    failing_expr = when(col("key") == "d", raise_error("made-up failure")).otherwise(2)
    with pytest.raises(Exception, match="made-up failure"):
        write(table, table.read().withColumn("version", failing_expr))
    assert_rows(table.read(), _STORED_ROWS)


def test_upsert_inserts_and_updates_without_rewriting_other_partitions(table, rows):
    untouched_files = _list_partition_files(table, "y=2021")
    batch = rows(
        _SCHEMA,
        ("a", 2, "2020", 1),
        ("b", 0, "2020", 1),
        ("e", 2, None, None),
        ("f", 1, "2022", 1),
    )
    for _ in range(2):
        table.upsert(batch, ["key"], ["version"])
        assert_rows(
            table.read().select("key", "version"), zip("abcdef", [2, 1, 1, 1, 2, 1])
        )
    assert _list_partition_files(table, "y=2021") == untouched_files


def test_upsert_splits_large_partitions_into_multiple_files(spark, table, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    batch = spark.range(998).selectExpr(
        "string(id % 499) as key", "int(id) as version", "'2020' as y", "1 as m"
    )
    table.upsert(batch, ["key"], ["version"])
    assert_rows(
        table.read(),
        [*_STORED_ROWS, *((str(n), n + 499, "2020", 1) for n in range(499))],
    )
    assert len(_list_partition_files(table, "y=2020")) == 10


def test_replace_groups_preserves_other_rows_in_partition(table, rows):
    table.replace_groups(
        rows(_SCHEMA, ("a", 7, "2020", 1), ("a", 8, "2020", 1)), ["key"]
    )
    table.replace_groups(rows(_SCHEMA), ["key"])
    assert_rows(
        table.read(), [("a", 7, "2020", 1), ("a", 8, "2020", 1), *_STORED_ROWS[1:]]
    )


def test_upsert_supports_unpartitioned_table(lake, rows):
    table = lake.table(GOLD, "flat")
    table.upsert(rows(_SCHEMA, ("a", 1), ("b", 1)), ["key"], ["version"])
    table.upsert(rows(_SCHEMA, ("a", 2)), ["key"], ["version"])
    assert_rows(table.read().select("key", "version"), [("a", 2), ("b", 1)])


def test_table_is_recovered_after_catalog_entry_is_dropped(lake, rows):
    table = lake.table(SILVER, "codes", partition_by=["code", "batch"])
    table.append(rows("n int, code string, batch bigint", (1, "007", 1)))
    table.append(
        rows("n int, extra string, code string, batch bigint", (2, "x", "008", 2))
    )
    schema = table.read().schema
    lake.spark.sql(f"DROP TABLE {table.name}")
    recovered_df = lake.read(table.name)
    assert recovered_df.schema == schema
    assert_rows(recovered_df, [(1, None, "007", 1), (2, "x", "008", 2)])


def test_reads_table_by_full_name_or_parts_as_batch_or_stream(lake, table):
    filters = {"y": ["2020", "2021"], "m": None}
    name_parts = {"layer": SILVER, "feed": "feed", "dataset": "items"}
    assert_rows(lake.read(table.name, where=filters), _STORED_ROWS[2:3])
    assert_rows(lake.read(**name_parts, where=filters), _STORED_ROWS[2:3])
    target_table = lake.table(GOLD, "copy")
    append_stream(lake.read(**name_parts, where=filters, streaming=True), target_table)
    assert_rows(target_table.read(), _STORED_ROWS[2:3])


@pytest.mark.parametrize(
    "naming",
    [{}, {"layer": SILVER, "feed": "feed"}, {"table": "a.b", "dataset": "items"}],
)
def test_read_rejects_incomplete_or_ambiguous_table_name(lake, naming):
    with pytest.raises(ValueError, match="either in full or by layer"):
        lake.read(**naming)


def test_missing_table_or_unknown_layer_raises(lake):
    with pytest.raises(MissingTableError, match="feed_absent"):
        lake.read(layer=SILVER, feed="feed", dataset="absent")
    with pytest.raises(ValueError, match="platinum"):
        lake.table("platinum", "items")


def test_create_namespaces_is_idempotent(lake):
    lake.create_namespaces()
    lake.create_namespaces()
    assert all(
        lake.spark.catalog.databaseExists(lake.namespace(layer)) for layer in LAYERS
    )


def test_names_differing_in_case_or_punctuation_get_distinct_identifiers():
    names = ["vix", "VIX", "^VIX", "_vix", "a.b", "a_b", "../a_b"]
    assert len({identifier(name) for name in names}) == len(names)
    assert all(
        identifier(name).isidentifier() and not identifier(name).startswith("_")
        for name in names
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_session_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "2",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with session_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "2"]
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_overlapping_session_settings_can_exit_in_any_order(spark):
    key = "spark.sql.files.minPartitionNum"
    first = session_settings(spark, {key: "2"})
    second = session_settings(spark, {key: "3"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key, None) is None


def test_write_registers_only_affected_partitions(table, rows):
    Path(table.path.removeprefix("file:"), "y=stray", "m=1").mkdir(parents=True)
    table.upsert(rows(_SCHEMA, ("f", 1, "2022", 1)), ["key"], ["version"])
    registered_partitions = [
        row[0] for row in table.spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    ]
    assert (
        "y=2022/m=1" in registered_partitions
        and "y=stray/m=1" not in registered_partitions
    )


def test_read_partitions_uses_partition_pruning(table):
    selected_df = table.read_partitions(
        {("2021", None), ("O'R", 3), (None, None), ("2020", 2)}
    )
    assert_rows(selected_df, _STORED_ROWS[2:])
    assert re.search(
        r"PartitionFilters: .*y#\d+ = 2021",
        get_physical_plan(table.read_partitions({("2021", 1)})),
    )
    assert table.read_partitions(set()).isEmpty()


def test_rewrite_permanently_clears_partitions_without_replacement_rows(table, rows):
    with pytest.raises(ValueError, match="null key"):
        table.rewrite_partitions({(None, None)}, rows(_SCHEMA, _STORED_ROWS[0]))
    table.rewrite_partitions({("2020", 1), ("O'R", 3)}, rows(_SCHEMA, _STORED_ROWS[1]))
    table.spark.sql(f"DROP TABLE {table.name}")
    assert_rows(table.read(), [*_STORED_ROWS[1:3], _STORED_ROWS[4]])


def test_format_and_options_are_passed_through_without_fallback(lake, rows):
    table = replace(lake, format="orc", options={"compression": "zlib"}).table(
        GOLD, "items", partition_by=["y", "m"]
    )
    for row in _STORED_ROWS[1:3]:
        table.upsert(rows(_SCHEMA, row), ["key"], ["version"])
    assert table.stored_format() == "orc"
    assert [path.endswith(".zlib.orc") for path in _list_partition_files(table)] == [
        True,
        True,
    ]
    invalid_format_table = replace(lake, format="madeup").table(GOLD, "other")
    with pytest.raises(Exception, match="madeup"):
        invalid_format_table.append(rows(_SCHEMA, *_STORED_ROWS))
    assert not invalid_format_table.exists()
