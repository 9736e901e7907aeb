"""Tests for the command-line interface."""

import pytest

from marketloom import cli
from marketloom.operators.selection import Between
from marketloom.sources.lakehouse import GOLD
from tests.compare import assert_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_layer_jobs_run_end_to_end(lake, archive, capsys):
    lake_args = ["--root", lake.root, "--name", lake.name]
    bars_path = f"{archive.folder}/daily_bars.parquet/awkward.parquet"
    cli.main(
        [
            "land",
            "prices",
            "daily_bars",
            *lake_args,
            "--input",
            bars_path,
            "--delivery",
            "first",
        ]
    )
    cli.main(["bronze", "prices", "daily_bars", *lake_args, "--infer-schema"])
    cli.main(["silver", "prices", "daily_bars", *lake_args])
    instruments_path = f"{archive.folder}/instruments.parquet"
    cli.main(
        [
            "gold",
            "daily_prices",
            *lake_args,
            "--instruments",
            instruments_path,
            "--where",
            '{"date": {"start": "2026-01-02"}}',
        ]
    )
    assert_rows(lake.table(GOLD, "daily_prices").read().select("day"), [(2,), (3,)])
    dashboard_options = '{"symbol": "FLAT", "start": "2026-01-02", "end": "2026-01-31"}'
    cli.main(["dashboard", "price_history", *lake_args, "--options", dashboard_options])
    assert "|  FLAT|2026-01-03|" in capsys.readouterr().out


def test_query_accepts_options_and_writes_output(archive, tmp_path):
    output = str(tmp_path / "chart")
    options = '{"symbol": "FLAT", "start": "2025-12-29"}'
    cli.main(
        [
            "query",
            "price_history_chart",
            "--archive",
            archive.folder,
            "--options",
            options,
            "--output",
            output,
        ]
    )
    assert_rows(archive.spark.read.parquet(output).select("mean_close"), [(50,), (50,)])


def test_queries_command_lists_all_queries(capsys):
    cli.main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.archive_queries()
    )


def test_filters_are_parsed_from_json():
    assert cli.filter_spec('{"a": null, "b": [1], "c": {"end": 3}}') == {
        "a": None,
        "b": [1],
        "c": Between(end=3),
    }


def test_batch_command_requires_catalog():
    with pytest.raises(SystemExit):
        cli.main(["batch", "--root", "anywhere"])


@pytest.mark.parametrize(
    "chosen", [["prices", "daily_bars"], ["cube", "inflation", "--catalog", "anywhere"]]
)
def test_retract_to_panel_requires_catalog_and_upstream_dataset(chosen):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "retract",
                *chosen,
                "--root",
                "anywhere",
                "--input",
                "anywhere",
                "--to-panel",
            ]
        )
