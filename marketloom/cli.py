"""The command line: run a layer job on a lakehouse, or a ready-made query on an archive."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.selection import Between, FilterSpec
from marketloom.plans.bronze import FEEDS, land, run_bronze
from marketloom.plans.evolving import run_evolving_bronze
from marketloom.plans.gold import FACTS, run_gold
from marketloom.plans.paths import (
    PANEL_DATASETS,
    retract_to_panel,
    run_batch_path,
    run_live_path,
)
from marketloom.plans.serving import DASHBOARDS, serve_dashboard
from marketloom.plans.silver import retract, run_silver
from marketloom.queries import (
    backfills,
    cubes,
    dashboards,
    ingestion,
    intraday,
    layers,
    models,
    prices,
    quality,
    relations,
    series,
    streams,
    upkeep,
)
from marketloom.session import build_session
from marketloom.sources.lakehouse import Lakehouse
from marketloom.sources.streams import topic_source
from marketloom.streaming.relay import TRADE_TOPIC
from marketloom.streaming.sinks import AVAILABLE_NOW, CONTINUOUS

_QUERY_MODULES = (
    ingestion,
    layers,
    upkeep,
    dashboards,
    backfills,
    cubes,
    series,
    prices,
    intraday,
    quality,
    relations,
    streams,
    models,
)


def archive_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def filter_spec(text: str) -> FilterSpec:
    """Parse a JSON filter spec, where ``{"start": ..., "end": ...}`` denotes a range."""
    return {
        name: Between(**value) if isinstance(value, dict) else value
        for name, value in json.loads(text).items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add_job(
        name: str, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        command.add_argument(
            "--root", required=True, help="root folder of the lakehouse"
        )
        command.add_argument(
            "--name", default="market", help="prefix of its catalog namespaces"
        )
        command.add_argument("--format", default="parquet", help="format of its tables")
        command.add_argument(
            "--table-options",
            type=json.loads,
            default={},
            help="JSON options for that format",
        )
        return command

    dataset_args, lookup_args, transform_args, stream_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    dataset_args.add_argument("feed", choices=FEEDS)
    dataset_args.add_argument("dataset")
    lookup_args.add_argument("--catalog", help="Parquet table of the series catalogue")
    lookup_args.add_argument(
        "--instruments", help="Parquet table of the instruments to publish"
    )
    transform_args.add_argument(
        "--where",
        type=filter_spec,
        help='JSON filter, such as {"year": 2025, "month": [1, 2]}',
    )
    transform_args.add_argument(
        "--options", type=json.loads, default={}, help="JSON options for the transform"
    )
    stream_args.add_argument(
        "--run-mode", choices=[AVAILABLE_NOW, CONTINUOUS], default=AVAILABLE_NOW
    )

    landing = add_job(
        "land", "land a Parquet table of payloads as a delivery", dataset_args
    )
    landing.add_argument("--input", required=True, help="the table to land")
    landing.add_argument(
        "--delivery", required=True, help="its name; a delivery is landed only once"
    )
    bronze = add_job(
        "bronze", "load a dataset's new deliveries", dataset_args, stream_args
    )
    bronze.add_argument(
        "--infer-schema",
        action="store_true",
        help="let the landed files define the columns",
    )
    silver = add_job(
        "silver",
        "refine a dataset's bronze table",
        dataset_args,
        lookup_args,
        transform_args,
        stream_args,
    )
    silver.add_argument(
        "--incremental",
        action="store_true",
        help="merge only the bronze rows that are new",
    )
    add_job(
        "gold", "build a fact", lookup_args, transform_args, stream_args
    ).add_argument("fact", choices=FACTS)
    batch = add_job(
        "batch", "run all batch feeds through to the monthly panel", lookup_args
    )
    batch.add_argument(
        "--incremental",
        action="store_true",
        help="merge only new rows, and refresh what they affect",
    )
    retraction = add_job(
        "retract",
        "withdraw loads or documents from a dataset's silver table",
        dataset_args,
        lookup_args,
    )
    retraction.add_argument(
        "--input", required=True, help="Parquet table of their load_id or doc_id"
    )
    retraction.add_argument(
        "--to-panel",
        action="store_true",
        help="also refresh the gold facts that they affect",
    )
    dashboard = add_job(
        "dashboard", "answer a dashboard from the published gold tables"
    )
    dashboard.add_argument("dashboard", choices=DASHBOARDS)
    dashboard.add_argument(
        "--options",
        type=json.loads,
        required=True,
        help='JSON, such as {"symbol": "QVXA"}',
    )
    live = add_job("live", "run trade records through to candles", stream_args)
    live.add_argument(
        "--servers", help="broker addresses; without them, landed record files are read"
    )
    live.add_argument("--topic", default=TRADE_TOPIC)

    commands.add_parser("queries", help="list the ready-made queries")
    query = commands.add_parser("query", help="run a ready-made query on an archive")
    query.add_argument("query", choices=archive_queries(), metavar="query")
    query.add_argument("--archive", required=True, help="folder of the archived tables")
    query.add_argument(
        "--options", type=json.loads, default={}, help="JSON parameters for the query"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lakehouse(spark, args.root, args.name, args.format, args.table_options)
    lookups = {
        name: spark.read.parquet(path)
        for name in ("catalog", "instruments")
        if (path := vars(args).get(name))
    }
    match args.command:
        case "land":
            land(
                lake,
                args.feed,
                args.dataset,
                spark.read.parquet(args.input),
                args.delivery,
            )
        case "bronze":
            ingest = run_evolving_bronze if args.infer_schema else run_bronze
            ingest(lake, args.feed, args.dataset, run_mode=args.run_mode)
        case "silver":
            scope = {"where": args.where, "incremental": args.incremental}
            run_silver(
                lake,
                args.feed,
                args.dataset,
                **scope,
                run_mode=args.run_mode,
                **lookups,
                **args.options,
            )
        case "gold":
            run_gold(
                lake,
                args.fact,
                where=args.where,
                run_mode=args.run_mode,
                **lookups,
                **args.options,
            )
        case "batch":
            run_batch_path(lake, incremental=args.incremental, **lookups)
        case "retract" if args.to_panel:
            retract_to_panel(lake, args.feed, spark.read.parquet(args.input), **lookups)
        case "retract":
            retract(
                lake, args.feed, args.dataset, spark.read.parquet(args.input), **lookups
            )
        case "dashboard":
            for result in serve_dashboard(lake, args.dashboard, **args.options):
                result.show()
        case "live":
            run_live_path(
                lake,
                topic_source(args.servers, args.topic) if args.servers else None,
                args.run_mode,
            )
    if spark.streams.active:
        spark.streams.awaitAnyTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Job exceptions propagate, so the process exits with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "batch" and not args.catalog:
        parser.error("the batch path needs --catalog")
    if vars(args).get("to_panel") and not (
        args.catalog and PANEL_DATASETS.get(args.feed) == args.dataset
    ):
        parser.error(
            f"--to-panel needs --catalog and one of the datasets {PANEL_DATASETS}"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    if args.command == "queries":
        for name, query in archive_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        result = archive_queries()[args.query](
            build_session(), args.archive, **args.options
        )
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()
    else:
        _run_job(build_session(), args)
