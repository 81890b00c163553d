"""Build, correct and analyse a warehouse of ad impressions."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from touchledger import catalog
from touchledger.functions.clock import Bucketing
from touchledger.functions.log_lines import LogFormat
from touchledger.plans import corrections, etl, summary
from touchledger.plans.warehouse import GOLD_LAYERS, DEFAULT_GOLD_LAYERS, Warehouse
from touchledger.schemas import IMPRESSION_UPDATES_SCHEMA
from touchledger.session import build_session
from touchledger.sources.sinks import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    try:
        options.run(options)
    except (FileNotFoundError, FileExistsError, etl.CorrectionLossError) as error:
        raise SystemExit(f"touchledger: {error}") from error


def _build(options: argparse.Namespace) -> None:
    """Build all layers and the quality report from delivered log files."""
    run = etl.run_etl(
        build_session(),
        options.source,
        options.warehouse,
        single_delivery=options.single_delivery,
        log_format=LogFormat(options.separator),
        gold=options.gold,
        bucketing=options.bucketing,
    )
    _report_run(run, options)


def _resume(options: argparse.Namespace) -> None:
    """Resume an interrupted build, writing only the layers that are missing or stale."""
    spark = build_session()
    run = etl.resume_etl(
        spark, options.warehouse, gold=options.gold, bucketing=options.bucketing
    )
    _report_run(run, options)


def _correct(options: argparse.Namespace) -> None:
    """Merge impression updates into silver and refresh the affected gold rows."""
    warehouse = Warehouse(build_session(), options.warehouse)
    updates = warehouse.spark.read.schema(IMPRESSION_UPDATES_SCHEMA).parquet(
        options.updates
    )
    corrections.correct(warehouse, updates, options.gold, options.compact)


def _list(_: argparse.Namespace) -> None:
    """List the queries by topic."""
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name:<34}{inspect.getdoc(query)}")


def _query(options: argparse.Namespace) -> None:
    """Run a query on a data directory, show its first rows and write it to --output if given."""
    query = catalog.all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.interval and "interval" not in query_params:
        raise SystemExit(f"{options.name} is not a stream and takes no interval")
    kwargs = {
        name: getattr(options, name)
        for name in ("output", "interval")
        if name in query_params
    }
    result = query(build_session(), options.data_dir, **kwargs)
    if options.output and "output" not in query_params:
        result = write_table(result, options.output)
    result.show(truncate=40)


def _report_run(run: etl.EtlRun, options: argparse.Namespace) -> None:
    run_summary = {
        "ingestion": run.ingestion,
        "locations": run.locations,
        "rebuilt": run.rebuilt,
        "report": run.report,
    }
    if options.analyses:
        run_summary["analyses"] = summary.publish_analyses(run.warehouse)
    print(json.dumps(run_summary, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    build = add_command("build", _build)
    build.add_argument("source", help="a folder of deliveries, or one log file")
    build.add_argument(
        "--single-delivery", action="store_true", help="the folder is one delivery"
    )
    build.add_argument(
        "--separator", default="\t", help="between the fields; a tab by default"
    )
    resume = add_command("resume", _resume)
    correct = add_command("correct", _correct)
    correct.add_argument("updates", help="a Parquet table of impression updates")
    correct.add_argument(
        "--compact",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="then rewrite the tables, so that any Parquet reader sees the corrections",
    )
    for subparser in (build, resume, correct):
        subparser.add_argument("warehouse", help="the root folder of the layers")
        subparser.add_argument(
            "--gold", nargs="*", choices=GOLD_LAYERS, default=DEFAULT_GOLD_LAYERS
        )
    for etl_parser in (build, resume):
        etl_parser.add_argument(
            "--analyses", action="store_true", help="add the summary and exports"
        )
    build.add_argument("--bucketing", choices=get_args(Bucketing), default="nearest")
    resume.add_argument(
        "--bucketing", choices=get_args(Bucketing), help="by default, silver's own"
    )

    add_command("list", _list)
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=catalog.all_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument("--output", help="where to store the result")
    query.add_argument(
        "--interval", help="keep a stream running, for example every '5 minutes'"
    )
    return parser
