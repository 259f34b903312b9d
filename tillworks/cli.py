"""Command-line interface: ``python -m tillworks run|update|monitor|track|stream|lookup|query``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.monitoring import REPORTS, monitor, track_performance
from tillworks.jobs.run import STEPS, run_steps
from tillworks.jobs.update import apply_delivery
from tillworks.plans import (
    churn,
    clusters,
    customers,
    forecasts,
    intake,
    inventory,
    monitoring,
    runs,
    sales,
    series,
    streams,
)
from tillworks.session import build_session
from tillworks.settings import Settings
from tillworks.sources.headers import stack_exports
from tillworks.sources.store import MissingInputError, Store
from tillworks.streaming import jobs as streaming_jobs

QUERY_MODULES = (
    intake,
    customers,
    series,
    clusters,
    churn,
    forecasts,
    inventory,
    sales,
    monitoring,
    runs,
    streams,
)

LINE_STREAMS = {
    "ledger": streaming_jobs.keep_ledger,
    "country_days": streaming_jobs.keep_country_days,
    "customer_totals": streaming_jobs.keep_customer_totals,
    "reorder_points": streaming_jobs.keep_reorder_points,
}
REQUEST_STREAM = "requests_by_risk"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On missing input or invalid arguments, exit with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (MissingInputError, ValueError) as error:
        raise SystemExit(f"error: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    run_cmd = commands.add_parser(
        "run", help="build every table and model from uploaded workbooks"
    )
    run_cmd.add_argument("store", help="the folder for the tables and models")
    run_cmd.add_argument(
        "--uploads", help="a workbook or a folder of workbooks, for the ingest step"
    )
    run_cmd.add_argument(
        "--from",
        dest="first",
        choices=STEPS,
        default=STEPS[0],
        help="the step to resume from",
    )
    run_cmd.add_argument(
        "--to",
        dest="last",
        choices=STEPS,
        default=STEPS[-1],
        help="the step to stop after",
    )
    run_cmd.add_argument("--only", choices=STEPS, help="a single step")
    _add_settings_arguments(run_cmd)
    run_cmd.set_defaults(action=_run)

    update_cmd = commands.add_parser(
        "update", help="merge a delivery into a finished run and refresh all its tables"
    )
    update_cmd.add_argument("store")
    update_cmd.add_argument("delivery", help="a Parquet file or folder of raw lines")
    _add_settings_arguments(update_cmd)
    update_cmd.set_defaults(action=_update)

    lookup_cmd = commands.add_parser(
        "lookup", help="show one customer's churn risk, segment and measures"
    )
    lookup_cmd.add_argument("store")
    lookup_cmd.add_argument("customer_id")
    lookup_cmd.set_defaults(action=_lookup)

    monitor_cmd = commands.add_parser(
        "monitor", help="store drift reports on a store's customer table"
    )
    monitor_cmd.add_argument("store")
    monitor_cmd.add_argument("--report", choices=("all", *REPORTS), default="all")
    monitor_cmd.set_defaults(action=_monitor)

    track_cmd = commands.add_parser(
        "track", help="measure a store's predictions and append them to its metrics log"
    )
    track_cmd.add_argument("store")
    track_cmd.set_defaults(action=_track)

    stream_cmd = commands.add_parser(
        "stream",
        help="keep a table of a store current as Parquet files land in a folder",
    )
    stream_cmd.add_argument("table", choices=(*LINE_STREAMS, REQUEST_STREAM))
    stream_cmd.add_argument("inbox")
    stream_cmd.add_argument("store")
    stream_cmd.add_argument(
        "--every", help="an interval such as '1 minute'; without one, catch up and stop"
    )
    stream_cmd.set_defaults(action=_stream)

    query_cmd = commands.add_parser(
        "query",
        help="run a ready-made query on a run's store or a folder of input tables",
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing its start",
    )
    query_cmd.set_defaults(action=_query)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--churn-days", type=int)
    parser.add_argument("--horizon-days", type=int)
    parser.add_argument("--lead-time-days", type=int)
    parser.add_argument("--service-level", type=float)
    parser.add_argument(
        "--time-formats",
        nargs="+",
        help="such as 'M/d/yyyy H:mm[:ss]', in the order to try them",
    )
    parser.add_argument(
        "--keep-fitted",
        action="store_true",
        help="store fitted values, so that track has a MAPE",
    )


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None)
        for field in dataclasses.fields(Settings)
    }
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    step_options = {"first": args.first, "last": args.last, "only": args.only}
    run_steps(
        Store(spark, args.store),
        args.uploads,
        settings=_build_settings(args),
        **step_options,
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    delivery_df = stack_exports(spark.read.parquet(args.delivery))
    apply_delivery(Store(spark, args.store), delivery_df, _build_settings(args))


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    churn.customer_lookup(spark, args.store, args.customer_id).show(truncate=False)


def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    for name, report_df in monitor(store, store, args.report).items():
        print(name)
        report_df.show(truncate=False)


def _track(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    track_performance(store, store).show(truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.store)
    if args.table == REQUEST_STREAM:
        query = streaming_jobs.keep_requests_by_risk(
            store, args.inbox, store.customers(), args.every
        )
    else:
        query = LINE_STREAMS[args.table](store, args.inbox, args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(50, truncate=40)
