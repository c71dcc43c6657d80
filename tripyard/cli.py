"""Command-line interface. Run with ``python -m tripyard <job> ...`` or through ``spark-submit``.

Each command runs one job to completion and exits with status 1 on failure, so a scheduler can detect it.
"""

import argparse
import logging
import os
import pkgutil
from collections.abc import Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tripyard.datasets import DATASETS
from tripyard.errors import SettingsError, TripyardError, get_error_message
from tripyard.jobs import backfill, convert, inferred, ingest, publish, questions
from tripyard.jobs.loading import replace_rows
from tripyard.session import build_session
from tripyard.sinks.base import Store
from tripyard.sinks.database import database_at
from tripyard.sinks.lake import Lake
from tripyard.streaming.ingest import ingest_arrivals
from tripyard.workspace import temporary_workspace

log = logging.getLogger("tripyard")

Arguments = argparse.Namespace


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.database)


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    if not args.jdbc_url:
        return _open_lake(spark, args)
    credentials = {
        name: os.environ.get(f"TRIPYARD_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return database_at(
        spark,
        args.jdbc_url,
        {name: value for name, value in credentials.items() if value},
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Append CSV files to a table."""
    job = (
        ingest.ingest_with_quarantine
        if args.quarantine
        else partial(ingest.ingest_csv, lenient=args.lenient)
    )
    job(spark, args.kind, args.source, _open_store(spark, args), args.table)


def _reload(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with CSV files."""
    job = (
        ingest.reload_snapshots
        if args.latest
        else partial(ingest.reload_table, trial=args.trial)
    )
    job(spark, args.kind, args.source, _open_store(spark, args), args.table)


def _infer(spark: SparkSession, args: Arguments) -> None:
    """Replace a table with CSV files of any columns, inferring their types."""
    inferred.load_inferred(
        spark, args.source, _open_store(spark, args), args.table, args.time
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Download and append the listed CSV and Parquet files that no earlier run has loaded."""
    tables = backfill.open_backfill(
        _open_lake(spark, args), DATASETS[args.kind], args.table
    )
    report = backfill.run_backfill(
        tables, spark.read.text(args.urls).toDF("url"), backfill.make_http_fetcher()
    )
    if missing_count := report.files.count():
        raise TripyardError(
            f"{missing_count} files are still missing; {tables.ledger.name} says why"
        )


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders that a table no longer reads, for your retention policy to remove."""
    for folder in _open_lake(spark, args).superseded(args.table):
        print(folder)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Append the CSV files that are new in a folder."""
    ingest_arrivals(spark, args.kind, args.source, _open_lake(spark, args), args.table)


def _convert(spark: SparkSession, args: Arguments) -> None:
    """Convert each CSV file to a Parquet output."""
    convert.convert_csv(
        spark, args.kind, args.source, _open_lake(spark, args), args.table
    )


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Rewrite Parquet trips as few files, by true pickup month."""
    convert.consolidate(
        spark, args.kind, args.source, _open_lake(spark, args), args.table
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Rebuild one published dataset."""
    if args.kind == "zone":
        publish.publish_zone_lookup(spark, args.source, args.lake, args.database)
    else:
        job = (
            publish.publish_yellow_year
            if args.kind == "yellow"
            else publish.publish_green_year
        )
        job(spark, args.source, args.year, args.lake, args.database)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild all three published datasets."""
    outcomes = publish.refresh_all(
        spark, args.yellow, args.green, args.zone, args.year, args.lake, args.database
    )
    if failed := [kind for kind, outcome in outcomes.items() if outcome.error]:
        raise TripyardError(f"could not refresh {', '.join(failed)}")


def _resolve_table_names(spark: SparkSession, args: Arguments) -> list[str]:
    store = _open_store(spark, args)
    names = [args.trips, args.zones]
    for name in names:
        store.read(name).createOrReplaceTempView(name)
    return names


def _show_labels(spark: SparkSession, args: Arguments) -> None:
    """Show some trips with their pickup and drop-off labels."""
    labelled_df = questions.show_labelled_trips(
        spark, *_resolve_table_names(spark, args), args.kind, args.rows
    )
    labelled_df.show(args.rows, truncate=False)


def _show_max_tip(spark: SparkSession, args: Arguments) -> None:
    """Show where the trips with a zone's largest tip ended."""
    result_df = questions.show_max_tip_dropoffs(
        spark, *_resolve_table_names(spark, args), args.zone, args.within_zone
    )
    result_df.show(args.rows, truncate=False)


def _run_plan(spark: SparkSession, args: Arguments) -> None:
    """Run a function of tripyard.plans over a folder of stored tables, and print or store its result."""
    module, _, function = args.name.rpartition(".")
    try:
        plan = pkgutil.resolve_name(f"tripyard.plans.{module}:{function}")
    except (ValueError, ImportError, AttributeError) as error:
        raise SettingsError(f"cannot find the plan {args.name!r}: {error}") from error
    if args.table:
        table = _open_store(spark, args).table(args.table)
        replace_rows(plan(spark, args.data_dir), table)
    else:
        plan(spark, args.data_dir).show(args.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripyard", description="Load, publish and query taxi trip records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, handler, jdbc: bool = False) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--lake", help="root folder of the lake")
        subparser.add_argument(
            "--database",
            default="taxi",
            help="catalog database that names the lake's tables",
        )
        if jdbc:
            login_help = (
                "the login comes from TRIPYARD_DB_USER and TRIPYARD_DB_PASSWORD"
            )
            subparser.add_argument(
                "--jdbc-url",
                help=f"use this relational database instead of the lake; {login_help}",
            )
        return subparser

    def add_load_command(
        name: str, handler, jdbc: bool = False, nargs: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, jdbc)
        subparser.add_argument("kind", choices=DATASETS)
        subparser.add_argument("source", nargs=nargs)
        subparser.add_argument("--table")
        return subparser

    def add_query_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, jdbc=True)
        subparser.add_argument("--trips", required=True, help="name of the trip table")
        subparser.add_argument("--zones", required=True, help="name of the zone table")
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        return subparser

    ingest_mode = add_load_command(
        "ingest", _ingest, jdbc=True, nargs="+"
    ).add_mutually_exclusive_group()
    ingest_mode.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of refusing files",
    )
    ingest_mode.add_argument(
        "--lenient",
        action="store_true",
        help="also take 1.0, 1e3, ISO times and quoted line breaks",
    )
    reload_mode = add_load_command(
        "reload", _reload, jdbc=True, nargs="+"
    ).add_mutually_exclusive_group()
    reload_mode.add_argument(
        "--latest",
        action="store_true",
        help="the files are editions, which replace the table in turn",
    )
    reload_mode.add_argument(
        "--trial",
        action="store_true",
        help="first replace the table with a few records, and show them",
    )
    add_load_command("watch", _watch)
    add_load_command("convert", _convert, nargs="+")
    add_load_command("consolidate", _consolidate)

    infer_parser = add_command("infer", _infer, jdbc=True)
    infer_parser.add_argument("source", nargs="+")
    infer_parser.add_argument("--table", required=True)
    infer_parser.add_argument(
        "--time", action="append", default=[], help="a column of times; may be repeated"
    )

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument("kind", choices=["yellow", "green"])
    backfill_parser.add_argument("urls", help="a text file with one URL per line")
    backfill_parser.add_argument("--table", required=True)

    add_command("superseded", _list_superseded).add_argument("table")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("kind", choices=DATASETS)
    publish_parser.add_argument(
        "source", help="for trips, a path or URL with {year} and {month}"
    )
    publish_parser.add_argument("--year", type=int)

    refresh_parser = add_command("refresh", _refresh)
    for kind in DATASETS:
        refresh_parser.add_argument(
            f"--{kind}", required=True, help=f"the {kind} source, as for publish"
        )
    refresh_parser.add_argument("--year", type=int, required=True)

    add_query_command("labels", _show_labels).add_argument(
        "kind", choices=["yellow", "green"]
    )
    max_tip_parser = add_query_command("max-tip", _show_max_tip)
    max_tip_parser.add_argument("zone", help="exact name of the pickup zone")
    max_tip_parser.add_argument(
        "--within-zone",
        action="store_true",
        help="leave out equal tips from other zones",
    )

    plan_parser = add_command("plan", _run_plan, jdbc=True)
    plan_parser.add_argument(
        "name", help="module and function, such as activity.monthly_zone_revenue"
    )
    plan_parser.add_argument("data_dir")
    plan_parser.add_argument("--table", help="replace this table with the whole result")
    plan_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print without --table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_workspace(spark):
            args.run(spark, args)
    except (TripyardError, AnalysisException) as error:
        log.error("%s", get_error_message(error))
        return 1
    return 0
