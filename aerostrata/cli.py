"""Run the lake's jobs and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from aerostrata.errors import LakeError
from aerostrata.jobs.answers import register_and_run_queries
from aerostrata.jobs.compaction import compact_silver
from aerostrata.jobs.gold import build_gold, refresh_gold
from aerostrata.jobs.indexing import index_bronze, list_objects
from aerostrata.jobs.reconciliation import reconcile_gold
from aerostrata.jobs.refresh import RunOptions, apply_corrections, refresh_lake
from aerostrata.jobs.silver import (
    LoadOptions,
    build_silver,
    load_drop_files,
    build_load_manifest,
)
from aerostrata.jobs.withdrawal import withdraw_upload
from aerostrata.monitoring.lake_status import get_lake_status
from aerostrata.plans.reports import REPORTS
from aerostrata.schema import PARTITION_GRAINS
from aerostrata.session import build_session
from aerostrata.sources import files
from aerostrata.sources.bronze import CsvLayout, read_bronze
from aerostrata.sources.catalog import describe_lake, register_lake
from aerostrata.sources.gold import read_gold
from aerostrata.sources.lake import Lake
from aerostrata.sources.scratch import new_scratch_path
from aerostrata.sources.publishing import publish
from aerostrata.sources.tables import stream_table, table_path
from aerostrata.streaming.airline_gold import start_airline_gold
from aerostrata.streaming.alarms import start_failure_alarms, start_overdue_runs
from aerostrata.streaming.ingest import start_refresh_on_upload, start_silver_ingest
from aerostrata.streaming.runner import Progress
from aerostrata.streaming.uploads import start_refresh_requests, start_upload_quality

logger = logging.getLogger(__name__)

_QUERY_PACKAGES = (
    "operators",
    "plans",
    "jobs",
    "quality",
    "monitoring",
    "analytics",
    "models",
)

# The live tables, each with the table that it follows and the job that keeps it.
_STREAMS = {
    "airline_figures": ("bronze_flights", start_airline_gold),
    "upload_quality": ("bronze_flights", start_upload_quality),
    "refresh_requests": ("upload_events", start_refresh_requests),
    "failure_alarms": ("run_audit", start_failure_alarms),
    "overdue_runs": ("run_audit", start_overdue_runs),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the ``queries`` modules, each of which takes a session and a data folder."""
    modules = [
        import_module(f"aerostrata.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Returns 1 if the job was stopped by one of the lake's own checks."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("aerostrata").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except LakeError as error:
        logger.error("%s", error)
        return 1
    return 0


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold from all of bronze, as one audited run."""
    refresh_lake(spark, Lake.under(args.lake), _build_run_options(args))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new bronze files through to gold, with one audited run per arrival."""
    progress = Progress(f"{args.lake}/progress", args.every, args.files_per_batch)
    start_refresh_on_upload(
        spark, Lake.under(args.lake), progress, _build_run_options(args)
    ).awaitTermination()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new CSV files into silver as they land."""
    progress = Progress(args.progress, args.every, args.files_per_batch)
    start_silver_ingest(
        spark, args.bronze, args.silver, progress, _build_load_options(args)
    ).awaitTermination()


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of corrections into silver, and update gold from the days they touch."""
    apply_corrections(
        spark, args.corrections, Lake.under(args.lake), _build_run_options(args)
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the rows of one bronze file back out of silver, and update gold from the days they were in."""
    lake = Lake.under(args.lake)
    raw = read_bronze(spark, lake.bronze, _build_csv_layout(args), with_source=True)
    withdraw_upload(
        raw, lake.silver, files.path_to_uri(spark, args.file), _build_load_options(args)
    )
    refresh_gold(spark, lake.silver, lake.gold)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace silver by the cleaned rows of a folder of CSV files."""
    tally = new_scratch_path(spark, "tally") if args.manifest else None
    build_silver(spark, args.bronze, args.silver, _build_load_options(args), tally)
    if args.manifest:
        build_load_manifest(
            spark, args.bronze, args.silver, _build_csv_layout(args), tally
        ).write.parquet(args.manifest)


def _drops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace silver by small CSV files whose headers differ, setting bad files aside."""
    load_drop_files(
        spark, args.bronze, args.silver, args.quarantine, _build_load_options(args)
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the five gold tables from silver."""
    job = refresh_gold if args.incremental else build_gold
    job(spark, args.silver, args.gold)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy silver to a new place in few, well-sized files."""
    compact_silver(spark, args.silver, args.target, args.grain)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare silver and gold as external tables in the session's catalog."""
    lake = Lake.under(args.lake)
    register_lake(spark, args.database, lake.silver, lake.gold, args.grain)
    describe_lake(spark, args.database).show(truncate=False)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a lake, and answer the standing questions by SQL on its tables in the same session."""
    lake = Lake.under(args.lake)
    _write_or_show(
        register_and_run_queries(
            spark, args.database, lake.silver, lake.gold, args.day, args.grain
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a lake, and run one SQL statement in the same session."""
    lake = Lake.under(args.lake)
    register_lake(spark, args.database, lake.silver, lake.gold, args.grain)
    _write_or_show(spark.sql(args.statement), args)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the published gold figures that differ from what silver gives now."""
    lake = Lake.under(args.lake)
    _write_or_show(
        reconcile_gold(spark, lake.silver, lake.gold).filter("status != 'ok'"), args
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a lake's new raw lines and its list of files as tables, for the quality and storage queries."""
    lake = Lake.under(args.lake)
    index_bronze(
        spark,
        lake.bronze,
        table_path(args.lake, "bronze_flights"),
        _build_csv_layout(args),
    )
    publish(
        list_objects(spark, lake, args.workflow), table_path(args.lake, "lake_objects")
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the last run and the sizes of silver and gold."""
    get_lake_status(spark, Lake.under(args.lake)).show(truncate=False, vertical=True)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a business question from the published gold tables."""
    _write_or_show(
        REPORTS[args.name](read_gold(spark, Lake.under(args.lake).gold)), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a lake or on a folder of Parquet tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from the files that are added to a folder of Parquet tables."""
    table, start = _STREAMS[args.name]
    rows = stream_table(spark, args.data, table, args.files_per_batch)
    progress = Progress(
        args.progress, args.every, state_partitions=args.state_partitions
    )
    start(rows, args.output, progress).awaitTermination()


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_csv_layout(args: argparse.Namespace) -> CsvLayout:
    if "multi_line" not in args:
        return CsvLayout()
    return CsvLayout(None, args.multi_line, args.null_token, args.order_by_name)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(_build_csv_layout(args), args.data_source, args.grain)


def _build_run_options(args: argparse.Namespace) -> RunOptions:
    return RunOptions(
        args.workflow, args.retries, args.retry_wait, _build_load_options(args)
    )


def _build_parser() -> argparse.ArgumentParser:
    grain, csv, run, follow, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    grain.add_argument(
        "--grain",
        choices=PARTITION_GRAINS,
        default=LoadOptions.grain,
        help="of silver's folders",
    )
    load = argparse.ArgumentParser(add_help=False, parents=[grain])
    load.add_argument(
        "--data-source",
        default=LoadOptions.data_source,
        help="label stamped on the rows",
    )
    csv.add_argument(
        "--multi-line", action="store_true", help="quoted values may hold line breaks"
    )
    csv.add_argument(
        "--null-token",
        action="append",
        default=[],
        help="text that means 'missing'; repeatable",
    )
    csv.add_argument(
        "--order-by-name",
        action="store_true",
        help="rank a day's files by name, not by time",
    )
    run.add_argument(
        "--workflow", default=RunOptions.workflow_name, help="name in the audit log"
    )
    run.add_argument(
        "--retries",
        type=int,
        default=RunOptions.retries,
        help="further tries of a failed job",
    )
    run.add_argument(
        "--retry-wait",
        type=float,
        default=RunOptions.retry_wait_seconds,
        help="in seconds",
    )
    follow.add_argument(
        "--every", help="keep running and look for input this often, e.g. '1 minute'"
    )
    follow.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="aerostrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, positionals: str, *parents: argparse.ArgumentParser
    ):
        about = function.__doc__
        added = commands.add_parser(
            function.__name__.lstrip("_"),
            help=about,
            description=about,
            parents=parents,
        )
        for name in positionals.split():
            added.add_argument(name)
        added.set_defaults(run=function)
        return added

    command(_refresh, "lake", load, csv, run)
    command(_watch, "lake", load, csv, run, follow)
    command(_correct, "lake corrections", load, csv, run)
    command(_withdraw, "lake file", load, csv)
    command(_silver, "bronze silver", load, csv).add_argument(
        "--manifest", help="account for each file in this folder"
    )
    command(_ingest, "bronze silver progress", load, csv, follow)
    command(_drops, "bronze silver quarantine", load)
    command(_gold, "silver gold").add_argument(
        "--incremental", action="store_true", help="read changed days only"
    )
    command(_compact, "silver target").add_argument(
        "--grain", choices=PARTITION_GRAINS, default="month"
    )
    command(_register, "lake database", grain)
    command(_ask, "lake database", grain, output).add_argument(
        "day", type=date.fromisoformat, help="YYYY-MM-DD"
    )
    command(_sql, "lake database statement", grain, output)
    command(_reconcile, "lake", output)
    command(_index, "lake", csv).add_argument(
        "--workflow", default=RunOptions.workflow_name
    )
    command(_status, "lake")
    command(_report, "lake", output).add_argument("name", choices=REPORTS)

    stream = command(_stream, "data output progress", follow)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that hold the state; fixed at the first start",
    )

    queries = discover_queries()
    query = command(_query, "data", output)
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    query.epilog = "\n".join(
        f"{name:30}{function.__doc__}" for name, function in queries.items()
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    return parser
