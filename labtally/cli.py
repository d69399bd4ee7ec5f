"""Run the jobs and reports from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from labtally.jobs.erasure import erase_accounts
from labtally.jobs.etl import process_feeds
from labtally.jobs.incremental import MergedFeatures
from labtally.jobs.run_log import process_and_log
from labtally.operators.features import PickPolicy
from labtally.queries import discover_queries
from labtally.session import build_session
from labtally.sinks.database import OPTION_PREFIX, DatabaseTable, get_jdbc_options
from labtally.sinks.json_records import export_json
from labtally.sinks.loading import Target
from labtally.sinks.warehouse import DEFAULT_SCHEMA, Warehouse
from labtally.sources.delimited import read_delimited
from labtally.sources.feeds import Dialect, FeedFolders
from labtally.sources.tables import read_compounds, read_inputs, read_table, read_users
from labtally.streaming import features, intake, sessions
from labtally.streaming.runner import read_experiment_stream

log = logging.getLogger(__name__)

# Each streaming job, with the readers of the registers that it needs.
STREAMS = {
    "features": (features.start_user_features, (read_users, read_compounds)),
    "corrected-stats": (features.start_corrected_stats, ()),
    "daily-usage": (features.start_daily_usage, (read_compounds,)),
    "deduplicate": (intake.start_deduplication, ()),
    "validate": (intake.start_validation, (read_users, read_compounds)),
    "sessions": (sessions.start_sessions, ()),
}

ETL_FLAGS = {
    "--strict": "load nothing if any input is bad",
    "--allow-missing-feeds": "take a feed without any accepted file as empty",
    "--log": "append the outcome to the table run_log",
    "--quoted": "fields may be in double quotes",
    "--by-name": "find the columns by each file's header",
    "--fractional": "run times may have fractions",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status. A failure also prints a JSON report."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return options.run(options) or 0
    except Exception as error:
        log.exception("The command failed")
        print(
            json.dumps({"status": "error", "status_code": 500, "message": str(error)})
        )
        return 1


def _etl(options: argparse.Namespace) -> int:
    """Derive the features from three folders of files, and store them if they changed."""
    warehouse = _create_warehouse(options)
    while True:
        report = (process_and_log if options.log else process_feeds)(
            _get_feed_folders(options),
            warehouse,
            _create_target(options, warehouse),
            policy=PickPolicy(options.policy),
            strict=options.strict,
            dialect=Dialect(
                options.quoted,
                options.by_name,
                options.fractional,
                tuple(options.date_format),
            ),
            require_all_feeds=not options.allow_missing_feeds,
        )
        print(json.dumps(report.as_dict()), flush=True)
        if options.repeat_after is None:
            return 0 if report.succeeded else 1
        time.sleep(options.repeat_after)


def _merge(options: argparse.Namespace) -> None:
    """Merge a delivery into the stored inputs by id, and update the features."""
    merged = MergedFeatures(_create_warehouse(options), PickPolicy(options.policy))
    if options.start_from:
        merged.start_from(read_inputs(merged.spark, options.start_from))
    report = merged.apply(_get_feed_folders(options))
    print(json.dumps({**report._asdict(), "message": report.message}))


def _erase(options: argparse.Namespace) -> int:
    """Erase deleted accounts from the tables of `merge`. Fails while old copies are left."""
    merged = MergedFeatures(_create_warehouse(options), PickPolicy(options.policy))
    report = erase_accounts(
        merged, read_table(merged.spark, options.data, "user_edits")
    )
    print(json.dumps(report._asdict()))
    return 1 if report.old_copies else 0


def _export(options: argparse.Namespace) -> None:
    """Write the stored features to a new folder of JSON files."""
    export_json(_create_target(options, _create_warehouse(options)), options.output)


def _watch(options: argparse.Namespace) -> None:
    """Append the records of experiment files to a table as the files land."""
    warehouse = _create_warehouse(options)
    intake.start_file_ingest(
        options.inbox, warehouse, options.every, options.files_per_batch
    ).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files of experiments that land in a folder."""
    start, readers = STREAMS[options.job]
    if readers and not options.data:
        raise SystemExit(f"{options.job} needs --data, the folder with the registers")
    warehouse = _create_warehouse(options)
    experiments = read_experiment_stream(
        warehouse.spark, options.inbox, options.files_per_batch
    )
    registers = [read(warehouse.spark, options.data) for read in readers]
    start(experiments, *registers, warehouse, options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a report or job on a folder of Parquet tables."""
    query = discover_queries()[options.name]
    stores_tables = "warehouse" in inspect.signature(query).parameters
    if options.warehouse and not stores_tables:
        raise SystemExit(f"{options.name} takes no --warehouse")
    if stores_tables and options.output and not options.warehouse:
        # Side tables, such as the list of values that do not convert, are kept beside the output.
        options.warehouse = f"{options.output.rstrip('/')}_tables"
    stored_in = {"warehouse": _create_warehouse(options)} if options.warehouse else {}
    result = query(_create_session(options), options.data, **stored_in)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _peek(options: argparse.Namespace) -> None:
    """Show the columns, inferred types and first cleaned rows of any delivered file."""
    rows = read_delimited(_create_session(options), options.file)
    rows.printSchema()
    rows.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """Name and describe everything that `query` can run."""
    queries = discover_queries().items()
    print(
        "\n".join(
            f"{name:30} {query.__doc__.splitlines()[0]}" for name, query in queries
        )
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(local_cores=options.local, settings=dict(options.conf))


def _create_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_create_session(options), options.warehouse, options.schema)


def _get_feed_folders(options: argparse.Namespace) -> FeedFolders:
    return FeedFolders(options.users, options.compounds, options.experiments)


def _create_target(options: argparse.Namespace, warehouse: Warehouse) -> Target:
    if not options.database:
        return warehouse.features()
    connection = get_jdbc_options(warehouse.spark)
    if "url" not in connection:
        raise SystemExit(f"--database needs the setting {OPTION_PREFIX}url")
    return DatabaseTable(warehouse.spark, connection, options.schema)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="labtally", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting: NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    storing = [
        command(run) for run in (_etl, _merge, _erase, _export, _watch, _stream, _query)
    ]
    etl, merge, erase, export, watch, stream, query = storing
    command(_peek).add_argument("file")
    command(_list)
    for each in storing:
        each.add_argument(
            "--warehouse", required=each is not query, help="folder of stored tables"
        )
        each.add_argument(
            "--schema", default=DEFAULT_SCHEMA, help="default: %(default)s"
        )
    for each in (etl, merge):
        for feed in FeedFolders._fields:
            each.add_argument(
                f"--{feed}", required=True, help="folder of delivered files"
            )
    for each in (etl, merge, erase):
        policies = [policy.value for policy in PickPolicy]
        each.add_argument(
            "--policy", choices=policies, default=PickPolicy.COMPATIBLE.value
        )
    for each in (etl, export):
        each.add_argument(
            "--database",
            action="store_true",
            help=f"features lie in the {OPTION_PREFIX}* database",
        )
    for each in (watch, stream):
        each.add_argument("--inbox", required=True, help="folder to watch")
        each.add_argument(
            "--every", help="such as '1 minute'; otherwise stop once caught up"
        )
        each.add_argument(
            "--files-per-batch", type=int, help="otherwise all waiting files"
        )
    for switch, meaning in ETL_FLAGS.items():
        etl.add_argument(switch, action="store_true", help=meaning)
    etl.add_argument(
        "--date-format", action="append", default=[], help="such as MM/dd/yyyy"
    )
    etl.add_argument(
        "--repeat-after", type=float, metavar="SECONDS", help="keep running"
    )
    erase.add_argument(
        "--data", required=True, help="folder with the Parquet table user_edits"
    )
    merge.add_argument(
        "--start-from", metavar="DATA", help="Parquet tables for the first run"
    )
    export.add_argument("--output", required=True, help="folder to create")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--data", help="folder of Parquet tables with the registers")
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--output", help="Parquet folder to create; otherwise show the first rows"
    )
    return parser
