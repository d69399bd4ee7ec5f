"""An audit log of scheduled runs, used to detect missed or rejected deliveries."""

from labtally.jobs.etl import RunReport, process_feeds
from labtally.reporting import reports_to_df
from labtally.sinks.loading import Target
from labtally.sinks.warehouse import Warehouse
from labtally.sources.feeds import FeedFolders

RUN_LOG = "run_log"
LOG_SCHEMA = (
    "run_no int, status string, status_code int, accepted_files bigint, rejected_files bigint, "
    "unusable_feeds int, action string, row_count bigint, message string"
)


def process_and_log(
    folders: FeedFolders, warehouse: Warehouse, target: Target | None = None, **options
) -> RunReport:
    """Run `process_feeds`, and append the outcome to the warehouse's `run_log`.

    Runs are numbered from 1. A rejected run logs the action `none` and the `row_count` of the
    unchanged target table, or null if it does not exist. Exceptions are logged and re-raised.
    """
    target = target or warehouse.features()
    error_fields = {"status": "error", "status_code": 500, "action": "none"}
    try:
        report = process_feeds(folders, warehouse, target, **options)
    except Exception as error:
        _append_log_entry(warehouse, error_fields | {"message": str(error)})
        raise
    entry = report.as_dict()
    if not report.succeeded:
        entry |= error_fields | {
            "row_count": target.read().count() if target.exists() else None
        }
    _append_log_entry(warehouse, entry)
    return report


def _append_log_entry(warehouse: Warehouse, entry: dict) -> None:
    table = warehouse.table(RUN_LOG)
    batch = table.version().next_batch(RUN_LOG)
    table.append(
        reports_to_df(table.spark, [entry | {"run_no": batch.number + 1}], LOG_SCHEMA),
        batch,
    )
    table.compact()
