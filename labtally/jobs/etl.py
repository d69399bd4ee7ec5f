"""End-to-end ETL job: read the three feed directories, compute the features and load them."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.concurrency import together
from labtally.functions.conversions import is_malformed_date, is_malformed_integer
from labtally.operators.features import PickPolicy, convert_features, build_raw_features
from labtally.plans.features import report_unconvertible
from labtally.reporting import reports_to_df
from labtally.scratch import materialize_with_metrics, scratch_scope
from labtally.sinks.loading import Target, load_if_changed
from labtally.sinks.warehouse import Warehouse
from labtally.sources.feeds import (
    EXTRA_FIELDS,
    FEEDS,
    FILE_DEFECTS,
    NOT_A_NUMBER,
    NOT_AN_INTEGER,
    Delivery,
    Dialect,
    FeedFolders,
    read_feeds,
    restore_feeds,
)
from labtally.sources.tables import Inputs

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "status string, status_code int, row_count bigint, rejected_files bigint, "
    "rejected_lines bigint, bad_run_times bigint, orphan_rows bigint, malformed_rows bigint, "
    "message string"
)


@dataclass(frozen=True)
class DefectCounts:
    """Data quality issue counts for a run. The last two count feature rows and can overlap."""

    rejected_files: int
    rejected_lines: int
    bad_run_times: int
    orphan_rows: int
    malformed_rows: int

    def found(self) -> dict[str, int]:
        return {name: count for name, count in asdict(self).items() if count}


@dataclass(frozen=True)
class RunReport:
    """The outcome of a run. `action` is the load action, or `refused` if validation failed.

    `accepted_files` maps each feed name to its accepted file count.
    """

    action: str
    row_count: int
    message: str
    defects: DefectCounts
    accepted_files: dict[str, int]

    @property
    def succeeded(self) -> bool:
        return self.action != "refused"

    def as_dict(self) -> dict:
        return {
            "status": "success" if self.succeeded else "error",
            "status_code": 200 if self.succeeded else 500,
            "action": self.action,
            "row_count": self.row_count,
            "accepted_files": sum(self.accepted_files.values()),
            "unusable_feeds": list(self.accepted_files.values()).count(0),
            **asdict(self.defects),
            "message": self.message,
        }


def union_rejects(deliveries: Sequence[Delivery]) -> DataFrame:
    return reduce(DataFrame.union, (delivery.rejects for delivery in deliveries))


def process_feeds(
    folders: FeedFolders,
    warehouse: Warehouse,
    target: Target | None = None,
    policy: PickPolicy = PickPolicy.COMPATIBLE,
    strict: bool = False,
    dialect: Dialect = Dialect(),
    require_all_feeds: bool = True,
) -> RunReport:
    """Compute the features from all files in `folders`, and load them if they have changed.

    `target` defaults to the warehouse's feature table. Rejected input is written to the warehouse's
    `rejects` table, and ids and dates that fail to parse to its `unconvertible_values` table.

    With `require_all_feeds`, the run fails and writes only the rejects if any feed directory is
    missing, empty or fully rejected. A `strict` run writes nothing if it finds any defect.
    Write errors propagate to the caller.
    """
    spark = warehouse.spark
    with scratch_scope(spark):
        deliveries = read_feeds(spark, folders, dialect=dialect)
        inputs = Inputs(*(delivery.values for delivery in deliveries))
        (rejects, input_metrics), (raw_features, feature_metrics) = together(
            spark,
            lambda: _validate_input(deliveries),
            lambda: _validate_feature_rows(build_raw_features(inputs, policy)),
        )
        accepted_counts = {feed.name: input_metrics.pop(feed.name) for feed in FEEDS}
        row_count = feature_metrics.pop("row_count")
        defects = DefectCounts(**input_metrics, **feature_metrics)

        errors = [
            f"{name}={count}" for name, count in defects.found().items() if strict
        ]
        if require_all_feeds and (
            unusable_feeds := [
                name for name in accepted_counts if not accepted_counts[name]
            ]
        ):
            errors.append(f"no accepted file in {', '.join(unusable_feeds)}")
        if errors:
            if not strict:
                warehouse.table("rejects").replace(rejects)
            outcome = "refused", row_count, f"Nothing was loaded: {', '.join(errors)}"
        else:
            together(
                spark,
                lambda: warehouse.table("rejects").replace(rejects),
                lambda: report_unconvertible(warehouse, raw_features),
            )
            features = convert_features(raw_features)
            load_result = load_if_changed(
                target or warehouse.features(), features, row_count
            )
            outcome = *load_result, load_result.message
    report = RunReport(*outcome, defects, accepted_counts)
    log.log(logging.INFO if report.succeeded else logging.ERROR, "%s", report.as_dict())
    return report


def _validate_input(deliveries: Sequence[Delivery]) -> tuple[DataFrame, dict]:
    """Return all rejects, with reject counts by category and accepted file counts by feed name."""
    validation_df = union_rejects(deliveries)
    for feed, delivery in zip(FEEDS, deliveries):
        accepted_files = delivery.accepted_files.withColumn("feed", F.lit(feed.name))
        validation_df = validation_df.unionByName(
            accepted_files, allowMissingColumns=True
        )
    reason = F.col("reason")
    validation_df, metrics = materialize_with_metrics(
        validation_df,
        rejected_files=F.count_if(reason.isin(*FILE_DEFECTS)),
        rejected_lines=F.count_if(reason == EXTRA_FIELDS),
        bad_run_times=F.count_if(reason.isin(NOT_AN_INTEGER, NOT_A_NUMBER)),
        **{
            feed.name: F.count_if(reason.isNull() & (F.col("feed") == feed.name))
            for feed in FEEDS
        },
    )
    return validation_df.dropna(subset="reason"), metrics


def _validate_feature_rows(raw_features: DataFrame) -> tuple[DataFrame, dict]:
    user_id = F.col("user_id")
    compound_id = F.col("compound_id")
    has_malformed_id = is_malformed_integer(user_id) | is_malformed_integer(compound_id)
    return materialize_with_metrics(
        raw_features,
        row_count=F.count("*"),
        orphan_rows=F.count_if(user_id.isNull() | compound_id.isNull()),
        malformed_rows=F.count_if(
            has_malformed_id | is_malformed_date(F.col("signup_date"))
        ),
    )


def run_etl(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the ETL job on the archived files of the three feeds, and return the feature table.

    The archive holds the full history, so a feed with no files is treated as empty.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    process_feeds(restore_feeds(spark, data_dir), warehouse, require_all_feeds=False)
    return warehouse.features().read()


def run_etl_strict(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run the ETL job in strict mode, and return one row with its status and defect counts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    folders = restore_feeds(spark, data_dir)
    report = process_feeds(folders, warehouse, strict=True, require_all_feeds=False)
    return reports_to_df(spark, [report.as_dict()], REPORT_SCHEMA)
