"""Ingest new experiment files, deduplicate re-sent rows, and quarantine unknown ids."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labtally.concurrency import map_concurrently
from labtally.functions.lists import hash_list, tokens
from labtally.functions.times import epoch_micros
from labtally.operators.joins import HotKeys, lookup_join, sparse_join
from labtally.reporting import reports_to_df
from labtally.scratch import materialize, new_scratch_path
from labtally.sinks.stored_table import Batch
from labtally.sinks.warehouse import Warehouse
from labtally.sources.feeds import (
    EXPERIMENT_FEED,
    HIDDEN_NAME,
    parse_feed,
    find_rejected_files,
)
from labtally.sources.files import (
    list_hidden_files,
    number_lines,
    restore_files,
    scan_lines,
)
from labtally.sources.tables import read_compounds, read_table, read_users
from labtally.streaming.runner import (
    REPLAY_BATCHES,
    build_file_stream_reader,
    replay,
    start_foreach_batch,
)

INGESTED_TABLE = "ingested_experiments"
INGEST_REJECTS_TABLE = "ingested_experiments_rejects"
DEDUPLICATED_TABLE = "distinct_experiments"
ACCEPTED_TABLE = "accepted_experiments"
QUARANTINE_TABLE = "quarantined_experiments"
DEDUPLICATION_SALTS = 1024


def _append_all(
    warehouse: Warehouse, batch: Batch | None, dfs_by_table: dict[str, DataFrame]
) -> None:
    def append_and_compact(table_name: str) -> None:
        table = warehouse.table(table_name)
        table.append(dfs_by_table[table_name], batch)
        table.compact()

    map_concurrently(warehouse.spark, append_and_compact, dfs_by_table)


def _reject_hidden_files(input_dir: str, warehouse: Warehouse) -> None:
    """Record each hidden file once in the rejects table, since the file stream skips them."""
    hidden_df = find_rejected_files(
        list_hidden_files(warehouse.spark, input_dir), EXPERIMENT_FEED
    )
    rejects_table = warehouse.table(INGEST_REJECTS_TABLE)
    if rejects_table.exists():
        recorded_df = rejects_table.read().filter(F.col("reason") == HIDDEN_NAME)
        hidden_df = hidden_df.join(recorded_df, ["feed", "file_name"], "anti")
    if not hidden_df.isEmpty():
        _append_all(warehouse, None, {INGEST_REJECTS_TABLE: hidden_df})


def start_file_ingest(
    input_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the cleaned records of each new file in `input_dir` to `INGESTED_TABLE` exactly once.

    Rejected files and lines go to `INGEST_REJECTS_TABLE`; hidden files are detected at startup
    and on each batch. Files must arrive atomically, for example by a rename. Leave
    `files_per_batch` unset for restored files, whose parts must be read in the same batch.
    """
    feed = EXPERIMENT_FEED
    table = warehouse.table(INGESTED_TABLE)
    if not table.exists():
        table.replace(
            reports_to_df(
                warehouse.spark, [], f"file_name string, {feed.schema.toDDL()}"
            )
        )
    stream_df = scan_lines(
        build_file_stream_reader(warehouse.spark, files_per_batch), input_dir
    )
    _reject_hidden_files(input_dir, warehouse)

    def ingest_batch(batch_df: DataFrame, batch: Batch) -> None:
        [(lines_df, _)] = number_lines(batch_df, [input_dir])
        parsed = parse_feed(lines_df, feed)
        records_df = parsed.records.select("file_name", *feed.columns)
        _append_all(
            warehouse,
            batch,
            {INGESTED_TABLE: records_df, INGEST_REJECTS_TABLE: parsed.rejects},
        )
        _reject_hidden_files(input_dir, warehouse)

    return start_foreach_batch(
        stream_df, warehouse, INGESTED_TABLE, ingest_batch, every
    )


def split_delivery_batches(
    archive_df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split archived files by delivery time into at most `num_batches` batches of similar size."""
    delivery_time = epoch_micros(F.col("delivered_at"))
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        archive_df.agg(F.percentile_approx(delivery_time, quantiles)).first()[0] or []
    )
    bounds = [
        F.lit(False),
        *(delivery_time <= cutoff for cutoff in sorted(set(cutoffs))),
        F.lit(True),
    ]
    return [
        archive_df.filter(~up_to_start & up_to_end)
        for up_to_start, up_to_end in pairwise(bounds)
    ]


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived experiment files in batches, ingesting the new files after each."""
    warehouse = Warehouse.scratch(spark)
    input_dir = new_scratch_path(spark, "inbox")
    for batch_df in split_delivery_batches(
        read_table(spark, data_dir, EXPERIMENT_FEED.name)
    ):
        restore_files(batch_df, input_dir)
        start_file_ingest(input_dir, warehouse).awaitTermination()
    return warehouse.table(INGESTED_TABLE).read()


def start_deduplication(
    experiments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each row to `DEDUPLICATED_TABLE`, ignoring `received_at`.

    A single `dropDuplicates` would shuffle every duplicate of a row to one task. Deduplicating
    per salt first limits the final task to at most `DEDUPLICATION_SALTS` copies of each row.
    """
    dedup_columns = [*EXPERIMENT_FEED.columns, "started_at"]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), "received_at"), F.lit(DEDUPLICATION_SALTS)
    )
    salted_df = experiments.select(*dedup_columns, salt.alias("salt")).dropDuplicates()

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        _append_all(warehouse, batch, {DEDUPLICATED_TABLE: batch_df})

    deduplicated_df = salted_df.drop("salt").dropDuplicates()
    return start_foreach_batch(
        deduplicated_df,
        warehouse,
        DEDUPLICATED_TABLE,
        append_batch,
        every,
        aggregated=True,
    )


def stream_dedup_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments and deduplicate re-sent rows, so that each version is stored once."""
    warehouse = Warehouse.scratch(spark)
    experiments = replay(spark, data_dir)
    start_deduplication(experiments, warehouse).awaitTermination()
    return warehouse.table(DEDUPLICATED_TABLE).read()


def validate_experiments(
    experiments: DataFrame, users: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Return each row with its distinct `unknown_compounds` count and first matching `verdict`."""
    hashed_df = experiments.select(*EXPERIMENT_FEED.columns, hash_list().alias("list"))
    exploded_df = hashed_df.select("list", F.explode(tokens()).alias("compound_id"))

    def find_unknown_ids(
        source_df: DataFrame, reference_df: DataFrame, key: str
    ) -> DataFrame:
        ids_df, known_ids_df = (
            df.select(key).distinct() for df in (source_df, reference_df)
        )
        return materialize(ids_df.dropna().join(known_ids_df, key, "anti"))

    # Check distinct ids against the reference tables, then join back only the few unknown ones.
    unknown_counts_df = materialize(
        sparse_join(
            exploded_df,
            find_unknown_ids(exploded_df, compounds, "compound_id"),
            "compound_id",
            "semi",
        )
        .groupBy("list")
        .agg(F.count_distinct("compound_id").alias("unknown_compounds"))
    )
    unknown_users_df = find_unknown_ids(hashed_df, users, "user_id").withColumn(
        "stranger", F.lit(True)
    )
    flagged_df = sparse_join(hashed_df, unknown_users_df, "user_id", "left")
    verdict = (
        F.when(F.col("user_id").isNull(), "missing_user")
        .when(F.col("stranger"), "unknown_user")
        .when(F.col("experiment_compound_ids").isNull(), "missing_list")
        .when(F.col("unknown_compounds") > 0, "unknown_compound")
        .otherwise("accepted")
    )
    skew_aware_join = partial(lookup_join, hot=HotKeys(hashed_df, "list"))
    return sparse_join(
        flagged_df, unknown_counts_df, "list", "left", skew_aware_join
    ).select(
        *EXPERIMENT_FEED.columns,
        F.zeroifnull("unknown_compounds").alias("unknown_compounds"),
        verdict.alias("verdict"),
    )


def start_validation(
    experiments: DataFrame,
    users: DataFrame,
    compounds: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Validate user and compound ids, appending each row to `ACCEPTED_TABLE` or `QUARANTINE_TABLE`."""

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        validated_df = materialize(validate_experiments(batch_df, users, compounds))
        is_valid = F.col("verdict") == "accepted"
        _append_all(
            warehouse,
            batch,
            {
                ACCEPTED_TABLE: validated_df.filter(is_valid),
                QUARANTINE_TABLE: validated_df.filter(~is_valid),
            },
        )

    return start_foreach_batch(
        experiments, warehouse, ACCEPTED_TABLE, route_batch, every
    )


def stream_validate_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the experiments through validation and return all rows with their verdicts."""
    warehouse = Warehouse.scratch(spark)
    reference_dfs = read_users(spark, data_dir), read_compounds(spark, data_dir)
    experiments = replay(spark, data_dir)
    start_validation(experiments, *reference_dfs, warehouse).awaitTermination()
    return (
        warehouse.table(ACCEPTED_TABLE)
        .read()
        .union(warehouse.table(QUARANTINE_TABLE).read())
    )
