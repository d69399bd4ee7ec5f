"""Start micro-batch queries with exactly-once warehouse writes, and replay tables as streams."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from labtally.filesystem import count_input_files
from labtally.scratch import materialize, new_scratch_path, scratch_scope
from labtally.session import is_local_session
from labtally.sinks.stored_table import Batch
from labtally.sinks.warehouse import Warehouse
from labtally.sources.tables import SCHEMAS, read_experiments, table_path

REPLAY_BATCHES = 3
FILE_AGE_SETTING = "spark.labtally.maxFileAge"

# Without a watermark, state is unbounded, so store it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, Batch], None],
    every: str | None = None,
    aggregated: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch.

    `every` is the trigger interval; if unset, the query processes the available input and stops.
    Spark retries an unfinished batch with the same id, so a handler that passes the `Batch` to
    its table writes is exactly-once. For an `aggregated` stream it receives the updated groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # State is committed only when the batch is read, which a retry would otherwise skip.
            handler(
                materialize(batch_df) if aggregated else batch_df,
                Batch(job_name, batch_id),
            )

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if aggregated else "append")
        .option("checkpointLocation", warehouse.path(f"checkpoints/{job_name}"))
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs; a query copies them when it starts."""
    defaults = dict(STATE_DEFAULTS)
    if is_local_session(spark):
        # Each partition opens its own state store, and adaptive execution cannot coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader for new files of any age; by default Spark skips those over a week old.

    The stream then tracks every file name. If files arrive with a current modification time,
    set `FILE_AGE_SETTING`, for example to `30d`, to evict older entries.
    """
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get(FILE_AGE_SETTING, "36500d")
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_experiment_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream experiment rows from the Parquet files that arrive in `input_dir`."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["user_experiments"])
        .parquet(input_dir)
    )


def replay(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all experiments in `data_dir` as a stream of about `num_batches` micro-batches.

    The table is streamed in place, unless it has too few files and must be split first.
    """
    experiments = read_experiments(spark, data_dir)
    input_dir = table_path(data_dir, "user_experiments")
    num_files = count_input_files(experiments)
    if num_files < max(num_batches, 2):
        input_dir = new_scratch_path(spark, "replay")
        experiments.write.option(
            "maxRecordsPerFile", math.ceil(experiments.count() / num_batches)
        ).parquet(input_dir)
        num_files = count_input_files(
            spark.read.schema(experiments.schema).parquet(input_dir)
        )
    return read_experiment_stream(spark, input_dir, math.ceil(num_files / num_batches))
