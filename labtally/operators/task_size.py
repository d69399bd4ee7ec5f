"""Limit the memory usage of tasks that aggregate high-cardinality keys.

Such a task's hash table is at least ten times the size of its compressed input, and grows with
the data volume if the partition count stays fixed.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from labtally.operators.joins import input_bytes
from labtally.session import setting

TASK_BYTES = 8 << 20
# Approximate ratio of shuffle size to stored size.
SHUFFLE_EXPANSION = 3
MAX_PARTITIONS = 10_000


@contextmanager
def small_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark to scan and shuffle `tables` in tasks of about `TASK_BYTES`."""
    spark = tables[0].sparkSession
    required_partitions = (
        SHUFFLE_EXPANSION * sum(map(input_bytes, tables)) // TASK_BYTES
    )
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        configured_partitions, min(required_partitions, MAX_PARTITIONS)
    )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(TASK_BYTES)),
        setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TASK_BYTES)
        ),
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
    ):
        yield
