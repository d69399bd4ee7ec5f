"""Row numbers and running totals for groups of any size.

A plain window function sends each group to a single task. These operators use range partitioning
instead, which splits a large group across partitions, and then add an offset to each partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_join
from labtally.scratch import materialize

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_place": row_index})
    )


def add_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based global row number in the given order."""
    partitioned = _sort_into_partitions(df, order_by)
    # Safe to collect: one entry per shuffle partition, regardless of row count.
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[F.col("_slice")]
    return partitioned.withColumn(output_col, offset + F.col("_place")).drop(
        "_slice", "_place"
    )


def add_group_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and `group_size`. Group keys must not be null."""
    numbered = add_row_number(df, [*group_cols, *order_by], "_number")
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("_number").alias("_first"), F.count("*").alias("group_size")
    )
    return (
        lookup_join(numbered, group_stats, group_cols)
        .withColumn(output_col, F.col("_number") - F.col("_first") + 1)
        .drop("_number", "_first")
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so each task emits at most `n` rows
    per group. This applies to limits below `spark.sql.optimizer.windowGroupLimitThreshold`; for
    larger limits, filter the result of `add_group_row_number`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def add_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add the per-group exclusive prefix sum and the group total for each value column.

    The sums are named `prior_<column>` and `group_<column>`. Expects one row per group and
    `order_col` value, and no nulls in the group keys or value columns.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    partition_window = Window.partitionBy(*group_cols, "_slice")

    def exclusive_prefix_sum(name: str, window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(name).over(running_window) - F.col(name)

    offsets, totals = {}, {}
    for name in value_cols:
        prefix_offset_col = f"_earlier_{name}"
        total_offset_col = f"_elsewhere_{name}"
        offsets[prefix_offset_col] = exclusive_prefix_sum(
            name, group_window.orderBy("_slice")
        )
        offsets[total_offset_col] = F.sum(name).over(group_window) - F.col(name)
        local_prefix_sum = exclusive_prefix_sum(
            name, partition_window.orderBy(order_col)
        )
        totals[f"prior_{name}"] = local_prefix_sum + F.zeroifnull(prefix_offset_col)
        totals[f"group_{name}"] = F.sum(name).over(partition_window) + F.zeroifnull(
            total_offset_col
        )

    # At most two rows per partition, since only its first and last groups can span partitions.
    boundary_offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .withColumns({**offsets, "_slices": F.count("*").over(group_window)})
        .filter(F.col("_slices") > 1)
        .select(*group_cols, "_slice", *offsets)
    )
    return (
        partitioned.join(F.broadcast(boundary_offsets), [*group_cols, "_slice"], "left")
        .withColumns(totals)
        .drop("_slice", *offsets)
    )
