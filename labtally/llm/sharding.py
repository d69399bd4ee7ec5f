"""Partition a table into size-balanced shards with a k-d tree, using only DataFrame functions.

Rows with similar metadata are co-located, so readers that filter on it can skip most shards. The
tree is built level by level on a narrow table of sizes and coordinates. One range-partitioned pass
computes the exact weighted medians of all nodes in a level, so no node has to fit in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_join
from labtally.operators.ordering import add_prefix_sums, add_group_row_number
from labtally.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# One row per node or oversized group is broadcast, so the number of shards is capped.
MAX_SHARDS = 1_000_000
# A group stays in one shard unless it exceeds this fraction of the average shard size.
MAX_GROUP_SHARE = 0.25


def categorical_coordinate(value: Column) -> Column:
    """Hash a categorical value to a numeric coordinate, so equal values get equal coordinates."""
    return F.hash(value)


def assign_shards(
    df: DataFrame,
    carried: Sequence[Column | str],
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's `carried` columns with its zero-based `shard` and `slot` in that shard.

    Specify either `target_bytes` per shard or the number of `shards`. Each node is split along its
    widest numeric dimension, relative to the whole table, until it maps to a single shard. Rows
    with the same `group` are co-located unless the group exceeds `MAX_GROUP_SHARE`.

    Ties are broken by the group hash, so equal coordinates don't cause skew. Null and non-finite
    coordinates sort first, and a null or non-positive size counts as 1. Duplicate rows each get a
    slot. Small inputs may leave some shards empty, and empty input returns no rows.
    """
    if (target_bytes is None) == (shards is None) or not dimensions:
        raise ValueError(
            "Give either target_bytes or shards, and at least one dimension"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    coordinates = [dimension.cast("double") for dimension in dimensions]
    points, metrics = materialize_with_metrics(
        df.select(
            F.struct(*carried).alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            F.xxhash64(group).alias("group"),
            F.greatest(size.cast("long"), F.lit(1)).alias("bytes"),
            *[
                F.when(F.abs(x) < math.inf, x).alias(axis)
                for x, axis in zip(coordinates, axes)
            ],
        ),
        total=F.sum("bytes"),
        **{axis: F.max(axis) - F.min(axis) for axis in axes},
    )
    total_bytes = metrics.pop("total") or 1
    if shards is None:
        shards = math.ceil(total_bytes / target_bytes)
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")

    points = _assign_atomic_units(points, MAX_GROUP_SHARE * total_bytes / shards)
    units = points.groupBy("unit").agg(
        F.sum("bytes").alias("bytes"), *[F.min(axis).alias(axis) for axis in axes]
    )
    nodes = materialize(units.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)}))
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, metrics)

    sharded_df = points.select("unit", "row", "row_id").join(
        nodes.select("unit", "shard"), "unit"
    )
    numbered_df = add_group_row_number(
        sharded_df, ["shard"], ["unit", "row_id"], "place"
    )
    row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("place") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    size: Column,
    dimensions: Sequence[Column],
    group: Column,
    **kwargs,
) -> None:
    """Write all rows as Parquet, partitioned into `shard=N` directories and sorted by `slot`.

    Sharding arguments are forwarded to `assign_shards`. Only a digest of each row is carried
    through shard assignment.
    """
    payload_df = df.drop("shard", "slot")
    row = F.struct(*[f"`{name.replace('`', '``')}`" for name in payload_df.columns])
    digest = F.struct(F.xxhash64(row), F.md5(F.to_json(row))).alias("digest")
    with scratch_scope(df.sparkSession):
        assignments = assign_shards(df, [digest], size, dimensions, group, **kwargs)
        distinct_df = payload_df.select(digest, row.alias("row")).dropDuplicates(
            ["digest"]
        )
        (
            lookup_join(materialize(assignments), distinct_df, "digest")
            .select("row.*", "shard", "slot")
            .repartitionByRange("shard", "slot")
            .sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard")
            .parquet(path)
        )


def _assign_atomic_units(points: DataFrame, max_group_bytes: float) -> DataFrame:
    """Add the indivisible `unit` key: one per group, or one per row for oversized groups."""
    is_oversized = (F.sum("bytes") > max_group_bytes).alias("heavy")
    oversized_groups = materialize(
        points.groupBy("group").agg(is_oversized).filter("heavy")
    )
    member = F.when(F.col("heavy"), F.col("row_id")).otherwise(-1).alias("member")
    return points.join(F.broadcast(oversized_groups), "group", "left").withColumn(
        "unit", F.struct("group", member)
    )


@keeps_only_result
def _split_nodes(units: DataFrame, table_widths: dict[str, float | None]) -> DataFrame:
    """Grow the tree by one level. Each node covers `leaves` shards, starting at `shard`."""
    widths = [
        (F.max(axis) - F.min(axis)) / (width or 1.0)
        for axis, width in table_widths.items()
    ]
    widths = F.array(*map(F.zeroifnull, widths))
    split_axes = units.groupBy("shard").agg(
        F.array_position(widths, F.array_max(widths)).cast("int").alias("widest")
    )
    coordinate = F.element_at(F.array(*table_widths), F.col("widest")).alias(
        "coordinate"
    )
    keyed_units = units.join(F.broadcast(split_axes), "shard").withColumn(
        "order", F.struct(coordinate, "unit")
    )
    left_leaves = F.shiftright("leaves", 1)
    midpoint = (F.col("prior_bytes") + F.col("bytes") / 2) / F.col("group_bytes")
    is_left = midpoint < left_leaves / F.col("leaves")
    child_columns = {
        "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(F.col("leaves") - left_leaves),
    }
    prefix_sums = add_prefix_sums(keyed_units, ["shard"], "order", ["bytes"])
    return prefix_sums.withColumns(child_columns).select(*units.columns)
