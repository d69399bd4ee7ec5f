"""Exact order statistics per group, without collecting a group's values in a single task."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.ordering import add_prefix_sums

PositionFn = Callable[[Column], Column]


def compute_order_statistics(
    df: DataFrame, group_col: str, value_col: str, positions: Mapping[str, PositionFn]
) -> DataFrame:
    """Return each group's `value_count` and the value at each named position in ascending order.

    Each position function maps the number of values to a 0-based index. Nulls are ignored.
    """
    histogram = (
        df.dropna(subset=[group_col, value_col]).groupBy(group_col, value_col).count()
    )
    cumulative_counts = add_prefix_sums(histogram, [group_col], value_col, ["count"])
    start = F.col("prior_count")
    total = F.col("group_count")
    statistics = [
        F.max(
            F.when(
                position(total).between(start, start + F.col("count") - 1),
                F.col(value_col),
            )
        )
        for position in positions.values()
    ]
    return cumulative_counts.groupBy(group_col).agg(
        F.sum("count").alias("value_count"),
        *[statistic.alias(name) for statistic, name in zip(statistics, positions)],
    )


def compute_quartiles(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's `value_count` and the interpolated `q1` and `q3` of an integer column.

    The quartiles are decimals, so they stay exact over the whole 64-bit range.
    """
    positions = {
        "below_1": lambda n: F.floor((n - 1) / 4),
        "above_1": lambda n: F.ceil((n - 1) / 4),
        "below_3": lambda n: F.floor(3 * (n - 1) / 4),
        "above_3": lambda n: F.ceil(3 * (n - 1) / 4),
    }

    def interpolate_quartile(quartile: int) -> Column:
        lower = F.col(f"below_{quartile}").cast("decimal(20,0)")
        remainder = (quartile * (F.col("value_count") - 1) % 4).cast("decimal(1,0)")
        interpolated = lower + (F.col(f"above_{quartile}") - lower) * remainder / 4
        return interpolated.cast("decimal(22,2)").alias(f"q{quartile}")

    statistics = compute_order_statistics(df, group_col, value_col, positions)
    return statistics.select(
        group_col, "value_count", interpolate_quartile(1), interpolate_quartile(3)
    )
