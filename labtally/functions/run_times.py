"""Additive aggregates of experiment counts and run times, with support for retractions.

The sum is a decimal: it cannot overflow and, unlike a floating-point sum, does not depend on row
order. The mean is therefore deterministic regardless of partitioning or batching, which change
detection relies on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_COLUMNS = ("experiment_count", "timed_count", "run_time_sum")


def aggregate_run_totals(weight: Column | None = None, scale: int = 0) -> list[Column]:
    """Aggregate experiment rows into `TOTAL_COLUMNS`, keeping `scale` decimal places.

    A weight of -1 retracts a row.
    """
    run_time = F.col("experiment_run_time").cast(f"decimal({19 + scale},{scale})")
    if weight is None:
        row_count, timed_count, run_time_sum = (
            F.count("*"),
            F.count("experiment_run_time"),
            F.sum(run_time),
        )
    else:
        row_count = F.sum(weight)
        timed_count = F.sum(F.when(run_time.isNotNull(), weight).otherwise(0))
        run_time_sum = F.sum(run_time * weight)
    run_time_sum = F.coalesce(run_time_sum, F.lit(0)).cast(f"decimal(38,{scale})")
    return [
        total.alias(name)
        for total, name in zip((row_count, timed_count, run_time_sum), TOTAL_COLUMNS)
    ]


def merge_totals() -> list[Column]:
    """Sum the partial aggregates in `TOTAL_COLUMNS`."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_run_time(prefix: str = "") -> Column:
    """Compute the mean of non-null run times from `TOTAL_COLUMNS`, or null if there are none."""
    return F.try_divide(
        F.col(f"{prefix}run_time_sum").cast("double"), f"{prefix}timed_count"
    )


def positive_run_time() -> Column:
    """Return the run time, or null if it is zero or negative (an invalid measurement)."""
    return F.when(F.col("experiment_run_time") > 0, F.col("experiment_run_time"))
