"""Skew-aware equi-joins that distribute hot keys across many tasks.

A screening robot, a common reagent or one large file can account for a large share of all rows.
Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come
directly from a shuffle, which excludes the common case of joining rows to their per-key aggregate.
"""

import re
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.scratch import materialize

HOT_KEY_SHARE = 0.001
# Salts are hash-partitioned, so several are needed per partition to balance the load.
SALTS_PER_PARTITION = 8
MAX_SALTS = 4000
# Maximum number of 64-bit words (one per row) in the Bloom filter that `sparse_join` broadcasts.
FILTER_WORDS = 1 << 21

# Logical plan nodes that produce rows in the same order when a task is retried.
_ORDER_PRESERVING_NODES = (
    "LogicalRelation LocalRelation Range Project Filter Generate Union".split()
)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(
        rows._jdf.queryExecution().optimizedPlan()
    ) <= _get_broadcast_threshold(rows)


def sources_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the combined source tables of `rows` are within the broadcast threshold.

    This also detects small results of upstream joins, whose size Spark greatly overestimates.
    """
    return input_bytes(rows) <= _get_broadcast_threshold(rows)


def materialize_unless_small(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Materialize rows that are read several times, unless they or their `source` are small."""
    return (
        rows
        if sources_fit_broadcast(rows if source is None else source)
        else materialize(rows)
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total stored size of the source tables of `rows`, or a huge value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


class HotKeys:
    """Lazily detects the keys that account for more than `HOT_KEY_SHARE` of a table's rows."""

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self.keys = keys

    @cached_property
    def hashes(self) -> list[int]:
        """Hashes of the hot keys: fewer than `1 / HOT_KEY_SHARE`, regardless of table size."""
        hashed = self.rows.select(F.xxhash64(*self.keys).alias("key_hash"))
        # `freqItems` returns a superset of the hot keys. Counting all keys would shuffle a row each.
        frequent_items = hashed.freqItems(["key_hash"], HOT_KEY_SHARE).toDF("suspects")
        candidates = F.broadcast(
            frequent_items.select(F.explode("suspects").alias("suspect"))
        )
        joined = hashed.join(candidates, F.col("key_hash") == F.col("suspect"), "left")
        counts = dict(joined.groupBy("suspect").count().collect())
        threshold = max(sum(counts.values()) * HOT_KEY_SHARE, 1)
        return [
            key
            for key, count in counts.items()
            if key is not None and count > threshold
        ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a `lookup` that has few rows per key.

    Equivalent to `rows.join(lookup, on, how)`, with the same plan if `rows` is small or Spark will
    broadcast the lookup. Otherwise hot keys are salted, and only their lookup rows are replicated
    once per salt. Detecting hot keys rereads the key columns of `rows`, so pass a scan or a
    materialized table, or supply `hot` from a table that is cheaper to read.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A lookup join cannot be {how!r}: it would repeat unmatched lookup rows"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if sources_fit_broadcast(rows) or fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    hot_hashes = (hot or HotKeys(rows, *keys)).hashes
    if not hot_hashes:
        return rows.join(lookup, keys, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts_per_hot_key = min(num_partitions * SALTS_PER_PARTITION, MAX_SALTS)
    salt_count = F.when(
        F.xxhash64(*keys).isin(hot_hashes), salts_per_hot_key
    ).otherwise(1)
    salt = F.pmod(_deterministic_salt(rows), salt_count).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted = rows.withColumn("_salt", salt)
    return salted.join(
        lookup.withColumn("_salt", all_salts), [*keys, "_salt"], how
    ).drop("_salt")


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    join: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Run a `lookup_join` in which most `rows` have no match, without shuffling those rows.

    Rows rejected by a Bloom filter of the lookup keys bypass the join. The rest go through the
    exact `join`, so a saturated filter affects performance but not correctness. Both tables are
    read several times, and should be scans or materialized.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A sparse join cannot be {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    join = join or partial(lookup_join, hot=HotKeys(rows, *keys))
    if sources_fit_broadcast(rows) or fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        # Skip the Bloom filter: equal values of different types have different hashes.
        return join(rows, lookup, keys, how)

    def hash_bit(shift: int) -> Column:
        bit_index = F.shiftright(F.xxhash64(*keys), shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)

    word_index = F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS))
    mask = hash_bit(48).bitwiseOR(hash_bit(54))
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    joined = join(
        probed.filter(may_match).drop(*bloom_filter.columns), lookup, keys, how
    )
    if how in ("inner", "semi"):
        return joined
    unmatched = probed.filter(~may_match).drop(*bloom_filter.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _deterministic_salt(rows: DataFrame) -> Column:
    """A number that differs between a key's rows, even if they all start in one partition.

    A repeated task must get the same numbers again, or rows would be lost and doubled. Straight
    from a scan, a row's position does that. After a shuffle the order can change, and with it sums
    of floats and collected lists, so the partition number and the other values are hashed instead.
    """
    if _has_deterministic_order(rows._jdf.queryExecution().optimizedPlan()):
        return F.xxhash64(F.monotonically_increasing_id())
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search("float|double|array|map", dtype)
    ]
    return F.xxhash64(F.spark_partition_id(), *[f"`{name}`" for name in stable_cols])


def _has_deterministic_order(plan) -> bool:
    children = (plan.children().apply(index) for index in range(plan.children().size()))
    return plan.nodeName() in _ORDER_PRESERVING_NODES and all(
        map(_has_deterministic_order, children)
    )


def anti_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is null or absent from `lookup`. Both sides may be skewed."""
    return lookup_join(rows, lookup.select(key).distinct(), key, "anti")


def full_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Compute a full outer join from one-sided joins, which can be broadcast or salted.

    Hot keys in `rows` are salted. A large `lookup` uses an inner join so that AQE can split its
    skewed partitions as well. Both tables are read several times, and should be scans or
    materialized.
    """
    if fits_broadcast(lookup):
        left_joined = lookup_join(rows, lookup, key, "left")
    else:
        hot = HotKeys(rows, key)
        unmatched = lookup_join(rows, lookup.select(key).distinct(), key, "anti", hot)
        left_joined = lookup_join(rows, lookup, key, hot=hot).unionByName(
            unmatched, allowMissingColumns=True
        )
    return left_joined.unionByName(
        anti_join(lookup, rows, key), allowMissingColumns=True
    )
