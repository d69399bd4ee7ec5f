"""Exact Jaccard similarity join using the PPJoin filters (Xiao, Wang, Lin and Yu, 2008).

Each set is sorted by ascending item frequency. Similar sets must share an item in their prefixes,
so candidate pairs are generated only from rare items, and a very common item does not cause a
cross join. Sets are stored as one row per item throughout, so they can be any size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import HotKeys, lookup_join
from labtally.operators.ordering import add_group_row_number
from labtally.scratch import materialize


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs `owner_a` < `owner_b` with `similarity` >= `threshold` and their `shared` count.

    `members` has two columns, owner and item, with distinct rows and no nulls. Sets with fewer
    than `min_size` items are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)

    def meets_threshold(overlap: Column, union_size: Column) -> Column:
        return (
            overlap * threshold_ratio.denominator
            >= union_size * threshold_ratio.numerator
        )

    members = materialize(members.toDF("owner", "item"))
    ordered = _order_items_by_frequency(members, min_size)
    size = F.col("size")
    remaining = F.col("remaining")
    # Prefix filter: the overlap is at most `remaining` at the first shared item. The union size is
    # at least `size`, and at least `2 * size - remaining` if the other set is no smaller.
    probe_prefixes = ordered.filter(meets_threshold(remaining, size))
    index_prefixes = ordered.filter(meets_threshold(remaining, 2 * size - remaining))
    index_prefixes = index_prefixes.withColumnsRenamed(
        {name: f"small_{name}" for name in ordered.columns if name != "item"}
    )

    size_sum = size + F.col("small_size")
    # Bitmap filter: each differing bit implies at least one item in the symmetric difference.
    hamming_distance = F.bit_count(F.col("bitmap").bitwiseXOR(F.col("small_bitmap")))
    max_overlap = F.least(
        "remaining", "small_remaining", F.floor((size_sum - hamming_distance) / 2)
    )
    candidates = materialize(
        lookup_join(probe_prefixes, index_prefixes, "item")
        .filter(_precedes("small_size", "small_owner", "size", "owner"))
        .filter(meets_threshold(max_overlap, size_sum - max_overlap))
        .select("small_owner", "owner", size_sum.alias("both_sizes"))
        .distinct()
    )

    overlap = F.col("shared")
    union_size = F.col("both_sizes") - F.col("shared")
    return (
        lookup_join(members.toDF("small_owner", "item"), candidates, "small_owner")
        .join(members, ["owner", "item"], "semi")
        .groupBy("small_owner", "owner", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .filter(meets_threshold(overlap, union_size))
        .select(
            F.least("small_owner", "owner").alias("owner_a"),
            F.greatest("small_owner", "owner").alias("owner_b"),
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _order_items_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Add each member's set `size`, set `bitmap` and inclusive suffix length (`remaining`).

    Every item flips one of the bitmap's 64 bits (Sandes, Teodoro and Melo, 2020).
    """
    frequencies = members.groupBy("item").agg(F.count("*").alias("frequency"))
    item_bit = F.expr("shiftleft(1L, pmod(hash(item), 64))")
    bitmaps = members.groupBy("owner").agg(F.bit_xor(item_bit).alias("bitmap"))
    ranked = add_group_row_number(
        lookup_join(members, frequencies, "item"),
        ["owner"],
        ["frequency", "item"],
        "position",
    )
    size = F.col("group_size")
    return materialize(
        lookup_join(ranked, bitmaps, "owner", hot=HotKeys(members, "owner"))
        .filter(size >= min_size)
        .select("owner", "item", size, "bitmap", size - F.col("position") + 1)
        .toDF("owner", "item", "size", "bitmap", "remaining")
    )


def _precedes(size: str, owner: str, other_size: str, other_owner: str) -> Column:
    same_size = F.col(size) == F.col(other_size)
    return (F.col(size) < F.col(other_size)) | (
        same_size & (F.col(owner) < F.col(other_owner))
    )
