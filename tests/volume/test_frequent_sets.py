"""Small baskets are not joined against every frequently co-occurring compound."""

from labtally.plans.mixtures import find_frequent_itemsets


def test_small_baskets_shuffle_only_their_own_subsets(busy_lab, shuffled_by):
    assert (
        shuffled_by(lambda: find_frequent_itemsets(busy_lab.experiments).collect()).rows
        < 200_000
    )
