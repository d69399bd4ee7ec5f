"""Each PageRank iteration shuffles scores rather than baskets."""

from labtally.operators.centrality import basket_pagerank
from labtally.operators.usage import deduplicate_baskets


def test_total_shuffled_rows_stay_below_basket_count(busy_lab, shuffled_by):
    baskets = deduplicate_baskets(busy_lab.experiments)
    assert shuffled_by(lambda: basket_pagerank(baskets)).rows < baskets.count()
