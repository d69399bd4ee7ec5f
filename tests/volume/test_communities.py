"""Each label propagation iteration shuffles labels rather than edges."""

from labtally.operators.communities import detect_bipartite_communities
from labtally.operators.usage import count_user_compound_uses
from labtally.scratch import materialize


def test_edges_are_not_shuffled_every_iteration(busy_lab, shuffled_by):
    edges = materialize(count_user_compound_uses(busy_lab.experiments))
    assert (
        shuffled_by(lambda: detect_bipartite_communities(edges)).rows
        < 4 * edges.count()
    )


def test_community_label_ties_resolve_to_greatest_id(spark):
    rows = [("u", "10", 1), ("u", "9", 1), ("v", "b", 1), ("v", "a", 1), (None, "z", 1)]
    communities = detect_bipartite_communities(
        spark.createDataFrame(rows, "l string, r string, w bigint")
    )
    assert sorted(map(tuple, communities.left.collect())) == [
        ("u", 2, "9", 2),
        ("v", 2, "b", 2),
    ]
