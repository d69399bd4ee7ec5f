"""PageRank on the item co-occurrence graph, without materializing its edges.

The score an item receives from a basket is the basket's total minus its own contribution. Each
iteration is therefore linear in basket size, whereas the number of edges would be quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.matrix import SparseMatrix
from labtally.operators.usage import explode_baskets
from labtally.scratch import materialize_with_metrics, release

MAX_ITERATIONS = 200


def basket_pagerank(
    baskets: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute the PageRank `score` of each non-isolated `item` from `deduplicate_baskets`.

    Scores average 1. An edge's weight is the total weight of the baskets containing both items.
    Edges are symmetric, so Chebyshev extrapolation (Golub and Varga, 1961) applies and converges in
    fewer iterations than plain power iteration.

    Each score's relative error is at most `tolerance`. The bound follows from the residuals: the
    teleport term propagates to the scores themselves, and the weighted degrees to a multiple of
    themselves, so residuals bounded by a small combination of the two imply an equally small error.
    """
    baskets = baskets.filter(F.col("size") > 1)
    with SparseMatrix(baskets.select("items", "weight")) as matrix:
        return _iterate_pagerank(explode_baskets(baskets), matrix, damping, tolerance)


def _iterate_pagerank(
    basket_items: DataFrame, matrix: SparseMatrix, damping: float, tolerance: float
) -> DataFrame:
    teleport = 1 - damping
    weight, degree, score, power_iterate = map(
        F.col, ("weight", "links", "score", "plain")
    )

    materialized, metrics = materialize_with_metrics(
        basket_items.groupBy("item").agg(
            F.sum(weight * (F.col("size") - 1)).alias("links"),
            F.sum(weight).alias("own_weight"),
        ),
        mean_links=F.avg(degree),
    )
    degree_per_score = (metrics["mean_links"] or 1.0) / damping
    initial_score = teleport + degree / degree_per_score
    state = materialized.withColumns(
        {"score": initial_score, "previous": initial_score}
    )

    extrapolation = 1.0
    for iteration in range(MAX_ITERATIONS):
        contributions = matrix.gram_product(
            state.select("item", (score / degree).alias("received"))
        )
        neighbour_contribution = (
            F.col("received") - F.col("own_weight") * score / degree
        )
        extrapolated = extrapolation * (power_iterate - F.col("previous")) + F.col(
            "previous"
        )
        state, metrics = materialize_with_metrics(
            state.join(contributions, "item")
            .withColumn("plain", teleport + damping * neighbour_contribution)
            .withColumns({"score": extrapolated, "previous": score})
            .drop("received"),
            residual=F.max(
                F.abs(power_iterate - F.col("previous"))
                / (1 + degree / degree_per_score)
            ),
            links_per_score=F.max(degree / F.greatest(power_iterate, F.lit(teleport))),
        )
        release(materialized)
        materialized = state
        scale_factor = (metrics["links_per_score"] or 0.0) / degree_per_score
        if (metrics["residual"] or 0.0) / teleport * (1 + scale_factor) <= tolerance:
            return state.select("item", power_iterate.alias("score"))
        degree_per_score *= scale_factor
        extrapolation = 1 / (1 - damping**2 * (extrapolation if iteration else 2) / 4)
    raise ArithmeticError(f"PageRank did not reach a tolerance of {tolerance}")
