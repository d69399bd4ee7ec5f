"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in path length. Each step is a per-node minimum followed
by a lookup join, so a hub's neighbours are never collected in a single task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_join
from labtally.scratch import materialize, materialize_with_metrics, release


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, and add the component `size`.

    `nodes` has one column of distinct, non-null ids, and `links` has two columns of those ids.
    """
    endpoints = links.toDF("one", "other").filter(F.col("one") != F.col("other"))
    edges = materialize(
        endpoints.select(F.greatest("one", "other"), F.least("one", "other"))
        .toDF("high", "low")
        .distinct()
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        previous_edges = edges
        edges, changed = _materialize_step(next(steps)(edges.select("high", "low")))
        release(previous_edges)
        unchanged_steps = 0 if changed else unchanged_steps + 1

    labelled = materialize(
        nodes.toDF("node")
        .join(edges.select("high", "low").toDF("node", "component"), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    release(edges)
    sizes = labelled.groupBy("component").agg(F.count("*").alias("size"))
    return lookup_join(labelled, sizes, "component").select("node", "component", "size")


def _find_smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _find_smallest_neighbours(edges).toDF("low", "smallest")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    changed = F.col("low") != F.col("smallest")
    return lookup_join(edges, _find_smallest_neighbours(edges), "high").select(
        F.when(changed, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("smallest").alias("low"),
        changed.alias("moved"),
    )


def _materialize_step(updated_edges: DataFrame) -> tuple[DataFrame, bool]:
    deduplicated = updated_edges.groupBy("high", "low").agg(
        F.max("moved").alias("moved")
    )
    edges, metrics = materialize_with_metrics(deduplicated, moved=F.max("moved"))
    return edges, bool(metrics["moved"])
