"""Bipartite community detection using label propagation that maximises bipartite modularity.

The two sides are updated alternately (Barber, 2007). Each node joins the community in which its
edge weight most exceeds the weight expected from that community's volume, so hubs do not collapse
the graph into one community. Adjacency lists are built once per side; each update transfers only
the node labels.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import lookup_join, sparse_join
from labtally.operators.matrix import Block, SparseMatrix
from labtally.operators.ordering import add_row_number
from labtally.operators.task_size import small_tasks
from labtally.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Nodes with more edges than this are hubs, and are split into adjacency rows of about this size.
HUB_EDGE_THRESHOLD = 250_000
# Hub detection hashes nodes into buckets, using this many per `HUB_EDGE_THRESHOLD` edges.
BUCKETS_PER_HUB = 8


class Communities(NamedTuple):
    """Each side's nodes with their `community`, `degree` and intra-community weight (`inside`)."""

    left: DataFrame
    right: DataFrame
    modularity: float


class _LabelUpdate(NamedTuple):
    """One side's updated labels, the resulting modularity, and the backing scratch tables."""

    nodes: DataFrame
    modularity: float
    tables: list[DataFrame]


def detect_bipartite_communities(
    edges: DataFrame, max_passes: int = 200, min_gain: float = 0.005
) -> Communities:
    """Detect communities in `edges`: distinct rows of left node, right node and integer weight.

    Iterates until a pass over both sides improves modularity by less than `min_gain`, and raises
    if it does not converge within `max_passes`. Integer weights sum exactly, so the result does
    not depend on how the edges are partitioned.
    """
    left_col, right_col, weight_col = edges.columns
    edges, edge_metrics = materialize_with_metrics(
        edges, total=F.sum(weight_col), count=F.count("*")
    )
    total_weight = float(edge_metrics["total"] or 1)
    dtypes = dict(edges.dtypes)
    gain = F.col("inside") - F.col("degree") * (F.col("volume") / total_weight)
    modularity_expr = (
        F.zeroifnull(F.sum(F.when(~F.col("partial"), gain))) / total_weight
    )

    adjacency, hubs, has_hubs = {}, {}, {}
    for side, other_side in ((left_col, right_col), (right_col, left_col)):
        side_edges = edges.select(side, other_side, weight_col).dropna(subset=side)
        hubs[side], has_hubs[side] = materialize_with_count(
            _find_hubs(side_edges, edge_metrics["count"])
        )
        with small_tasks(edges):
            adjacency[side] = materialize(_build_adjacency_rows(side_edges, hubs[side]))
    release(edges)

    # Seed one community per right node. Numeric labels are smaller than ids and sort the same way.
    label_type = "int" if edge_metrics["count"] < 2**31 else "bigint"
    degrees = adjacency[right_col].filter(~F.col("partial")).select("node", "degree")
    degrees = degrees.union(hubs[right_col].select(right_col, "degree"))
    seeds = add_row_number(degrees, ["node"], "community")
    seeds = seeds.withColumn("community", F.col("community").cast(label_type))

    def update_labels(
        side: str, matrix: SparseMatrix, neighbours: DataFrame
    ) -> _LabelUpdate:
        volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
        labels = neighbours.select(
            F.col(neighbours.columns[0]).alias("item"), "community"
        )
        assignments = matrix.map_blocks(
            lookup_join(labels, volumes, "community"),
            partial(_select_best_communities, total=total_weight),
            f"node {dtypes[side]}, degree bigint, partial boolean, "
            f"community {label_type}, volume bigint, inside bigint",
        )
        results = [materialize_with_metrics(assignments, gained=modularity_expr)]
        if has_hubs[side]:
            hub_labels = (
                results[0][0]
                .filter("partial")
                .groupBy("node", "degree", "community", "volume")
                .agg(F.sum("inside").alias("inside"))
                .groupBy("node", "degree")
                .agg(
                    F.max(F.struct(gain, "community", "volume", "inside")).alias("best")
                )
                .select("node", "degree", F.lit(False).alias("partial"), "best.*")
            )
            results.append(
                materialize_with_metrics(
                    hub_labels.select(*assignments.columns), gained=modularity_expr
                )
            )
        tables = [table for table, _ in results]
        nodes = reduce(DataFrame.union, tables).filter(~F.col("partial"))
        nodes = nodes.select(F.col("node").alias(side), "degree", "community", "inside")
        return _LabelUpdate(
            nodes, sum(metrics["gained"] for _, metrics in results), tables
        )

    right_nodes = seeds.select("node", "degree", "community")
    modularity = float("-inf")
    to_release = [*adjacency.values(), *hubs.values()]
    with SparseMatrix(adjacency[left_col]) as left_matrix, SparseMatrix(
        adjacency[right_col]
    ) as right_matrix:
        for _ in range(max_passes):
            previous_modularity = modularity
            left_nodes, _, left_tables = update_labels(
                left_col, left_matrix, right_nodes
            )
            right_nodes, modularity, right_tables = update_labels(
                right_col, right_matrix, left_nodes
            )
            release(*to_release)
            to_release = left_tables + right_tables
            if modularity - previous_modularity < min_gain:
                relabelled = [
                    _relabel_communities(seeds, nodes)
                    for nodes in (left_nodes, right_nodes)
                ]
                release(*to_release)
                return Communities(*relabelled, modularity)
    raise ArithmeticError(f"The communities did not settle within {max_passes} passes")


def _relabel_communities(seeds: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each numeric community label with its seed node's id and materialize the result."""
    seed_ids = seeds.select("community", F.col("node").alias("_founder"))
    relabelled = lookup_join(nodes, seed_ids, "community").withColumn(
        "community", F.col("_founder")
    )
    return materialize(relabelled.select(*nodes.columns))


def _find_hubs(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return each hub's `degree` and `row_count`, pruning buckets too small to contain a hub."""
    node_col, _, weight_col = edges.columns
    bucket = F.pmod(
        F.xxhash64(node_col),
        F.lit(edge_count * BUCKETS_PER_HUB // HUB_EDGE_THRESHOLD + 1),
    )
    # Safe to broadcast: at most one row per `HUB_EDGE_THRESHOLD` edges.
    large_buckets = (
        edges.groupBy(bucket.alias("_bucket"))
        .count()
        .filter(F.col("count") > HUB_EDGE_THRESHOLD)
    )
    return (
        edges.join(
            F.broadcast(large_buckets.select("_bucket")),
            bucket == F.col("_bucket"),
            "semi",
        )
        .groupBy(node_col)
        .agg(
            F.sum(weight_col).alias("degree"),
            F.ceil(F.count("*") / HUB_EDGE_THRESHOLD).alias("row_count"),
        )
        .filter("row_count > 1")
    )


def _build_adjacency_rows(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Build each node's weighted adjacency list, splitting hubs into several `partial` rows."""
    node_col, neighbour_col, weight_col = edges.columns
    edge = F.struct(
        F.col(neighbour_col).alias("item"),
        F.col(weight_col).cast("bigint").alias("entry"),
    )
    return (
        sparse_join(edges, hubs, node_col, "left")
        .withColumn("part", F.pmod(F.xxhash64(neighbour_col), "row_count"))
        # Sorting makes repeated node ids adjacent, so they compress very well in the shuffle.
        .sortWithinPartitions(node_col)
        .repartition(node_col, "part")
        .groupBy(node_col, "part", "degree")
        .agg(
            F.collect_list(F.when(F.col(neighbour_col).isNotNull(), edge)).alias(
                "ties"
            ),
            F.sum(weight_col).alias("row_weight"),
        )
        .select(
            F.col(node_col).alias("node"),
            F.coalesce("degree", "row_weight").alias("degree"),
            F.col("part").isNotNull().alias("partial"),
            F.col("ties.item").alias("items"),
            F.col("ties.entry").alias("entries"),
        )
    )


def _select_best_communities(block: Block, labels: pa.Table, total: float) -> pa.Table:
    """Select each row's best community, breaking ties by largest label; `partial` rows keep all."""
    rank = pc.rank(labels["community"], tiebreaker="dense").to_numpy().astype(np.int64)
    group_keys = block.row * (len(rank) + 1) + rank[block.column]
    order = np.argsort(group_keys)
    group_starts = np.flatnonzero(np.diff(group_keys[order], prepend=-1))
    internal_weight = np.add.reduceat(block.value[order], group_starts)
    row_idx = block.row[order[group_starts]]
    col_idx = block.column[order[group_starts]]

    degree = block.rows["degree"].to_numpy()
    volume = labels["volume"].to_numpy()
    gain = internal_weight - degree[row_idx] * (volume[col_idx] / total)
    max_gain = np.full(len(degree), -np.inf)
    np.maximum.at(max_gain, row_idx, gain)
    best_idx = np.flatnonzero(gain == max_gain[row_idx])
    mask = block.rows["partial"].to_numpy()[row_idx]
    mask[best_idx[np.diff(row_idx[best_idx], append=-1) != 0]] = True

    nodes = {
        name: block.rows[name].take(row_idx[mask])
        for name in ("node", "degree", "partial")
    }
    selected_labels = {
        name: labels[name].take(col_idx[mask]) for name in ("community", "volume")
    }
    return pa.table({**nodes, **selected_labels, "inside": internal_weight[mask]})
