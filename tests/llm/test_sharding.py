import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from labtally.llm.queries import shard_assignments
from labtally.llm.sharding import MAX_GROUP_SHARE, assign_shards, write_shards
from labtally.scratch import materialize
from labtally.sources.tables import read_table
from tests.comparison import rows_of
from tests.faults import losing_workers
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table

POINTS_SCHEMA = "id long, bytes long, x double, y double, text string"


def run_sharding(spark, rows, **options):
    points_df = table(spark, rows, POINTS_SCHEMA)
    axes = [F.col("x"), F.col("y")]
    sharded_df = assign_shards(
        points_df, points_df.columns, F.col("bytes"), axes, F.col("text"), **options
    )
    return group_by_shard(sharded_df)


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sharded_df.sort("shard", "slot").collect():
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_query_balances_bytes_and_splits_only_oversized_groups(spark, medium_data):
    docs = read_table(spark, medium_data, "documents").collect()
    with losing_workers(spark):
        result_df = materialize(shard_assignments(spark, medium_data))
    expected = [
        (d.doc_id, len(d.text.encode()) + 1, zlib.crc32(d.text.encode())) for d in docs
    ]
    assert [row[:3] for row in rows_of(result_df)] == sorted(expected)
    shards = group_by_shard(result_df)
    sizes = [sum(row.size for row in shards[shard_id]) for shard_id in range(16)]
    assert max(sizes) - min(sizes) <= 2 * max(size for _, size, _ in expected)
    groups = (
        result_df.groupBy("text_crc32")
        .agg(F.sum("size"), F.count_distinct("shard"))
        .collect()
    )
    max_group_bytes = MAX_GROUP_SHARE * sum(sizes) / 16
    assert all(
        shard_count == 1 or size > max_group_bytes for _, size, shard_count in groups
    )


def test_grid_is_partitioned_into_squares_regardless_of_axis_scale(spark_as_if_large):
    rows = [
        (8 * x + y, 10, x * 1000.0, y / 7, f"{x} {y}")
        for x in range(8)
        for y in range(8)
    ]
    shards = run_sharding(spark_as_if_large, rows, target_bytes=40)
    squares = [
        {(row.id // 16, row.id % 8 // 2) for row in shard_rows}
        for shard_rows in shards.values()
    ]
    assert [len(cells) for cells in squares] == [1] * 16


def test_medians_are_weighted_by_bytes(spark):
    sizes = [60, 30, 30, 20, 20, 10, 10]
    rows = [(n, size, float(n), None, str(n)) for n, size in enumerate(sizes)]
    shards = run_sharding(spark, rows, shards=3)
    assert [sorted(row.id for row in shards[n]) for n in range(3)] == [
        [0],
        [1, 2],
        [3, 4, 5, 6],
    ]


def test_ties_and_heavily_duplicated_rows_are_split_evenly(spark_as_if_large):
    edge_values = [None, math.nan, math.inf, 1.0]
    rows = [(None, None, 1.0, 1.0, None)] * 300
    rows += [(n, 1, edge_values[n % 4], 1.0, str(n)) for n in range(400)]
    shards = run_sharding(spark_as_if_large, rows, shards=7)
    assert [len(shards[shard_id]) for shard_id in range(7)] == [100] * 7


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS + [generate_text(n, n) for n in range(100)])
    docs = docs.union(docs.filter("doc_id < 3")).withColumns(
        {"row": F.lit(1), "a.b": F.lit(2)}
    )
    size = F.octet_length("text")
    path = str(tmp_path / "shards")
    write_shards(docs, path, size, [size], F.col("text"), target_bytes=10_000)
    stored_df = spark.read.parquet(path)
    assert Counter(rows_of(stored_df.drop("shard", "slot"))) == Counter(rows_of(docs))
    assert len(group_by_shard(stored_df)) == math.ceil(
        docs.agg(F.sum(size)).first()[0] / 10_000
    )


def test_shards_and_target_bytes_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        run_sharding(spark, [], shards=2, target_bytes=5)
