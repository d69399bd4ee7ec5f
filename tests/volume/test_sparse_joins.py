"""Joining against a small key set avoids shuffling the full table or all of its keys."""

import pytest
from pyspark.sql import functions as F

from labtally.operators import joins
from labtally.sinks.stored_table import KeyedTable
from tests.comparison import assert_tables_equal
from tests.made_up import create_df


@pytest.mark.parametrize("words", [1, 1024], ids=["full filter", "roomy filter"])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_sparse_join_matches_standard_join(spark_as_if_large, monkeypatch, how, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    keys = [None, *map(str, range(900)), *["2"] * 50]
    df = create_df(spark_as_if_large, "at bigint, key string", enumerate(keys))
    lookup_df = create_df(
        spark_as_if_large, "label bigint, key string", enumerate(keys[::3])
    )
    assert_tables_equal(
        joins.sparse_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


def test_hot_key_detection_is_exact_without_shuffling_other_keys(spark, shuffled_by):
    remainder = F.col("id") % 495
    key = F.when(remainder == 0, -1).when((remainder == 1) & (F.col("id") < 99_000), -2)
    df = spark.range(0, 200_000, 1, 4).withColumn(
        "key", F.when(F.col("id") <= 99_000, key)
    )
    hot_keys = joins.HotKeys(df.select(F.coalesce("key", "id").alias("key")), "key")
    assert shuffled_by(lambda: hot_keys.hashes).rows < 5000
    # Key -1 has 201 rows, just above the hot key threshold; key -2 has only 200.
    assert hot_keys.hashes == list(spark.sql("SELECT xxhash64(-1L)").first())


def test_small_upsert_avoids_full_table_shuffle(busy_lab, shuffled_by, tmp_path):
    experiments = busy_lab.experiments
    table = KeyedTable(
        experiments.sparkSession, str(tmp_path / "table"), ["experiment_id"]
    )
    table.replace(experiments)
    updates_df = experiments.filter("user_id = '7'")
    assert shuffled_by(lambda: table.rows_like(updates_df).collect()).rows < 3000
    table.upsert(updates_df)
    assert (
        shuffled_by(lambda: assert_tables_equal(table.read(), experiments)).rows < 3000
    )
