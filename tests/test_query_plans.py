"""Tests for the physical plan properties required to scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from labtally.jobs.backfill import backfill, get_history_table
from labtally.jobs.incremental import MONTHLY_CUTOFFS, split_by_arrival
from labtally.operators.features import (
    PickPolicy,
    build_activity_from_experiments,
    derive_features,
)
from labtally.operators.joins import lookup_join
from labtally.plans.picks import top_compounds_per_user
from labtally.sources.feeds import EXPERIMENT_FEED, parse_feed, read_feed, restore_feed
from labtally.sources.files import read_archived_files
from labtally.sources.tables import read_experiments, read_inputs, read_table


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("policy", PickPolicy)
def test_compound_picks_use_column_pruning_and_partial_aggregation(
    spark, small_data, plan_of, policy
):
    plan = plan_of(
        build_activity_from_experiments(read_experiments(spark, small_data), policy)
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "user_id:string,experiment_run_time:bigint",
        "user_id:string,experiment_compound_ids:string",
    }
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    assert "partial_max(use_count" in plan and "Window" not in plan


def test_top_compounds_are_limited_before_shuffle(spark, small_data, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        top_compounds_per_user(spark, small_data)
    )


def test_dimension_tables_are_broadcast_only_when_small(
    spark, spark_as_if_large, small_data, plan_of
):
    small_plan = plan_of(derive_features(read_inputs(spark, small_data)))
    large_plan = plan_of(derive_features(read_inputs(spark_as_if_large, small_data)))
    assert "SortMergeJoin" not in small_plan and "_salt" not in small_plan
    assert "Broadcast" not in large_plan and "_salt" in large_plan
    assert not re.search(
        "FullOuter|Cartesian|NestedLoop|Python|SinglePartition", small_plan + large_plan
    )


def test_salted_join_preserves_column_pruning(spark_as_if_large, small_data, plan_of):
    users_df, _, experiments_df = read_inputs(spark_as_if_large, small_data)
    plan = plan_of(lookup_join(experiments_df, users_df, "user_id").select("name"))
    assert "_salt" in plan
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert read_schemas == {"user_id:string", "user_id:string,name:string"}


def test_each_line_is_split_once(spark, small_data, plan_of):
    archived_files = read_archived_files(
        read_table(spark, small_data, EXPERIMENT_FEED.name)
    )
    plan = plan_of(parse_feed(archived_files, EXPERIMENT_FEED, require_id=True).rejects)
    assert len(re.findall(r"split\(line#", plan)) == 1


def test_read_feed_materializes_split_fields_and_prunes_columns(
    spark, small_data, plan_of
):
    folder = restore_feed(spark, small_data, EXPERIMENT_FEED)
    plan = plan_of(read_feed(spark, folder, EXPERIMENT_FEED).records.select("user_id"))
    assert (
        set(re.findall(r"field_\d", plan)) == {"field_2"} and "split(line" not in plan
    )


def test_monthly_batch_pushes_down_both_date_bounds(spark, small_data, plan_of):
    october_df = split_by_arrival(read_experiments(spark, small_data), MONTHLY_CUTOFFS)[
        1
    ]
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan_of(october_df))
    assert (
        "GreaterThanOrEqual(received_at" in pushed_filters
        and "LessThan(received_at" in pushed_filters
    )


def test_month_filter_prunes_history_partitions(spark, small_data, warehouse, plan_of):
    table = get_history_table(warehouse)
    month = date(2025, 3, 1)
    backfill(read_experiments(spark, small_data), table)
    backfill(read_experiments(spark, small_data), table, [month])
    plan = plan_of(table.read().filter(F.col("month") == month))
    assert len(re.findall(r"PartitionFilters: .*2025-03-01", plan)) == plan.count(
        "ReadSchema"
    )
