"""Jobs that write stored tables are idempotent and recover from interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from labtally.jobs.backfill import backfill, get_history_table
from labtally.jobs.incremental import MergedFeatures, IncrementalFeatures
from labtally.jobs.ingest import ingest_files, merge_files
from labtally.jobs.user_edits import merge_edits
from labtally.operators.features import PickPolicy, derive_features
from labtally.sinks.stored_table import Batch
from labtally.sources.feeds import EXPERIMENT_FEED, REJECTS_KEY
from labtally.sources.tables import Inputs
from tests.comparison import assert_tables_equal, rows_of
from tests.faults import stopped_before_commit
from tests.made_up import (
    make_experiment,
    create_df,
    generate_edge_case_tables,
    write_feeds,
)

SELECTED_COLUMNS = ("user_id", "experiment_count", "compound_id")


@pytest.fixture
def inputs(spark) -> Inputs:
    experiments = [
        make_experiment("1", "1;2", 10, "a"),
        make_experiment("2", "3", 20, "b"),
    ]
    return Inputs(
        create_df(spark, "lab_users", [("1",), ("2",), ("3",)]),
        create_df(spark, "compounds", [("1",), ("2",), ("3",)]),
        create_df(spark, "user_experiments", experiments),
    )


def test_batch_is_applied_exactly_once_after_failure_at_any_commit(
    spark, inputs, warehouse
):
    def apply_batch(batch_df, batch_id):
        IncrementalFeatures(warehouse, inputs.users, inputs.compounds).apply(
            batch_df, Batch("j", batch_id)
        )

    next_batch_df = create_df(
        spark,
        "user_experiments",
        [make_experiment("1", "2", 30), make_experiment("3", "3")],
    )
    apply_batch(inputs.experiments, 0)
    initial_rows = rows_of(warehouse.features().read())
    for table_name in ("running_totals", "running_activity_compatible", "features"):
        with stopped_before_commit(table_name):
            apply_batch(next_batch_df, 1)
        assert rows_of(warehouse.features().read()) == initial_rows
    apply_batch(next_batch_df, 1)
    apply_batch(next_batch_df, 1)

    features_df = warehouse.features().read()
    assert rows_of(features_df.select(*SELECTED_COLUMNS)) == [
        (None, None, 2),
        (1, 2, 1),
        (2, 1, 3),
        (3, 1, 3),
    ]
    all_inputs = inputs._replace(experiments=inputs.experiments.union(next_batch_df))
    assert_tables_equal(features_df, derive_features(all_inputs))


def test_corrected_experiment_is_reassigned_after_interrupted_merges(
    inputs, warehouse, tmp_path
):
    delivery = write_feeds(
        tmp_path / "in", experiments=[("b", 1, 9, 9), ("b", 3, 2, 5)]
    )
    MergedFeatures(warehouse).start_from(inputs)
    for table_name in ("user_experiments", "features"):
        with stopped_before_commit(table_name):
            MergedFeatures(warehouse).apply(delivery)
    assert MergedFeatures(warehouse).apply(delivery).action == "replaced"
    assert MergedFeatures(warehouse).apply(delivery).action == "unchanged"
    assert rows_of(warehouse.features().read().select(*SELECTED_COLUMNS)) == [
        (None, None, 3),
        (1, 1, 1),
        (1, 1, 2),
        (2, None, None),
        (3, 1, 2),
    ]


def test_first_delivery_does_not_require_existing_tables(warehouse, tmp_path):
    delivery = write_feeds(
        tmp_path / "in", [(1, "Jo")], [(2, "Neon")], [("a", 1, 2, 5)]
    )
    assert MergedFeatures(warehouse).apply(delivery) == ("created", 1)
    assert rows_of(warehouse.features().read().select(*SELECTED_COLUMNS)) == [(1, 1, 2)]


def test_later_deliveries_preserve_rejects_and_pick_policy(warehouse, tmp_path):
    extra_field_rows = [(1, 2, 3, 4, 5)]
    job = MergedFeatures(warehouse)
    job.apply(
        write_feeds(
            tmp_path / "first", users=extra_field_rows, compounds=extra_field_rows
        )
    )
    job.apply(
        write_feeds(
            tmp_path / "second",
            compounds=extra_field_rows,
            experiments=extra_field_rows,
        )
    )
    feeds = [row.feed for row in job.rejects.read().collect()]
    assert sorted(feeds) == ["compound_lines", "experiment_lines", "user_lines"]
    with pytest.raises(ValueError, match="compatible policy"):
        MergedFeatures(warehouse, PickPolicy.MOST_FREQUENT)


def test_ingesting_and_merging_files_is_idempotent(inputs, warehouse, tmp_path):
    records = [("a", 1, "1;2", 10), ("b", 2, 3, None), ("c", 2, 3, 1)]
    feed_dir = write_feeds(tmp_path / "in", experiments=records).experiments
    landing_table = warehouse.table("landed")
    rejects = warehouse.keyed("rejects", REJECTS_KEY)
    merged_table = warehouse.keyed("merged", ["experiment_id"])
    merged_table.replace(inputs.experiments.select(*EXPERIMENT_FEED.columns))

    for expected_actions in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        ingest_files(feed_dir, EXPERIMENT_FEED, landing_table, rejects)
        actions_df = merge_files(feed_dir, EXPERIMENT_FEED, merged_table, rejects)
        assert rows_of(actions_df) == list(zip("abc", expected_actions))
        assert_tables_equal(merged_table.read(), landing_table.read().drop("file_name"))


def test_merge_edits_matches_sequential_replay(spark, warehouse):
    tables = generate_edge_case_tables(seed=2)
    expected, rejected_count = tables["lab_users"], 0
    edits = sorted(set(tables["user_edits"]), key=lambda edit: (edit[-1], edit[0]))
    for _, user_id, operation, *values, _ in edits:
        if user_id is None or operation not in ("PUT", "PATCH", "DELETE"):
            rejected_count += 1
            continue
        user_rows = [row[1:] for row in expected if row[0] == user_id]
        patched = [
            [old if new is None else new for old, new in zip(row, values)]
            for row in user_rows
        ]
        new_rows = {"PUT": [values], "PATCH": patched, "DELETE": []}[operation]
        expected = [row for row in expected if row[0] != user_id]
        expected += [(user_id, *row) for row in new_rows]

    users = warehouse.keyed("users", ["user_id"])
    rejects = warehouse.keyed("rejects", ["edit_id"])
    users.replace(create_df(spark, "lab_users", tables["lab_users"]))
    for _ in range(2):
        merge_edits(
            create_df(spark, "user_edits", tables["user_edits"]), users, rejects
        )
        assert_tables_equal(users.read(), create_df(spark, "lab_users", expected))
        assert rejects.read().count() == rejected_count


def test_backfill_overwrites_only_selected_months(spark, warehouse):
    def create_experiments(*months_and_run_times):
        rows = [
            make_experiment(run_time=t, started=m * 31 * 24 * 60)
            for m, t in months_and_run_times
        ]
        return create_df(spark, "user_experiments", rows)

    table = get_history_table(warehouse)
    march, april, may = (date(2025, month, 1) for month in (3, 4, 5))
    for _ in range(2):
        backfill(create_experiments((0, 10), (1, 20), (2, 30)), table)
        assert table.read().count() == 3
    backfill(create_experiments((0, 50), (1, 70)), table, months=[april, may])
    monthly_avg_df = table.read().select("month", "avg_experiment_run_time")
    assert rows_of(monthly_avg_df) == [(march, 10.0), (april, 60.0)]
    assert rows_of(monthly_avg_df.filter(F.col("month") == april)) == [(april, 60.0)]
