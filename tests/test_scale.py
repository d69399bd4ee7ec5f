"""Task skew and processing cost stay bounded, even on adversarial inputs."""

import re

import pytest
from pyspark.sql import functions as F

from labtally.jobs.etl import run_etl
from labtally.jobs.incremental import IncrementalFeatures
from labtally.operators.features import derive_features
from labtally.operators.usage import build_basket_members
from labtally.plans.features import user_features, user_features_most_frequent
from labtally.plans.mixtures import find_compound_families, build_family_edges
from labtally.plans.picks import first_mode_compound
from labtally.sinks.stored_table import RETAINED_PREVIOUS_VERSIONS, MAX_PARTS, Batch
from labtally.sources.tables import Inputs, read_inputs
from tests.comparison import assert_tables_equal, rows_of
from tests.events import count_jobs, recorded_events, get_shuffle_rows_by_task
from tests.made_up import make_experiment, create_df, write_tables

SCREENED = 500_000


@pytest.fixture(scope="module")
def one_tied_user(tmp_path_factory) -> str:
    """Write skewed data: typical users plus one who used each of `SCREENED` compounds once."""
    compound_lists = (
        ";".join(map(str, range(start, start + 100)))
        for start in range(0, SCREENED, 100)
    )
    experiments = [
        make_experiment("42", compound_list) for compound_list in compound_lists
    ]
    experiments += [
        make_experiment(str(user), f"{user};7") for user in range(100, 3000)
    ]
    id_rows = [(str(n),) for n in range(3000)]
    tables = {
        "user_experiments": experiments,
        "lab_users": id_rows,
        "compounds": id_rows,
    }
    return write_tables(tmp_path_factory.mktemp("tied"), tables)


@pytest.mark.parametrize(
    "query", [user_features, user_features_most_frequent, first_mode_compound]
)
def test_user_with_all_compounds_tied_does_not_cause_task_skew(
    spark, one_tied_user, tmp_path, query
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    with recorded_events(session, tmp_path) as events:
        query(session, one_tied_user).write.parquet(str(tmp_path / "result"))

    large_stages = [
        task_rows
        for task_rows in get_shuffle_rows_by_task(events)
        if sum(task_rows) > SCREENED / 10
    ]
    assert max(max(task_rows) / sum(task_rows) for task_rows in large_stages) <= 0.15
    skewed_user_df = spark.read.parquet(str(tmp_path / "result")).filter("user_id = 42")
    pick_count = (
        F.sum("tied_compounds") if query is first_mode_compound else F.count("*")
    )
    assert skewed_user_df.agg(pick_count).first()[0] == SCREENED


def test_repeated_long_compound_list_avoids_pair_explosion(spark, tmp_path):
    compound_list = ";".join(map(str, range(3000)))
    experiments = create_df(
        spark,
        "user_experiments",
        [make_experiment(compounds=compound_list)] * 3 + [make_experiment()] * 28,
    )
    with recorded_events(spark, tmp_path) as events:
        assert (
            build_family_edges(build_basket_members(experiments), 3, 10).count() < 3000
        )
    assert max(map(sum, get_shuffle_rows_by_task(events))) < 10_000
    assert rows_of(
        find_compound_families(experiments).groupBy("family_id").count()
    ) == [("0", 2999), ("1", 1)]


def test_small_batches_keep_io_and_directory_count_bounded(spark, warehouse, capsys):
    users = create_df(
        spark, "lab_users", [(str(user),) for user in range(200)] + [(None, "Nobody")]
    )
    compounds = create_df(
        spark, "compounds", [(str(n // 2),) for n in range(60)] + [(None, "Ghost")]
    )
    batches = [[make_experiment(str(user), "8;9") for user in range(5, 220)]]
    # Each of these users first gains picked compounds, then loses all but one of them.
    batches += [
        [make_experiment(str(n % 5), f"{n % 10 + 10};{29 - n % 10}")] for n in range(19)
    ] + [[]]
    job = IncrementalFeatures(warehouse, users, compounds)
    for batch_id, rows in enumerate(batches):
        job.apply(create_df(spark, "user_experiments", rows), Batch("job", batch_id))
        if batch_id in (10, 20):
            cumulative_df = create_df(
                spark, "user_experiments", sum(batches[: batch_id + 1], [])
            )
            expected = derive_features(
                Inputs(users, compounds, cumulative_df)
            ).toArrow()
            assert_tables_equal(job.features.read(), expected)
            assert_tables_equal(spark.table(job.features.name), expected)

    for table in map(warehouse.table, warehouse.folder.names()):
        assert (
            len(table.folder.names("rows-*"))
            <= MAX_PARTS + RETAINED_PREVIOUS_VERSIONS + 1
        )
        assert len(table.folder.names("_versions/*")) <= RETAINED_PREVIOUS_VERSIONS + 1
    last_change_dir = job.features.folder / job.features.version().parts[-2]
    assert spark.read.parquet(last_change_dir.path).count() < 10

    job.counts.read(matching=create_df(spark, "user_id string", [("3",)])).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    pruned_scans = re.findall(r"PartitionFilters: .*_bucket#\d+ = \d+", plan)
    # The last batch wrote an empty part, which has no bucket partitions to prune.
    assert len(pruned_scans) == plan.count("ReadSchema") - 1 > 0


def test_later_batch_does_not_rescan_source_dimension_tables(
    spark, small_data, warehouse, tmp_path
):
    users, compounds, experiments = read_inputs(spark, small_data)
    job = IncrementalFeatures(warehouse, users, compounds)
    job.apply(experiments, Batch("job", 0))
    next_batch_df = create_df(spark, "user_experiments", [make_experiment("42", "0;0")])
    with recorded_events(spark, tmp_path) as events:
        job.apply(next_batch_df, Batch("job", 1))

    plans = "".join(event.get("physicalPlanDescription", "") for event in events)
    assert "running_users" in plans and small_data not in plans
    expected = derive_features(
        Inputs(users, compounds, experiments.union(next_batch_df))
    )
    assert_tables_equal(job.features.read(), expected)


def test_etl_spark_job_count_is_bounded(spark, small_data, warehouse, tmp_path):
    with recorded_events(spark, tmp_path) as events:
        run_etl(spark, small_data, warehouse)
    assert count_jobs(events) <= 45
