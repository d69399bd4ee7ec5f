import random
from typing import NamedTuple

import pytest

from labtally.sources.tables import read_inputs
from tests.events import recorded_events, get_shuffle_rows_by_task
from tests.made_up import make_experiment, write_tables


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int
    most_rows_in_a_task: int


@pytest.fixture(scope="session")
def busy_lab_data(tmp_path_factory) -> str:
    """Write 6,000 synthetic experiments for 200 users, with 4 of 60 compounds per experiment."""
    rng = random.Random(0)
    compound_lists = (";".join(map(str, rng.sample(range(60), 4))) for _ in range(6000))
    tables = {
        "user_experiments": [
            make_experiment(
                str(n % 200), compound_list, rng.randint(1, 99), str(n), n, n
            )
            for n, compound_list in enumerate(compound_lists)
        ],
        "lab_users": [(str(user),) for user in range(200)],
        "compounds": [(str(n), None, f"C{n // 2 + 1}H4") for n in range(60)],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.fixture
def busy_lab(spark_as_if_large, busy_lab_data):
    return read_inputs(spark_as_if_large, busy_lab_data)


@pytest.fixture
def shuffled_by(spark, tmp_path_factory):
    def measure_shuffle(action) -> ShuffleMetrics:
        with recorded_events(spark, tmp_path_factory.mktemp("events")) as events:
            action()
        rows_per_task = [
            count for stage in get_shuffle_rows_by_task(events) for count in stage
        ]
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        bytes_per_task = [
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in task_metrics
        ]
        return ShuffleMetrics(
            sum(rows_per_task), sum(bytes_per_task), max(rows_per_task)
        )

    return measure_shuffle
