"""End-to-end ETL tests, from input files to the stored table, using synthetic data."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from labtally.cli import main
from labtally.jobs.etl import DefectCounts, process_feeds
from labtally.jobs.run_log import RUN_LOG, process_and_log
from labtally.operators.features import PickPolicy
from labtally.sinks.database import DatabaseTable, build_embedded_jdbc_options
from labtally.sinks.warehouse import Warehouse
from tests.comparison import rows_of
from tests.faults import stopped_before_commit
from tests.made_up import write_feeds

USERS = [
    (n, f"User {n}", f"user{n}@example.com", f"2023-{n:02}-01") for n in range(1, 11)
]
COMPOUNDS = [(1, "Water", "H2O"), (2, "Ethanol", "C2H6O"), (3, "Urea", "CH4N2O")]
# User 1 has the first two experiments; other users have one each. Run times are 10, 15, 20, ...
COMPOUND_LISTS = [
    "1;2",
    "2;3",
    "1;3",
    "2;3",
    "1;2;3",
    "2;3",
    "1;3",
    "2;3",
    "1;2",
    "2;3",
    "1;3",
]
EXPERIMENTS = [
    (n + 1, max(n, 1), compound_ids, 10 + 5 * n)
    for n, compound_ids in enumerate(COMPOUND_LISTS)
]


def build_expected_features(first_user_compound_id: int) -> list[tuple]:
    user_stats = [(1, 2, 12.5, first_user_compound_id)] + [
        (user_id, 1, float(run_time), int(compound_id))
        for _, user_id, compound_ids, run_time in EXPERIMENTS[2:]
        for compound_id in compound_ids.split(";")
    ]
    return [
        (
            *USERS[user_id - 1][:3],
            datetime(2023, user_id, 1),
            count,
            mean,
            *COMPOUNDS[compound_id - 1],
        )
        for user_id, count, mean, compound_id in user_stats
    ]


@pytest.fixture
def clean(tmp_path):
    return write_feeds(tmp_path / "clean", USERS, COMPOUNDS, EXPERIMENTS)


@pytest.fixture
def dirty(tmp_path):
    users = [*USERS, (11, "Idle", "", "soon")]
    experiments = [*EXPERIMENTS, (12, 1, "2", "9 min"), (13, 1, "2", 9, "surplus")]
    folders = write_feeds(
        tmp_path / "dirty", users, [*COMPOUNDS, (4, "Neon", "Ne")], experiments
    )
    Path(folders.users, "notes.txt").write_text("not a header")
    return folders


def test_etl_writes_features_and_is_idempotent(spark, clean, warehouse):
    with stopped_before_commit("features"):
        process_feeds(clean, warehouse)
    report = process_feeds(clean, warehouse, strict=True)
    assert (report.action, report.message) == (
        "created",
        "ETL process completed for 20 rows",
    )
    assert rows_of(
        spark.table(f"{warehouse.schema}.features")
    ) == build_expected_features(1)

    assert process_feeds(clean, warehouse).action == "unchanged"
    assert warehouse.features().version().number == 1


def test_etl_loads_most_frequent_compounds_into_database(spark, clean, warehouse):
    table = DatabaseTable(spark, build_embedded_jdbc_options(spark))
    process_feeds(clean, warehouse, table, PickPolicy.MOST_FREQUENT)
    assert rows_of(table.read()) == build_expected_features(2)


def test_strict_mode_counts_defects_and_writes_nothing(spark, dirty, warehouse):
    warehouse.features().replace(spark.range(1))
    report = process_feeds(dirty, warehouse, strict=True)
    assert report.defects == DefectCounts(1, 1, 1, orphan_rows=2, malformed_rows=1)
    assert (report.as_dict()["status_code"], report.row_count) == (500, 22)
    assert warehouse.folder.names() == ["features"]
    assert rows_of(warehouse.features().read()) == [(0,)]


def test_lenient_mode_stores_rejects_and_unconvertible_values(dirty, warehouse):
    assert process_feeds(dirty, warehouse).row_count == 22
    assert rows_of(
        warehouse.table("rejects").read().select("feed", "line_no", "reason")
    ) == [
        ("experiment_lines", 13, "not_an_integer"),
        ("experiment_lines", 14, "extra_fields"),
        ("user_lines", 1, "wrong_header"),
    ]
    unconvertible_df = warehouse.table("unconvertible_values").read()
    assert rows_of(unconvertible_df) == [("signup_date", "soon", "not_a_date")]


def test_crlf_line_endings_produce_same_features(clean, warehouse):
    for folder in clean:
        file = Path(folder, "delivery.csv")
        file.write_bytes(file.read_bytes().replace(b"\n", b"\r\n") + b"\r\n\r\n")
    assert process_feeds(clean, warehouse, strict=True).succeeded
    assert rows_of(warehouse.features().read()) == build_expected_features(1)


def test_strict_mode_fails_on_hidden_file(clean, warehouse):
    shutil.copy(
        Path(clean.experiments, "delivery.csv"), Path(clean.experiments, "_march.csv")
    )
    report = process_feeds(clean, warehouse, strict=True)
    assert (report.succeeded, report.defects.found()) == (False, {"rejected_files": 1})


def test_unusable_feed_logs_failure_and_preserves_table(clean, warehouse, tmp_path):
    warehouse_args = [
        f"--warehouse={tmp_path / 'warehouse'}",
        f"--schema={warehouse.schema}",
    ]
    for name in ("empty", "refused"):
        (tmp_path / name).mkdir()
    (tmp_path / "refused" / "notes.txt").write_text("not a header")

    def run_etl(users_dir: object) -> int:
        feed_args = [
            f"--{feed}={path}"
            for feed, path in clean._replace(users=users_dir)._asdict().items()
        ]
        return main(["etl", "--log", *feed_args, *warehouse_args])

    folders = [
        tmp_path / "absent",
        clean.users,
        tmp_path / "empty",
        tmp_path / "refused",
    ]
    assert list(map(run_etl, folders)) == [1, 0, 1, 1]
    assert rows_of(warehouse.features().read()) == build_expected_features(1)
    assert warehouse.table("rejects").read().first().file_name == "notes.txt"
    error_message = "Nothing was loaded: no accepted file in user_lines"
    assert rows_of(warehouse.table(RUN_LOG).read()) == [
        (1, "error", 500, 2, 0, 1, "none", None, error_message),
        (
            2,
            "success",
            200,
            3,
            0,
            0,
            "created",
            20,
            "ETL process completed for 20 rows",
        ),
        (3, "error", 500, 2, 0, 1, "none", 20, error_message),
        (4, "error", 500, 2, 1, 1, "none", 20, error_message),
    ]


def test_exception_is_recorded_in_run_log(clean, warehouse):
    with stopped_before_commit("features"):
        process_and_log(clean, warehouse)
    run_log_df = warehouse.table(RUN_LOG).read().select("status", "message")
    assert rows_of(run_log_df) == [("error", "stopped on purpose")]


def test_conversion_report_is_written_next_to_output(
    spark, small_data, warehouse, tmp_path
):
    options = [f"--data={small_data}", f"--schema={warehouse.schema}"]
    assert (
        main(["query", "user_features", f"--output={tmp_path / 'out'}", *options]) == 0
    )
    report_warehouse = Warehouse(spark, str(tmp_path / "out_tables"), warehouse.schema)
    assert report_warehouse.table("unconvertible_values").read().count() > 0


def test_cli_runs_etl_and_exports_json(clean, dirty, warehouse, tmp_path, capsys):
    warehouse_args = [
        f"--warehouse={tmp_path / 'warehouse'}",
        f"--schema={warehouse.schema}",
    ]

    def run_strict_etl(folders) -> tuple[int, str]:
        feed_args = [f"--{feed}={folder}" for feed, folder in folders._asdict().items()]
        exit_status = main(["etl", "--strict", *feed_args, *warehouse_args])
        return exit_status, json.loads(capsys.readouterr().out)["status"]

    assert run_strict_etl(clean) == (0, "success")
    assert run_strict_etl(dirty) == (1, "error")
    assert run_strict_etl(clean._replace(users=str(tmp_path / "absent"))) == (
        1,
        "error",
    )
    assert main(["export", f"--output={tmp_path / 'json'}", *warehouse_args]) == 0

    json_lines = "".join(
        file.read_text() for file in (tmp_path / "json").glob("*.json")
    ).splitlines()
    assert len(json_lines) == 20
    assert (
        '{"user_id":1,"name":"User 1","email":"user1@example.com","signup_date":1672531200000,'
        '"experiment_count":2,"avg_experiment_run_time":12.5,"compound_id":1,'
        '"compound_name":"Water","compound_structure":"H2O"}'
    ) in json_lines


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "late_arrivals" in capsys.readouterr().out
    output = str(tmp_path / "profile")
    assert (
        main(
            ["query", "profile_input_columns", "--data", small_data, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 11


def test_cli_peek_prints_schema(spark, clean, capsys):
    assert main(["peek", clean.experiments]) == 0
    assert "experiment_run_time: long" in capsys.readouterr().out
