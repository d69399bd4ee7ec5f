"""Check hand-computed query results on synthetic tables with ties, nulls and boundary values."""

from datetime import date, datetime

import pytest

from labtally.queries import discover_queries
from labtally.sources.feeds import COMPOUND_FEED, EXPERIMENT_FEED
from tests.made_up import make_experiment, line, write_tables

JAN, FEB, APR = (date(2025, month, 1) for month in (1, 2, 4))
EARLY = datetime(2025, 5, 1)
LATE = datetime(2025, 6, 1)

USERS = [
    ("1", "Ann", "a@x", "2025-01-31"),
    ("1", "Ann", "b@x", "2025-03-01"),
    ("2", "Bo", " B@X ", "2025-02-30"),
    ("007", "", None, "2025-01-01"),
    (None, "Cy", "a@x", ""),
]
COMPOUNDS = [
    ("2", "Zinc", "CH3OH"),
    ("2", "Alum", "CH3OH"),
    ("10", None, "OCH4"),
    ("9", "Neon", "C01"),
    (None, "Ghost", "CH4O"),
]
EXPERIMENTS = [
    ("a", "1", "2;10", 10, datetime(2025, 1, 31, 23, 59, 59, 999_999), EARLY),
    ("a", "1", "2;10", 10, datetime(2025, 1, 31, 23, 59, 59, 999_999), EARLY),
    ("b", "1", "2;2;", None, datetime(2025, 2, 1), EARLY),
    ("c", "2", "10;2", 0, datetime(2025, 2, 1), EARLY),
    ("c", "2", "02", -1, None, EARLY),
    ("d", "7", None, 5, datetime(2025, 4, 1), EARLY),
    (None, None, "x;2;10", 20, datetime(2025, 4, 1), LATE),
]
FILES = {
    "user_lines": {"blank.csv": [""]},
    "compound_lines": {
        "b.csv": [
            " ",
            line(*COMPOUND_FEED.columns),
            "1,\tNeon,\tNe",
            "2,\tArgon",
            "3,\tx,\ty,\t",
        ],
        "a.csv": ["n\tm\tk", "1,\tNeon,\tNe"],
    },
    "experiment_lines": {
        "n.csv": [
            "i,\tj\tk\tl",
            f"{2**63 - 1}\t{2**63}\t7,\t1",
            " -1 \t1\t1\tNA",
            "x\tx\tx\tx\tx",
        ],
        "t.csv": [
            line(*EXPERIMENT_FEED.columns),
            line(1, 2, 3, "12 min"),
            line(2, 2, 3, "NA"),
        ],
    },
}
TABLES = {
    "lab_users": USERS,
    "compounds": COMPOUNDS,
    "user_experiments": EXPERIMENTS,
} | {
    feed: [
        (name, n, text, EARLY)
        for name in files
        for n, text in enumerate(files[name], start=1)
    ]
    for feed, files in FILES.items()
}


def build_text_column_rows(feed: str, file_name: str, columns) -> list[tuple]:
    return [
        (feed, file_name, n, name, "string", "TEXT")
        for n, name in enumerate(columns, start=1)
    ]


EXPECTED = {
    "explode_compound_lists": [
        *[("a", "1", 1, "2", 10), ("a", "1", 2, "10", 10)] * 2,
        *[("b", "1", 1, "2", None), ("b", "1", 2, "2", None), ("b", "1", 3, "", None)],
        *[("c", "2", 1, "10", 0), ("c", "2", 2, "2", 0), ("c", "2", 1, "02", -1)],
        ("d", "7", None, None, 5),
        *[
            (None, None, 1, "x", 20),
            (None, None, 2, "2", 20),
            (None, None, 3, "10", 20),
        ],
    ],
    "sort_compound_counts": [
        *[("1", "2", 4, 1), ("1", "10", 2, 2), ("1", "", 1, 3)],
        *[("2", "02", 1, 4), ("2", "10", 1, 5), ("2", "2", 1, 6)],
    ],
    "collect_user_compounds": [("1", ";10;2", 3, 4), ("2", "02;10;2", 3, 1)],
    "first_mode_compound": [("1", "2", 4, 1), ("2", "02", 1, 3)],
    "user_experiment_stats": [
        *[(*USERS[0], 3, 10.0), (*USERS[1], 3, 10.0), (*USERS[2], 2, -0.5)],
        *[
            (*USERS[3], None, None),
            (*USERS[4], None, None),
            ("7", None, None, None, 1, 5.0),
        ],
    ],
    "pick_policy_audit": [("1", "", 1, "2", 4, "different")],
    "top_compounds_per_user": [
        *[("1", 1, "2", "Alum", 3, 1.0), ("1", 2, "10", None, 2, 2 / 3)],
        *[("2", 1, "02", None, 1, 0.5), ("2", 2, "10", None, 1, 0.5)],
        ("2", 3, "2", "Alum", 1, 0.5),
    ],
    "latest_experiments": [
        (*EXPERIMENTS[0], 2),
        (*EXPERIMENTS[2], 1),
        (*EXPERIMENTS[3], 2),
        (*EXPERIMENTS[5], 1),
    ],
    "curated_user_features": [
        (1, True, 2, 10.0, 2, "Alum"),
        (2, True, 1, None, 2, "Alum"),
        (7, True, 1, 5.0, None, None),
    ],
    "compound_features": [
        ("2", True, "Alum", 5, 2, 10.0, "1"),
        ("10", True, None, 4, 2, 10.0, "1"),
        ("9", True, "Neon", 0, 0, None, None),
        ("02", False, None, 1, 1, -1.0, "2"),
        ("x", False, None, 1, 0, 20.0, None),
    ],
    "monthly_top_compounds": [
        *[(JAN, 1, "10", 2, 0, None), (JAN, 2, "2", 2, 0, None)],
        *[(FEB, 1, "2", 2, 2, 2), (FEB, 2, "10", 1, 2, 1)],
        *[
            (APR, 1, "10", 1, 0, None),
            (APR, 2, "2", 1, 0, None),
            (APR, 3, "x", 1, 0, None),
        ],
    ],
    "isomer_groups": [("C1H4O1", 2, "10;2", 5)],
    "check_malformed_values": [
        ("lab_users.signup_date", "2025-02-30", 1),
        ("user_experiments.experiment_compound_ids", "", 1),
        ("user_experiments.experiment_compound_ids", "x", 1),
    ],
    "key_spelling_collisions": [
        ("user", 7, 2, "007|7", 2),
        ("compound", 2, 2, "02|2", 9),
    ],
    "profile_input_columns": [
        ("lab_users", "user_id", 5, 1, 0, 3, 3, "1", 2),
        ("lab_users", "name", 5, 0, 1, 4, 3, "Ann", 2),
        ("lab_users", "email", 5, 1, 0, 3, 5, "a@x", 2),
        ("lab_users", "signup_date", 5, 0, 1, 5, 10, "", 1),
        ("compounds", "compound_id", 5, 1, 0, 3, 2, "2", 2),
        ("compounds", "compound_name", 5, 1, 0, 4, 5, "Alum", 1),
        ("compounds", "compound_structure", 5, 0, 0, 4, 5, "CH3OH", 2),
        ("user_experiments", "experiment_id", 7, 1, 0, 4, 1, "a", 2),
        ("user_experiments", "user_id", 7, 1, 0, 3, 1, "1", 3),
        ("user_experiments", "experiment_compound_ids", 7, 1, 0, 5, 6, "2;10", 2),
        ("user_experiments", "experiment_run_time", 7, 1, 0, 5, 2, "10", 2),
    ],
    "duplicate_keys": [
        *[("lab_users", "1", 2, 2), ("compounds", "2", 2, 2)],
        *[("user_experiments", "a", 2, 1), ("user_experiments", "c", 2, 2)],
    ],
    "dangling_references": [
        ("user", "7", 1, EARLY, EARLY),
        ("compound", "02", 1, EARLY, EARLY),
        ("compound", "x", 1, LATE, LATE),
    ],
    "signup_cohort_activity": [(JAN, 0, 2, 1, 2, 0.5), (JAN, 1, 2, 1, 1, 0.5)],
    "repeated_mixtures": [("10;2", 3, 2, 0, 10, 20 / 3)],
    "compound_pair_lift": [("10", "2", 4, 4, 5, 1.2)],
    "compound_families": [
        ("02", "02", 1),
        ("10", "10", 2),
        ("2", "10", 2),
        ("x", "x", 1),
    ],
    "duplicate_account_groups": [("007", "007", 1), ("1", "1", 2), ("2", "1", 2)],
    "audit_feed_files": [
        ("user_lines", "blank.csv", False, 1, 1, 0, 0, 0, 0),
        ("compound_lines", "a.csv", False, 2, 0, 0, 1, 0, 0),
        ("compound_lines", "b.csv", True, 5, 1, 1, 1, 1, 1),
        ("experiment_lines", "n.csv", False, 4, 0, 0, 2, 1, 0),
        ("experiment_lines", "t.csv", True, 3, 0, 0, 2, 0, 0),
    ],
    "infer_column_types": [
        *build_text_column_rows("compound_lines", "a.csv", "nmk"),
        *build_text_column_rows("compound_lines", "b.csv", COMPOUND_FEED.columns),
        *build_text_column_rows("experiment_lines", "t.csv", EXPERIMENT_FEED.columns),
        ("experiment_lines", "n.csv", 1, "i", "bigint", "INTEGER"),
        ("experiment_lines", "n.csv", 2, "j", "double", "NUMERIC"),
        ("experiment_lines", "n.csv", 3, "k", "string", "TEXT"),
        ("experiment_lines", "n.csv", 4, "l", "double", "NUMERIC"),
    ],
    "preview_feed_rejects": [
        ("user_lines", "blank.csv", None, None, "missing_header"),
        ("compound_lines", "a.csv", 1, "n\tm\tk", "wrong_header"),
        ("compound_lines", "b.csv", 5, "3,\tx,\ty,\t", "extra_fields"),
        ("experiment_lines", "n.csv", 1, "i,\tj\tk\tl", "wrong_header"),
        ("experiment_lines", "t.csv", 2, line(1, 2, 3, "12 min"), "not_an_integer"),
    ],
}

# Boundary cases that need their own experiments, given as (user ID, compound list, row count).
BOUNDARY_CASES = {
    "pick_policy_audit": (
        [("a", "2;10;2;10", 1), ("b", "1;1;2", 1), ("c", "1;2", 1), (None, "1;1", 1)],
        [("a", "10", 2, "10;2", 2, "partial"), ("b", "1", 2, "1", 2, "same")],
    ),
    "top_compounds_per_user": (
        [("a", "4;3;2;10", 1), ("a", None, 3)],
        [
            ("a", 1, "10", None, 1, 0.25),
            ("a", 2, "2", None, 1, 0.25),
            ("a", 3, "3", None, 1, 0.25),
        ],
    ),
    "approx_heavy_compounds": (
        [("u", "a", 2993), (None, "b;b;c", 3), ("u", "d;", 1), ("u", None, 9)],
        [("a", 2993), ("b", 3), ("c", 3)],
    ),
    "compound_pair_lift": (
        [("u", "a;b", 3), ("u", "a;c", 2), ("u", "d", 5), ("u", ";", 7)],
        [("a", "b", 3, 5, 3, 2.0)],
    ),
    "compound_families": (
        [
            ("u", "a;b", 3),
            ("u", "b", 27),
            ("u", "c;d", 3),
            ("u", "d", 28),
            (None, "a;e", 2),
        ],
        [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1), ("e", "e", 1)],
    ),
}


def assert_query_rows(spark, name: str, data_dir: str, expected: list[tuple]) -> None:
    actual = map(tuple, discover_queries()[name](spark, data_dir).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_worked_example(spark, tmp_path, name):
    assert_query_rows(spark, name, write_tables(tmp_path, TABLES), EXPECTED[name])


@pytest.mark.parametrize("name", BOUNDARY_CASES)
def test_query_handles_boundary_cases(spark, tmp_path, name):
    specs, expected = BOUNDARY_CASES[name]
    experiments = [
        make_experiment(user, compounds)
        for user, compounds, count in specs
        for _ in range(count)
    ]
    assert_query_rows(
        spark, name, write_tables(tmp_path, {"user_experiments": experiments}), expected
    )
