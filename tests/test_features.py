"""Tests for the feature table's business rules, with one small case per rule."""

import pytest

from labtally.operators.features import (
    PickPolicy,
    derive_features,
    pick_compounds,
    count_compound_occurrences,
)
from labtally.plans.features import user_features
from labtally.plans.quality import find_orphan_keys
from labtally.sources.tables import read_inputs
from tests.comparison import rows_of
from tests.made_up import make_experiment, create_df, write_tables

# Case name -> (user's compound lists, expected compatible picks, expected most frequent picks).
PICK_CASES = {
    "no repeats": (["4;5", "6"], ["4", "5", "6"], ["4", "5", "6"]),
    "winner is not the smallest": (["4;9", "9"], ["4"], ["9"]),
    "tie above one": (["5;6", "5;6;4"], ["4"], ["5", "6"]),
    "repeat inside one list": (["7;7;3"], ["3"], ["7"]),
    "order of text": (["2;10", "2"], ["10"], ["2"]),
    "empty piece": (["1;", "1"], [""], ["1"]),
    "no list": ([None], [], []),
}


@pytest.mark.parametrize("column, policy", list(enumerate(PickPolicy, start=1)))
def test_pick_compounds_follows_policy(spark, column, policy):
    rows = [
        make_experiment(case, compound_ids)
        for case, (lists, *_) in PICK_CASES.items()
        for compound_ids in lists
    ]
    picks_df = pick_compounds(
        count_compound_occurrences(create_df(spark, "user_experiments", rows)), policy
    )
    assert rows_of(picks_df) == sorted(
        (case, pick) for case in PICK_CASES for pick in PICK_CASES[case][column]
    )


@pytest.fixture
def unmatched(tmp_path):
    users = [("1", "twice", None, "junk"), ("1", "twice", None, ""), ("2", "idle")]
    experiments = [
        make_experiment("1", "01", 10),
        make_experiment("1", None, None),
        make_experiment("1", None, 20),
        make_experiment("x", "5", 7),
        make_experiment("3", None, 1),
        make_experiment(None, "1", 1),
    ]
    compounds = [("1", "unpicked"), ("5", "picked")]
    tables = {
        "lab_users": users,
        "compounds": compounds,
        "user_experiments": experiments,
    }
    return write_tables(tmp_path / "data", tables)


def test_unmatched_rows_are_kept_and_duplicate_keys_fan_out(spark, unmatched):
    features_df = derive_features(read_inputs(spark, unmatched))
    assert rows_of(features_df.drop("email", "signup_date", "compound_structure")) == [
        (None, None, None, None, 1, "unpicked"),
        (None, None, 1, 7.0, 5, "picked"),
        (1, "twice", 3, 15.0, 1, None),
        (1, "twice", 3, 15.0, 1, None),
        (2, "idle", None, None, None, None),
        (3, None, 1, 1.0, None, None),
    ]


def test_orphan_keys_are_reported_with_reasons(spark, unmatched):
    assert rows_of(find_orphan_keys(read_inputs(spark, unmatched))) == [
        ("idle_user", "2", None, "idle"),
        ("no_compound_list", "3", None, None),
        ("unpicked_compound", None, "1", "unpicked"),
    ]


def test_unconvertible_values_are_reported(spark, unmatched, warehouse, caplog):
    user_features(spark, unmatched, warehouse)
    assert rows_of(warehouse.table("unconvertible_values").read()) == [
        ("signup_date", "junk", "not_a_date"),
        ("user_id", "x", "not_an_integer"),
    ]
    assert "2 distinct ids and dates do not convert" in caplog.text
