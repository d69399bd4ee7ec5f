"""Tests for erasing the data of deleted accounts. All accounts are synthetic."""

from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labtally.jobs.erasure import erase_accounts
from labtally.jobs.incremental import MergedFeatures
from labtally.sources.tables import Inputs
from tests.comparison import rows_of
from tests.faults import stopped_before_commit
from tests.made_up import START, make_experiment, create_df, write_feeds

REQUESTS = [
    ("7", "PUT"),
    ("7", "DELETE"),
    ("7", "PATCH"),
    ("8", "DELETE"),
    ("8", "PUT"),
]
REQUESTS += [("x", "DELETE"), ("9", "delete"), (None, "DELETE")]


@pytest.fixture
def edits(spark):
    rows = [
        (n, *request, None, None, None, START + timedelta(n))
        for n, request in enumerate(REQUESTS)
    ]
    return create_df(spark, "user_edits", rows * 2)


@pytest.fixture
def merged(spark, warehouse, tmp_path) -> MergedFeatures:
    """Create stored tables in which every row to be erased contains the marker `secret`."""
    users = [
        ("7", "secret"),
        ("007", "secret"),
        ("8", "Jo"),
        ("9", "Al"),
        (None, "Nobody"),
    ]
    experiments = [
        make_experiment(" 7", "1;secret"),
        make_experiment("x", "secret"),
        make_experiment("8", "2"),
    ]
    tables = zip(
        ("lab_users", "compounds", "user_experiments"),
        (users, [("1",), ("2",)], experiments),
    )
    merged = MergedFeatures(warehouse)
    merged.start_from(Inputs(*(create_df(spark, name, rows) for name, rows in tables)))
    merged.apply(
        write_feeds(
            tmp_path / "in", [(7, "new secret"), (7, "secret", 1, 2, "surplus")]
        )
    )
    return merged


def find_files_with_secrets(base_dir: Path) -> list[Path]:
    files = base_dir.rglob("*.parquet")
    return [file for file in files if "secret" in str(pq.read_table(file).to_pydict())]


def test_erased_rows_are_removed_from_all_files(merged, edits, tmp_path):
    assert erase_accounts(merged, edits) == (2, 2, [])
    assert not find_files_with_secrets(tmp_path)
    expected = [(None, None, 1), (None, "Nobody", None), (8, "Jo", 2), (9, "Al", None)]
    assert erase_accounts(merged, edits) == (0, 0, [])
    assert (
        rows_of(merged.features.read().select("user_id", "name", "compound_id"))
        == expected
    )


def test_interrupted_erasure_completes_on_retry(merged, edits, tmp_path):
    for table in ("user_experiments", "features"):
        with stopped_before_commit(table):
            erase_accounts(merged, edits)
    assert not erase_accounts(merged, edits).old_copies
    assert not find_files_with_secrets(tmp_path)
    assert merged.features.read().count() == 4


def test_stale_copies_from_previous_application_are_reported_but_not_deleted(
    merged, edits, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("labtally.sinks.stored_table._written", defaultdict(dict))
    reported_dirs = erase_accounts(MergedFeatures(warehouse), edits).old_copies
    dirs_with_secrets = {
        f"file:{file.parent}" for file in find_files_with_secrets(tmp_path)
    }
    assert dirs_with_secrets and dirs_with_secrets <= set(reported_dirs)
