"""Only candidate compound counts are joined to each user's selection rule."""

import pytest

from labtally.operators.features import (
    PickPolicy,
    count_compound_occurrences,
    build_user_activity,
    compute_user_totals,
)
from labtally.scratch import materialize


@pytest.mark.parametrize("policy", PickPolicy)
def test_counts_are_not_reshuffled(busy_lab, shuffled_by, policy):
    totals = compute_user_totals(busy_lab.experiments)
    counts = materialize(count_compound_occurrences(busy_lab.experiments))
    metrics = shuffled_by(lambda: build_user_activity(totals, counts, policy).collect())
    assert metrics.rows < counts.count()
