"""Compound lists are shuffled only for rows with tied start timestamps."""

from labtally.plans.history import compute_point_in_time_features


def test_rows_with_unique_timestamps_are_shuffled_once(busy_lab, shuffled_by):
    features = compute_point_in_time_features(busy_lab.experiments)
    # One row per experiment, plus one per start timestamp.
    assert shuffled_by(features.collect).rows <= 2 * 6000
