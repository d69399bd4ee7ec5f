"""Scoring shuffles a row ID with each exploded compound, rather than a hash of its list."""

from labtally.models.run_time import RunTimeModel, Trend


def test_scoring_shuffle_bytes_per_compound_are_bounded(busy_lab, shuffled_by):
    user_effects = busy_lab.users.selectExpr("user_id", "1D AS user_effect")
    compound_effects = busy_lab.compounds.selectExpr(
        "compound_id AS item", "1D AS effect"
    )
    model = RunTimeModel(Trend(), user_effects, compound_effects)
    predictions = []
    metrics = shuffled_by(
        lambda: predictions.extend(model.predict(busy_lab.experiments).collect())
    )
    assert [row.predicted_run_time for row in predictions] == [7.389056] * 6000
    assert metrics.bytes < 50 * 24_000
