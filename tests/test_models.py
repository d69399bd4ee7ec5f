"""Model tests using holdout data, synthetic data with known structure, and minimal training data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from labtally.functions.times import received_before
from labtally.models.embeddings import learn_embeddings, find_related_compounds
from labtally.models.lapse import predict_lapse_probabilities, predict_user_lapse
from labtally.models.run_time import (
    impute_run_times,
    fit_run_time_model,
    predict_run_time,
)
from labtally.models.segments import PROFILE_COLUMNS, assign_segments, segment_users
from labtally.models.teams import find_teams, recommend_compounds, suggest_compounds
from labtally.operators.communities import detect_bipartite_communities
from labtally.sources.tables import read_experiments, read_users
from tests.comparison import assert_tables_equal, get_compound_ids, rows_of
from tests.made_up import make_experiment, create_df, generate_edge_case_tables

JULY = datetime(2025, 7, 1)
OCTOBER = datetime(2025, 10, 1)
JANUARY = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def rows(spark, medium_data):
    return read_experiments(spark, medium_data).collect()


@pytest.fixture(scope="module")
def planted_teams(spark):
    """Build five teams with disjoint compounds, a shared reagent, a robot user and edge cases."""
    rng = random.Random(0)
    experiments = [
        make_experiment(None, "A0;B0"),
        make_experiment("A0", None),
        make_experiment("A0", ";"),
    ]
    for team in "ABCDE" * 150:
        compound_ids = [f"{team}{n}" for n in rng.sample(range(8), 3)] + [
            "reagent"
        ] * rng.randrange(2)
        user = "robot" if rng.random() < 0.3 else f"{team}{rng.randrange(10)}"
        experiments.append(make_experiment(user, ";".join(compound_ids)))
    return create_df(spark, "user_experiments", experiments)


def group_compounds_by_user(rows) -> dict[str, set[str]]:
    compounds_by_user = defaultdict(set)
    for row in rows:
        if row.user_id is not None and get_compound_ids(row):
            compounds_by_user[row.user_id] |= get_compound_ids(row)
    return compounds_by_user


def compute_roc_auc(positive_scores, negative_scores) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    return float(
        (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    )


def test_run_time_model_outperforms_median_baseline(spark, medium_data, rows):
    predictions = predict_run_time(spark, medium_data).collect()
    holdout_counts = Counter(row[:4] for row in rows if row.received_at >= JULY)
    assert Counter(row[:4] for row in predictions) == holdout_counts
    assert all(0 < row.predicted_run_time < math.inf for row in predictions)

    train_run_times = [
        row.experiment_run_time or 0 for row in rows if row.received_at < JULY
    ]
    median = np.median([time for time in train_run_times if time > 0])
    actual, predicted = np.array(
        [row[3:] for row in predictions if (row.experiment_run_time or 0) > 0]
    ).T
    assert (
        np.abs(np.log(predicted / actual)).mean()
        <= 0.6 * np.abs(np.log(median / actual)).mean()
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_experiment()],
        [make_experiment(None, None, 2**63 - 1), make_experiment(run_time=1)],
    ],
    ids=["nothing", "one row", "extremes"],
)
def test_run_time_predictions_are_finite_and_positive_for_edge_cases(spark, history):
    tables = generate_edge_case_tables()
    compounds_df = create_df(spark, "compounds", tables["compounds"])
    model = fit_run_time_model(
        create_df(spark, "user_experiments", history), compounds_df, passes=1
    )
    edge_cases_df = create_df(spark, "user_experiments", tables["user_experiments"])
    predictions = model.predict(edge_cases_df).collect()
    assert len(predictions) == len(tables["user_experiments"])
    assert all(0 < row.predicted_run_time < math.inf for row in predictions)


def test_imputation_recovers_masked_run_times(spark):
    true_run_times = {
        (str(u), str(c)): 10 * u * c for u in range(1, 6) for c in range(1, 6)
    }
    masked = {("1", "5"): None, ("2", "2"): 0, ("5", "4"): -1}
    experiments = [
        make_experiment(*pair, masked.get(pair, time))
        for pair, time in true_run_times.items()
    ] * 20
    imputed = impute_run_times(
        create_df(spark, "user_experiments", experiments),
        create_df(spark, "compounds", []),
    ).collect()
    assert Counter(row[1:3] for row in imputed) == dict.fromkeys(masked, 20)
    assert all(
        row[4] == pytest.approx(true_run_times[row[1:3]], rel=0.05) for row in imputed
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_data, rows):
    train_compounds = group_compounds_by_user(
        row for row in rows if row.received_at < JULY
    )
    holdout_compounds = group_compounds_by_user(
        row for row in rows if row.received_at >= JULY
    )
    user_counts = Counter(
        compound
        for compound_ids in train_compounds.values()
        for compound in compound_ids
    )
    popularity_ranking = sorted(
        user_counts, key=lambda compound: (-user_counts[compound], compound)
    )
    recommendations_by_user = defaultdict(list)
    for user, *recommendation in rows_of(recommend_compounds(spark, medium_data)):
        recommendations_by_user[user].append(recommendation)

    assert recommendations_by_user.keys() == train_compounds.keys()
    hits = baseline_hits = 0
    for user, recommendations in recommendations_by_user.items():
        ranks, compounds, scores = zip(*recommendations)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert len(set(compounds) & user_counts.keys() - train_compounds[user]) == 5
        hits += len(holdout_compounds[user].intersection(compounds))
        unseen = [
            compound
            for compound in popularity_ranking
            if compound not in train_compounds[user]
        ]
        baseline_hits += len(holdout_compounds[user].intersection(unseen[:5]))
    assert hits >= 1.5 * baseline_hits


def test_recommends_all_unseen_compounds_when_few_remain(spark):
    experiments = [
        make_experiment("all", "1;2;3"),
        make_experiment("", "1;"),
        make_experiment(None, "4"),
    ]
    recommendations_df = suggest_compounds(
        create_df(spark, "user_experiments", experiments)
    )
    assert rows_of(recommendations_df.drop("score")) == [("", 1, "2"), ("", 2, "3")]


def test_lapses_are_predicted_without_data_leakage(spark, medium_data, rows):
    predictions_df = predict_user_lapse(spark, medium_data)
    predictions = rows_of(predictions_df)
    counts = Counter(
        r.user_id for r in rows if r.received_at < OCTOBER and r.user_id is not None
    )
    retained_users = {
        row.user_id for row in rows if OCTOBER <= row.received_at < JANUARY
    }
    assert [row[:3] for row in predictions] == sorted(
        (u, n, u not in retained_users) for u, n in counts.items()
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    scores_by_label = [
        [row[3] for row in predictions if row[2] is lapsed] for lapsed in (True, False)
    ]
    assert compute_roc_auc(*scores_by_label) >= 0.8

    history_df = read_experiments(spark, medium_data).where(
        received_before("2025-10-01")
    )
    period = OCTOBER.date(), JANUARY.date()
    history_predictions_df = predict_lapse_probabilities(
        history_df.repartition(3), read_users(spark, medium_data), *period
    )
    assert_tables_equal(history_predictions_df, predictions_df.drop("lapsed"))


def test_lapse_probability_defaults_to_half_with_insufficient_history(spark):
    experiments_df = create_df(
        spark, "user_experiments", [make_experiment(""), make_experiment(None)]
    )
    period = date(2025, 4, 1), date(2025, 7, 1)
    predictions_df = predict_lapse_probabilities(
        experiments_df, create_df(spark, "lab_users", []), *period
    )
    assert rows_of(predictions_df) == [("", 1, 0.5)]


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, medium_data, rows
):
    segments_pdf = segment_users(spark, medium_data).toPandas().set_index("user_id")
    run_times = defaultdict(list)
    compounds_by_user = group_compounds_by_user(rows)
    for row in rows:
        run_times[row.user_id].append(row.experiment_run_time or 0)
    assert sorted(segments_pdf.index) == sorted(run_times.keys() - {None})
    expected = [
        (
            len(run_times[user]),
            np.mean([t for t in run_times[user] if t > 0] or [0]),
            len(compounds_by_user[user]),
        )
        for user in segments_pdf.index
    ]
    assert np.allclose(segments_pdf[list(PROFILE_COLUMNS)], expected)

    points, labels = np.log1p(expected), segments_pdf.segment.to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_rare_user_profiles_get_separate_segments(spark, kinds):
    profiles = [(1, 0.1, 1)] * 3000 + [(10**n, 0.1, 1) for n in range(1, kinds)]
    schema = "experiment_count bigint, avg_run_time double, compound_count bigint"
    segments_df = assign_segments(create_df(spark, schema, profiles))
    assert segments_df.select("segment").distinct().count() == kinds


def test_find_teams_recovers_ground_truth_communities(planted_teams):
    members = find_teams(planted_teams).collect()
    hubs = [member for member in members if member.id in ("robot", "reagent")]
    assert len(members) == 5 * (10 + 8) + 2
    assert all(
        member.community_id == f"{member.id[0]}0" for member in set(members) - set(hubs)
    )
    assert all(hub.affinity < 0.3 for hub in hubs)


def test_nearest_neighbor_compounds_belong_to_same_team(planted_teams):
    neighbors_df = find_related_compounds(
        learn_embeddings(planted_teams), "C0", count=7
    )
    assert {row.compound_id for row in neighbors_df.collect()} == {
        f"C{n}" for n in range(1, 8)
    }


def test_embeddings_predict_future_compound_cooccurrence(spark, medium_data, rows):
    history_df = read_experiments(spark, medium_data).where(
        received_before("2025-07-01")
    )
    vectors = {
        row.compound_id: np.array(row.vector)
        for row in learn_embeddings(history_df).collect()
    }
    assert np.allclose(
        [np.linalg.norm(vector) for vector in vectors.values()], 1, atol=1e-5
    )

    ((robot_id, _),) = Counter(row.user_id for row in rows).most_common(1)
    train_pairs = set()
    holdout_pairs = set()
    human_holdout_pairs = set()
    for row in rows:
        compound_ids = get_compound_ids(row) & vectors.keys()
        pairs = (
            {(a, b) for a in compound_ids for b in compound_ids if a < b}
            if len(compound_ids) <= 10
            else set()
        )
        (train_pairs if row.received_at < JULY else holdout_pairs).update(pairs)
        if row.received_at >= JULY and row.user_id != robot_id:
            human_holdout_pairs.update(pairs)
    rng, compounds = random.Random(0), sorted(vectors)
    random_pair_scores = [
        np.dot(*(vectors[c] for c in rng.sample(compounds, 2))) for _ in range(2000)
    ]
    # The robot screens compounds at random, so its half of the new pairs cannot be predicted.
    for pairs, min_auc in ((holdout_pairs, 0.58), (human_holdout_pairs, 0.7)):
        new_pair_scores = [vectors[a] @ vectors[b] for a, b in pairs - train_pairs]
        assert compute_roc_auc(new_pair_scores, random_pair_scores) >= min_auc


def test_community_detection_raises_if_not_converged(spark):
    edges_df = create_df(
        spark, "user string, compound string, weight bigint", [("a", "x", 1)]
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        detect_bipartite_communities(edges_df, max_passes=1)
