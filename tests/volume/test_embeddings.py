"""Vectors are shuffled once per block of baskets; blocking and batching do not affect results."""

import numpy as np
import pytest

from labtally.models import embeddings
from tests.comparison import rows_of
from tests.made_up import make_experiment, create_df


def test_vectors_are_not_shuffled_per_basket(busy_lab, shuffled_by):
    assert (
        shuffled_by(lambda: embeddings.learn_embeddings(busy_lab.experiments)).rows
        < 12_000
    )


def test_batching_dimensions_produces_same_vectors(busy_lab, monkeypatch):
    def learn_vectors() -> list:
        return [
            row[2]
            for row in rows_of(embeddings.learn_embeddings(busy_lab.experiments, 5, 2))
        ]

    unbatched_vectors = learn_vectors()
    monkeypatch.setattr(embeddings, "STEP_VALUES", 2 * 60)
    assert np.allclose(learn_vectors(), unbatched_vectors, rtol=0, atol=1e-7)


@pytest.mark.parametrize("lists", [[], [None, ";", "alone"]])
def test_vectors_have_unit_norm_without_cooccurrences(spark, lists):
    experiments = create_df(
        spark, "user_experiments", [make_experiment(compounds=ids) for ids in lists]
    )
    norms = [
        np.linalg.norm(row[2])
        for row in rows_of(embeddings.learn_embeddings(experiments, 4, 1))
    ]
    assert norms == pytest.approx([1] * lists.count("alone"))
