import numpy as np
import pytest

from labtally.llm.mixing import fit_rates, mix_to_targets, repeat_by_copies
from labtally.llm.queries import DOMAIN_WEIGHTS, mixing_rates
from tests.comparison import assert_tables_equal
from tests.llm.corpus import documents, generate_text, table

MEMBERS_SCHEMA = "tokens long, a double, b double, c double"


def create_labelled_df(spark, *languages):
    rows = [(generate_text("example", 8000, lang), lang) for lang in languages]
    return table(
        spark, [*rows, (None, "en"), ("text", None)], "text string, domain string"
    )


def fit_supply_and_rates(spark, target_shares, max_rate):
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 500, 200)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 200)
    memberships_df = table(
        spark,
        [(int(n), *p) for n, p in zip(tokens, posteriors.tolist())],
        MEMBERS_SCHEMA,
    )
    rows = np.array(
        fit_rates(
            memberships_df, dict(zip("abc", target_shares)), max_rate, 1e-5
        ).collect()
    )
    supply = rows[:, :1] * rows[:, 1:4] / tokens.sum()
    return supply, rows[:, 4]


def test_soft_memberships_reach_feasible_targets(spark):
    supply, rates = fit_supply_and_rates(spark, [0.2, 0.4, 0.4], max_rate=20)
    assert rates @ supply == pytest.approx([0.2, 0.4, 0.4], abs=1e-3)
    assert rates.min() == 0


def test_infeasible_targets_yield_least_squares_optimum(spark):
    targets = np.array([0.1, 0.1, 0.8])
    supply, rates = fit_supply_and_rates(spark, targets, max_rate=2)

    def loss(rates):
        return ((rates @ supply - targets) ** 2 / supply.sum(axis=0)).sum()

    # The loss is convex, so its tangent plane is a lower bound over the whole feasible region.
    gradient = 2 * supply @ ((rates @ supply - targets) / supply.sum(axis=0))
    assert gradient @ (rates - np.where(gradient > 0, 0, 2)) < 0.01 * loss(rates)
    assert (rates.min(), rates.max()) == (0, 2)


def test_mixed_documents_count_toward_both_domains_and_sampling_follows_rates(spark):
    texts = [generate_text(n, 30, "en") for n in range(600)] + [
        generate_text(n, 30, "de") for n in range(200)
    ]
    texts += [
        f"{generate_text(n, 400, 'en')} {generate_text(n, 400, 'de')}" for n in range(3)
    ] + [None, " "]
    docs_df = documents(spark, texts)
    examples_df = create_labelled_df(spark, "en", "de", "fr")
    mixed_df = mix_to_targets(docs_df, examples_df, {"en": 1, "de": 1})
    rows = mixed_df.sort("doc_id").collect()
    assert all(row.posteriors["en"] > 0.99 for row in rows[:600])
    assert all(row.posteriors["de"] > 0.99 for row in rows[600:800])
    assert all(0.1 < row.posteriors["en"] < 0.9 for row in rows[800:803])
    assert [row[-4:] for row in rows[803:]] == [(0, None, 0, 0)] * 2
    for domain in ("en", "de"):
        tokens = np.array([row.n_tokens * row.posteriors[domain] for row in rows[:803]])
        assert tokens @ [row.rate for row in rows[:803]] == pytest.approx(
            13_200, rel=1e-3
        )
        assert tokens @ [row.copies for row in rows[:803]] == pytest.approx(
            13_200, rel=0.1
        )
    repeated_ids = sorted(row.doc_id for row in repeat_by_copies(mixed_df).collect())
    assert repeated_ids == [row.doc_id for row in rows for _ in range(row.copies)]
    repartitioned_df = mix_to_targets(
        docs_df.repartition(5), examples_df, {"en": 1, "de": 1}
    )
    assert_tables_equal(
        repartitioned_df.drop("posteriors"), mixed_df.drop("posteriors")
    )


@pytest.mark.parametrize("languages, expected", [((), 0.5), (("en",), 1.0)])
def test_handles_domains_without_training_examples(spark, languages, expected):
    docs_df = documents(spark, [generate_text(1, 30)])
    [row] = mix_to_targets(
        docs_df, create_labelled_df(spark, *languages), {"en": 1, "de": 1}
    ).collect()
    assert row.posteriors == {"en": expected, "de": 1 - expected}


def test_mixing_rates_meet_domain_weights(spark, medium_data):
    rates_pdf = mixing_rates(spark, medium_data).toPandas()
    assert len(rates_pdf) == 1000 and rates_pdf.rate.between(0, 4).all()
    for domain, weight in DOMAIN_WEIGHTS.items():
        expected_tokens = (
            rates_pdf.rate * rates_pdf.n_tokens * rates_pdf[f"p_{domain}"]
        ).sum()
        assert expected_tokens / rates_pdf.n_tokens.sum() == pytest.approx(
            weight, abs=1e-3
        )
