"""Resample a corpus to match target domain weights, with DataFrame functions only.

A document can belong to several domains. A classifier trained on a labelled table gives it a
posterior over the domains, and its tokens count towards each domain in that proportion. One
sampling rate per document is then fitted so that the expected token totals meet the targets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.frames import (
    join_annotations,
    document_key,
    get_unused_column_name,
    extract_words,
)
from labtally.scratch import keeps_only_result, materialize, release

# The classifier is broadcast, and has at most one row per bucket.
WORD_BUCKETS = 1 << 16
SMOOTHING = 0.5
# Naive Bayes is overconfident on long texts, so cap a text's effective length at this many words.
EVIDENCE_WORDS = 20
MAX_STEPS = 2000
_STEPS_PER_CHECKPOINT = 12


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget_share: float = 1.0,
    max_rate: float = 4.0,
    max_examples: int = 20_000,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens` (words), `posteriors` by domain, the fitted `rate` and the sampled `copies`.

    `labelled` has `text` and `domain`; the classifier trains on up to `max_examples` of its rows,
    sampled by hash. The token budget is `budget_share` times the corpus's token count, divided in
    proportion to `weights`. A rate is the expected number of copies, from 0 to `max_rate`.
    Infeasible targets are approximated by least squares.

    Labelled rows without text or with a domain that isn't in `weights` are ignored. A domain
    without examples gets no documents, unless no domain has any; then all are equally likely. A
    document without words has null posteriors, rate 0 and no copies. Duplicate rows are counted
    separately but share one random draw. Empty input returns no rows.
    """
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("Weights must not be negative, and one must be positive")
    rates = _compute_sampling_rates(
        docs, labelled, weights, budget_share, max_rate, max_examples, tolerance
    )
    uniform_draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    sampled = rates.withColumn("copies", F.floor(F.col("rate") + uniform_draw))
    return join_annotations(docs, document_key(), sampled).withColumns(
        {name: F.zeroifnull(name) for name in ("n_tokens", "rate", "copies")}
    )


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """Build the resampled corpus by repeating each row `copies` times."""
    copy_col = get_unused_column_name(mixed, "copy")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.withColumn(copy_col, repeats).drop(copy_col)


@keeps_only_result
def _compute_sampling_rates(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget_share: float,
    max_rate: float,
    max_examples: int,
    tolerance: float,
) -> DataFrame:
    domains = list(weights)
    columns = [f"domain_{index}" for index in range(len(domains))]
    model, trained_cols = _train_naive_bayes(
        labelled, dict(zip(columns, domains)), max_examples
    )
    target_shares = [
        budget_share * weight / sum(weights.values()) for weight in weights.values()
    ]
    doc_posteriors = _compute_posteriors(docs, model, columns, trained_cols)
    fitted = fit_rates(
        doc_posteriors, dict(zip(columns, target_shares)), max_rate, tolerance
    )
    posteriors = F.map_from_arrays(F.lit(domains), F.array(*columns))
    return fitted.select("key", "n_tokens", posteriors.alias("posteriors"), "rate")


def _bucket(word_col: str) -> Column:
    return F.xxhash64(word_col).bitwiseAND(WORD_BUCKETS - 1).alias("bucket")


def _train_naive_bayes(
    labelled: DataFrame, domains: Mapping[str, str], max_examples: int
) -> tuple[DataFrame, list[str]]:
    """Train on hashed words. Return per-bucket log-likelihoods and the columns with examples."""
    examples = labelled.select("text", "domain").dropna()
    examples = examples.filter(F.col("domain").isin(*domains.values()))
    sample_hash = F.xxhash64("text", "domain").alias("draw")
    # Sort only the hashes, so the sampled texts stay distributed across partitions.
    hash_cutoff = (
        examples.select(sample_hash)
        .distinct()
        .sort("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
    )
    counts = materialize(
        examples.filter(sample_hash <= F.lit(hash_cutoff.first()[0]))
        .distinct()
        .select("domain", F.explode(extract_words(F.col("text"))).alias("word"))
        .groupBy(_bucket("word"))
        .agg(
            *[
                F.count_if(F.col("domain") == name).alias(c)
                for c, name in domains.items()
            ]
        )
    )
    totals = counts.agg(
        F.count("*").alias("used"), *[F.sum(c).alias(c) for c in domains]
    ).first()
    trained_cols = [column for column in domains if totals[column]]
    likelihoods = [
        (F.col(c) + SMOOTHING) / (totals[c] + SMOOTHING * totals.used)
        for c in trained_cols
    ]
    return (
        counts.select("bucket", *map(F.log, likelihoods)).toDF("bucket", *trained_cols),
        trained_cols,
    )


def _compute_posteriors(
    docs: DataFrame,
    model: DataFrame,
    columns: Sequence[str],
    trained_cols: Sequence[str],
) -> DataFrame:
    """Return each document's `key`, `n_tokens`, `tokens` over all its rows and domain posteriors."""
    words = docs.select(document_key().alias("key"), "text").select(
        "key.*", F.posexplode(extract_words(F.col("text"))).alias("at", "word")
    )
    mean_log_likelihoods = (
        words.select("doc_id", "text_hash", "at", _bucket("word"))
        .join(F.broadcast(model), "bucket", "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            (F.max("at") + 1).cast("long").alias("n_tokens"),
            F.count("*").alias("tokens"),
            *[
                (F.zeroifnull(F.sum(column)) / F.count("*")).alias(column)
                for column in trained_cols
            ],
        )
    )
    odds = dict.fromkeys(columns, F.lit(0.0 if trained_cols else 1.0))
    for column in trained_cols:
        log_ratio = F.col(column) - F.array_max(F.array(*trained_cols))
        odds[column] = F.exp(log_ratio * F.least("n_tokens", F.lit(EVIDENCE_WORDS)))
    total = reduce(add, map(F.col, columns))
    return mean_log_likelihoods.withColumns(odds).select(
        F.struct("doc_id", "text_hash").alias("key"),
        "n_tokens",
        "tokens",
        *[(F.col(column) / total).alias(column) for column in columns],
    )


def fit_rates(
    doc_posteriors: DataFrame,
    target_shares: Mapping[str, float],
    max_rate: float,
    tolerance: float,
) -> DataFrame:
    """Add a sampling `rate` to each row, fitted by projected gradient descent.

    `doc_posteriors` has `tokens` and a posterior column for each key of `target_shares`; each row's
    posteriors sum to 1. The loss is the sum over domains of (expected - target tokens)^2 divided by
    available tokens. With the gradient taken per token, a step size of 1 never overshoots. Each
    step is one aggregation that returns a total per domain. The fit converges when no domain's
    total changes by more than `tolerance` times the token budget.
    """
    columns = list(target_shares)

    def compute_expected_tokens(df: DataFrame, rate: Column) -> dict[str, float]:
        sums = [
            F.zeroifnull(F.sum(rate * F.col("tokens") * F.col(c))).alias(c)
            for c in columns
        ]
        return df.agg(*sums).first().asDict()

    initial_rate = float(min(sum(target_shares.values()), max_rate))
    current = checkpoint = materialize(
        doc_posteriors.withColumn("rate", F.lit(initial_rate))
    )
    available_tokens = compute_expected_tokens(checkpoint, F.lit(1.0))
    targets = {
        column: share * sum(available_tokens.values())
        for column, share in target_shares.items()
    }
    totals = {column: initial_rate * available_tokens[column] for column in columns}
    for step in range(1, MAX_STEPS + 1):
        updates = [
            F.col(c) * ((targets[c] - totals[c]) / max(available_tokens[c], 1.0))
            for c in columns
        ]
        updated_rate = reduce(add, updates, F.col("rate"))
        projected_rate = F.least(
            F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate))
        )
        current = current.withColumn("rate", projected_rate)
        if step % _STEPS_PER_CHECKPOINT == 0:
            previous_checkpoint = checkpoint
            checkpoint = materialize(current)
            current = checkpoint
            release(previous_checkpoint)
        previous_totals, totals = totals, compute_expected_tokens(
            current, F.col("rate")
        )
        if max(abs(totals[c] - previous_totals[c]) for c in columns) <= tolerance * sum(
            targets.values()
        ):
            return current
    raise RuntimeError(f"The rates did not settle within {MAX_STEPS} steps")
