"""Allow or block URLs using curated host rules, falling back to mined association rules.

Only DataFrame functions and Spark's built-in FP-growth are used. Both rule sets are tables joined
to the distinct URLs, so neither has to fit in memory. Skewed host and token join keys are salted.
"""

import math
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.frames import (
    join_annotations,
    let,
    create_literal_table,
    null_to_empty,
    extract_words,
)
from labtally.operators.joins import lookup_join
from labtally.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

ALLOW, BLOCK = "allow", "block"
# FP-growth enumerates all frequent subsets of a basket. If any basket exceeds this size, the same
# rules are mined with a level-wise search instead.
MAX_SHORT_BASKET_SIZE = 10
_RULE_METRIC_COLUMNS = ("confidence", "blocked")
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"\p{L}+"


def extract_url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    host = F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def extract_url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens prefixed by URL part, e.g. `host:shop` or `path:en`."""

    def tokenize_part(group: int, prefix: str) -> Column:
        tokens = extract_words(
            F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group)), _TOKEN_PATTERN
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    parts = (
        tokenize_part(1, "host:"),
        tokenize_part(2, "path:"),
        tokenize_part(3, "query:"),
    )
    return F.array_distinct(F.concat(*parts))


def create_host_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a (`host`, `path`, `verdict`) table from pairs like `("block", "example.org/es/")`."""
    parts = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    rows = [(host, slash + path, verdict) for verdict, host, slash, path in parts]
    return create_literal_table(spark, rows, "host string, path string, verdict string")


def filter_urls(
    pages: DataFrame, curated_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add the `host` and `path` of `url`, its matching rules, and the `verdict`.

    `rule` is the longest matching curated rule and takes precedence. If there is none, a URL is
    blocked when it contains all tokens of a mined rule; `mined_rule` and `confidence` describe the
    highest-confidence match. A URL that is null or lacks `://` has an empty host and path, matches
    no rule and is allowed. Empty input returns no rows.
    """
    urls = _get_distinct_urls(pages)
    sort_key = F.struct(-F.col("confidence"), "tokens")
    mined_matches = (
        _match_token_rules(
            urls.select("key", extract_url_tokens(F.col("key.url"))), mined_rules
        )
        .groupBy(F.col("owner").alias("key"))
        .agg(
            F.array_join(F.min_by("tokens", sort_key), " ").alias("mined_rule"),
            F.max("confidence").alias("confidence"),
        )
    )
    matches = materialize(
        _match_longest_rules(urls, curated_rules).join(mined_matches, "key", "full")
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return join_annotations(pages, F.struct("url"), matches).withColumns(
        {
            "host": extract_url_host(F.col("url")),
            "path": url_path(F.col("url")),
            "verdict": F.coalesce("verdict", mined_verdict),
        }
    )


def label_from_lists(
    pages: DataFrame, curated_rules: DataFrame, host_words: Iterable[str]
) -> DataFrame:
    """Generate (`url`, `blocked`) labels for rule mining when no manual labels are available.

    A URL is labelled blocked if a curated rule blocks it or its host contains one of `host_words`.
    """
    urls = _get_distinct_urls(pages)
    blocked_tokens = F.lit([f"host:{word}" for word in host_words]).cast(
        "array<string>"
    )
    has_blocked_token = F.arrays_overlap(
        extract_url_tokens(F.col("key.url")), blocked_tokens
    )
    return urls.join(_match_longest_rules(urls, curated_rules), "key", "left").select(
        "key.url",
        (has_blocked_token | F.col("verdict").eqNullSafe(BLOCK)).alias("blocked"),
    )


@keeps_only_result
def mine_block_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine token sets that imply `blocked`, returning `tokens`, `confidence` and `support`.

    A rule must match at least `min_urls` blocked URLs, making up at least `min_support` of all
    labelled URLs. Only minimal rules are kept: a rule is dropped if a proper subset of its tokens
    also qualifies. Tokens that qualify on their own are therefore excluded from the multi-token
    search. Equivalent tokens, which occur in exactly the same URLs, are searched as a single item.

    Input rows are deduplicated, and rows with a null `url` or `blocked` are dropped.
    """
    examples, example_count = materialize_with_count(
        labelled.select("url", "blocked")
        .dropna()
        .distinct()
        .select(
            F.struct("url", "blocked").alias("example"),
            extract_url_tokens(F.col("url")).alias("all"),
        )
    )
    min_count = max(min_urls, math.ceil(min_support * example_count), 1)
    example_tokens = examples.select("example", F.explode("all").alias("token"))
    digest = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "example")) for seed in range(2)]
    )
    frequent_tokens = materialize(
        example_tokens.groupBy("token")
        .agg(*_label_counts("example.blocked"), digest.alias("urls_digest"))
        .filter(F.col("blocked") >= min_count)
        .withColumn("confidence", _confidence())
    )
    is_confident = F.col("confidence") >= min_confidence
    equivalent_tokens = materialize(
        frequent_tokens.filter(~is_confident)
        .groupBy("blocked", "allowed", "urls_digest")
        .agg(F.min("token").alias("token"), F.collect_list("token").alias("twins"))
        .select("token", "twins")
    )
    baskets, metrics = materialize_with_metrics(
        lookup_join(example_tokens, equivalent_tokens.select("token"), "token")
        .groupBy("example")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .select("tokens", "example.blocked"),
        count=F.count("*"),
        longest=F.max(F.size("tokens")),
    )
    rules = frequent_tokens.filter(is_confident).select(
        F.array("token").alias("tokens"), *_RULE_METRIC_COLUMNS
    )
    if metrics["count"]:
        if metrics["longest"] <= MAX_SHORT_BASKET_SIZE:
            multi_token_rules = _mine_rules_fp_growth(
                baskets, metrics["count"], min_count, min_confidence
            )
        else:
            multi_token_rules = _mine_rules_levelwise(
                baskets, min_count, min_confidence
            )
        rules = rules.unionByName(
            _expand_equivalent_tokens(multi_token_rules, equivalent_tokens)
        )
    return rules.select(
        "tokens", "confidence", (F.col("blocked") / example_count).alias("support")
    )


def _label_counts(label_col: str) -> list[Column]:
    return [
        F.count_if(label_col).alias("blocked"),
        F.count_if(~F.col(label_col)).alias("allowed"),
    ]


def _confidence() -> Column:
    return F.col("blocked") / (F.col("blocked") + F.col("allowed"))


def _mine_rules_fp_growth(
    baskets: DataFrame, basket_count: int, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine the minimal association rules with consequent `BLOCK` using FP-growth."""
    label = F.when(F.col("blocked"), F.lit([BLOCK])).otherwise(F.array())
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count, minConfidence=min_confidence
    )
    model = fp_growth.fit(baskets.select(F.concat("tokens", label).alias("items")))
    rules = materialize(
        model.associationRules.filter(F.array_contains("consequent", BLOCK)).select(
            F.sort_array("antecedent").alias("tokens"),
            "confidence",
            F.round(F.col("support") * basket_count).cast("long").alias("blocked"),
        )
    )
    subset_matches = _match_token_rules(
        rules.select("tokens", "tokens"), rules.select("tokens")
    )
    redundant_rules = subset_matches.filter("owner != tokens").select(
        F.col("owner").alias("tokens")
    )
    return rules.join(redundant_rules, "tokens", "anti")


def _mine_rules_levelwise(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine minimal rules from baskets of any length, extending itemsets by one token per pass.

    A frequent itemset stays in the search frontier only while it can be part of a minimal rule:
    - Neither it nor any subset meets `min_confidence`.
    - Each token excludes an allowed URL that the other tokens match. Otherwise any superset would
      have at least the same support and confidence without that token.
    - One of its distinct baskets meets `min_confidence`, since any superset's confidence is a
      weighted mean of basket confidences.

    A branch pairs a frontier itemset (`tokens`) with the suffix (`rest`) after it in some baskets.
    """
    is_confident = _confidence() >= min_confidence
    sum_exprs = [
        F.sum(name).alias(name) for name in ("blocked", "allowed", "confident_baskets")
    ]
    branches = materialize(
        baskets.groupBy(F.col("tokens").alias("rest"))
        .agg(*_label_counts("blocked"))
        .withColumn("tokens", F.array().cast("array<string>"))
        .withColumn("confident_baskets", is_confident.cast("long"))
        .transform(_extend_itemsets)
    )
    frontier = materialize(branches.groupBy("tokens").agg(*sum_exprs))
    rules = []
    subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    while True:
        extended = _extend_itemsets(branches)
        candidates = materialize(
            extended.groupBy("tokens")
            .agg(*sum_exprs)
            .filter((F.col("blocked") >= min_count) & (F.col("confident_baskets") > 0))
        )
        subset_counts = frontier.select("tokens", "allowed").toDF(
            "subset", "subset_allowed"
        )
        itemsets, metrics = materialize_with_metrics(
            lookup_join(
                candidates.withColumn("subset", F.explode(subsets)),
                subset_counts,
                "subset",
            )
            .filter("allowed < subset_allowed")
            .groupBy("tokens", "blocked", "allowed")
            .count()
            .filter(F.col("count") == F.size("tokens")),
            open=F.count_if(~is_confident),
        )
        rules.append(
            itemsets.filter(is_confident).withColumn("confidence", _confidence())
        )
        if not metrics["open"]:
            return reduce(DataFrame.union, rules).select(
                "tokens", *_RULE_METRIC_COLUMNS
            )
        frontier = itemsets.filter(~is_confident)
        extendable = lookup_join(
            extended.filter("size(rest) > 0"), frontier.select("tokens"), "tokens"
        )
        previous_branches = branches
        branches = materialize(extendable.groupBy("tokens", "rest").agg(*sum_exprs))
        release(previous_branches, candidates)


def _extend_itemsets(branches: DataFrame) -> DataFrame:
    """Emit one row per token in `rest`, appending it to `tokens` and keeping only later tokens."""
    updated_columns = {
        "tokens": F.concat("tokens", F.array("token")),
        "rest": F.slice("rest", F.col("at") + 2, F.size("rest")),
    }
    exploded = branches.select("*", F.posexplode("rest").alias("at", "token"))
    return exploded.withColumns(updated_columns).drop("at", "token")


def _expand_equivalent_tokens(
    rules: DataFrame, equivalent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalence classes."""
    rules, metrics = materialize_with_metrics(rules, longest=F.max(F.size("tokens")))
    rules = (
        lookup_join(
            rules.withColumn("token", F.explode("tokens")), equivalent_tokens, "token"
        )
        .groupBy("tokens", *_RULE_METRIC_COLUMNS)
        .agg(F.collect_list("twins").alias("choices"))
    )
    token_columns = [f"token_{index}" for index in range(metrics["longest"] or 1)]
    for index, name in enumerate(token_columns):
        rules = rules.withColumn(name, F.explode_outer(F.get("choices", index)))
    tokens = F.sort_array(F.array_compact(F.array(*token_columns)))
    return rules.select(tokens.alias("tokens"), *_RULE_METRIC_COLUMNS)


def _match_token_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each token set's key (`owner`) with every rule whose `tokens` are a subset of the set.

    The inverted index stores each rule under a single token, the one that is rarest in
    `token_sets`. The rule's remaining tokens are checked after the join.
    """
    occurrences = token_sets.toDF("owner", "held").withColumn(
        "token", F.explode("held")
    )
    rule_tokens = rules.select(
        F.struct("*").alias("rule"), F.explode("tokens").alias("token")
    )
    inverted_index = materialize(
        lookup_join(rule_tokens, occurrences.groupBy("token").count(), "token")
        .groupBy("rule")
        .agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    )
    return (
        lookup_join(occurrences, inverted_index, "token")
        .filter(F.size(F.array_except("rule.tokens", "held")) == 0)
        .select("owner", "rule.*")
    )


def _get_distinct_urls(pages: DataFrame) -> DataFrame:
    return materialize(
        pages.select("url").distinct().select(F.struct("url").alias("key"))
    )


def _match_longest_rules(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return the `key`, longest `rule` and `verdict` for each URL that matches a curated rule.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. Ties
    are broken by preferring the longer host, then the blocking rule.
    """
    curated_rules = (
        curated_rules.select("host", "path", "verdict")
        .dropna()
        .filter(F.col("host") != "")
    )
    max_labels = (
        curated_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    )

    def get_host_suffixes(host: Column) -> Column:
        suffixes = [
            F.substring_index(host, ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        ]
        return F.array_distinct(F.array(*suffixes))

    url = F.col("key.url")
    url_domains = urls.select(
        "key",
        url_path(url).alias("url_path"),
        F.explode(let(extract_url_host(url), get_host_suffixes)).alias("host"),
    )
    rule = F.concat("host", "path")
    best_match = F.max(
        F.struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    )
    return (
        lookup_join(url_domains, curated_rules, "host")
        .filter(F.col("url_path").startswith(F.col("path")))
        .groupBy("key")
        .agg(best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict"))
    )
