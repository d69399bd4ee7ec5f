import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from labtally.llm import jaccard_join
from labtally.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from labtally.llm.queries import near_duplicate_groups
from labtally.llm.shingle_sets import Similarity
from labtally.sources.tables import read_table
from tests.comparison import rows_of
from tests.events import recorded_events, get_shuffle_rows_by_task
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    table,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force(texts, similarity):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - similarity.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.shingle_words]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    labels, link_counts = list(range(len(texts))), Counter()
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            low, high = sorted((labels[a], labels[b]))
            if low != high:
                labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, link_counts[n])
        for n, label in enumerate(labels)
    ]


def assert_matches_brute_force(spark, texts, similarity, **kwargs):
    result_df = jaccard_groups(documents(spark, texts), similarity, **kwargs).select(
        *RESULT_COLUMNS
    )
    assert rows_of(result_df) == brute_force(texts, similarity)


def test_near_duplicate_groups_matches_brute_force(spark, medium_data):
    docs = read_table(spark, medium_data, "documents").sort("doc_id").collect()
    expected = brute_force([row.text for row in docs], Similarity(4, 85))
    assert rows_of(near_duplicate_groups(spark, medium_data)) == expected


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(5, 80), Similarity(2, 100)]
)
def test_groups_near_duplicates_across_many_join_cells(spark_as_if_large, similarity):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one  two",
        "One\ttwo",
        "two one",
        "É",
        "é",
    ]
    for length in (12, 35, 66, 130, 260):
        texts += [
            apply_random_edits(generate_text(length, length), n % 8, (length, n))
            for n in range(40)
        ]
    texts += [apply_random_edits(generate_text("tight", 400), 1, n) for n in range(60)]
    texts += [
        generate_text("long", 40_000),
        apply_random_edits(generate_text("long", 40_000), 300, 1),
    ]
    assert_matches_brute_force(
        spark_as_if_large, texts, similarity, block_shingles=3000
    )


@pytest.mark.parametrize("footers", [1, 10_000])
def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, tmp_path, footers
):
    num_pages = 20_000
    template = generate_text("page", 80) + " {} " + generate_text("rest", 80)
    # Only pages with the same footer are equivalent; the rest are linked via their cluster centre.
    texts = [
        template.format(f"visit{n}") + f" footer{n % footers}" for n in range(num_pages)
    ]
    texts.append(generate_text(1, 160))
    with recorded_events(spark, tmp_path) as events:
        groups_df = jaccard_groups(documents(spark, texts), block_shingles=20_000)
    group_sizes = rows_of(groups_df.groupBy("component_id", "n_links").count())
    assert group_sizes == [(0, num_pages - 1, num_pages), (num_pages, 0, 1)]
    # Pairing all of the group's blocks would replicate each set to hundreds of cells per join side.
    assert max(map(sum, get_shuffle_rows_by_task(events))) < 200 * num_pages


@pytest.mark.parametrize("percent", [30, 70, 85])
def test_single_deletion_probes_match_sets_from_small_vocabulary(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(24)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 22))) for _ in range(250)]
    assert_matches_brute_force(
        spark, texts, Similarity(1, percent), block_shingles=10_000
    )


def test_links_subsets_at_threshold_across_size_bands_and_transitive_chains(spark):
    def build_word_sequence(prefix, start, stop):
        return " ".join(f"{prefix}x{i}" for i in range(start, stop))

    texts = [
        build_word_sequence(size, 0, n)
        for size in range(1, 140)
        for n in (size, -(-size * 85 // 100))
    ]
    texts += [
        build_word_sequence(-size, 0, n)
        for size in range(9, 140)
        for n in (size, -(-size * 85 // 100) - 1)
    ]
    texts += [
        build_word_sequence("chain", start, start + 100) for start in range(400, 0, -8)
    ]
    assert_matches_brute_force(spark, texts, Similarity(1, 85))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    text_c = generate_text(3, 200)
    rows = [
        (None, text_a),
        (7, text_a),
        (5, apply_random_edits(text_a, 1, 1)),
        (5, apply_random_edits(text_a, 1, 1)),
    ]
    rows += [
        (None, text_b),
        (None, text_b.upper()),
        (7, text_c),
        (7, text_c),
        (8, None),
        (9, ""),
    ]
    docs_df = table(spark, [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA)
    deduplicated = [
        (row[0], row[1] and row[1].lower())
        for row in rows_of(drop_near_duplicates(docs_df))
    ]
    assert deduplicated == [
        (None, text_b),
        (5, apply_random_edits(text_a, 1, 1)),
        (7, text_c),
        (8, None),
        (9, ""),
    ]
    group_sizes = Counter(row[-2:] for row in jaccard_groups(docs_df).collect())
    assert group_sizes == {(5, 2): 4, (None, 1): 2, (7, 0): 2, (8, 0): 1, (9, 0): 1}


def test_collapses_pages_from_same_template_before_verification(
    spark_as_if_large, monkeypatch
):
    def generate_pages(template, num_unique_words):
        suffixes = (
            " ".join(f"{template}-{n}-{k}" for k in range(num_unique_words))
            for n in range(2000)
        )
        return [f"{generate_text(template, 100)} {suffix}" for suffix in suffixes]

    def verify_spy(sets_df, *args, original_verify=jaccard_join._verified_links):
        input_counts.append(sets_df.count())
        return original_verify(sets_df, *args)

    input_counts = []
    monkeypatch.setattr(jaccard_join, "_verified_links", verify_spy)
    # Pages share 96 shingles. With 12 unique shingles each they just meet the threshold;
    # with 16, they match only the bare template.
    texts = [
        *generate_pages("a", 12),
        *generate_pages("b", 16),
        *generate_pages("c", 16),
        generate_text("b", 100),
    ]
    texts += [texts[0], texts[2000], texts[4000]]
    result_df = jaccard_groups(documents(spark_as_if_large, texts)).sort("doc_id")

    expected = [(0, 2000)] * 2000 + [(2000, 2)] + [(2000, 1)] * 1999
    expected += [(4000, 1)] + [(doc_id, 0) for doc_id in range(4001, 6000)]
    expected += [(2000, 2001), (0, 2000), (2000, 2), (4000, 1)]
    assert result_df.select("component_id", "n_links").collect() == expected
    assert input_counts == [4]
