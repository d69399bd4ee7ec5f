import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labtally.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
)
from labtally.llm.token_counts import MergeTable, count_tokens
from labtally.llm.tokenizing import get_tokenizer_path
from labtally.sources.tables import read_table
from tests.comparison import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    generate_fuzz_texts,
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_bpe_merges_apply_in_rank_order_per_sequence():
    vocabulary = {token: n for n, token in enumerate(["a", "b", "aa", "ab", "aaaa"])}
    merges = MergeTable(vocabulary, ["a a", "a b", "aa aa"])
    sequences = ["aab", "", "aaa", "b", "aaaaa", "abab", "ba"]
    symbols = np.array([vocabulary[letter] for letter in "".join(sequences)])
    token_counts = merges.surviving_symbols(
        symbols, np.array(list(map(len, sequences)))
    )
    assert token_counts.tolist() == [2, 0, 2, 1, 2, 2, 2]


def test_counts_match_reference_tokenizer_on_edge_cases(spark, library_count):
    long_word = "".join(random.Random(1).choices("abcdefghij", k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        long_word,
        generate_text(1, 700_000),
        "after a long one",
    ]
    rows = count_tokens(
        documents(spark, texts), get_tokenizer_path(COUNTING_TOKENIZER)
    ).collect()
    assert [row.n_tokens for row in rows] == [library_count(row.text) for row in rows]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_count):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(
        F.lit(b"ab\xff cd").cast("string").alias("text")
    )
    counts_df = count_tokens(malformed_df, get_tokenizer_path(COUNTING_TOKENIZER))
    assert counts_df.select("n_tokens").first()[0] == library_count("ab\ufffd cd")


def test_query_matches_reference_tokenizer_without_shuffle(
    spark, medium_data, library_count
):
    docs = read_table(spark, medium_data, "documents").collect()
    expected_counts = [
        (row.doc_id, len(row.text.encode()), library_count(row.text)) for row in docs
    ]
    result_df = document_token_counts(spark, medium_data)
    assert rows_of(result_df) == sorted(
        (*row, row[2] > 1024) for row in expected_counts
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_rejects_non_byte_level_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), get_tokenizer_path(PACKING_TOKENIZER))
