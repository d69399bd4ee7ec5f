"""Compute exact byte-level BPE token counts with vectorized, rank-ordered merges on ragged arrays.

Runs in a single pass over the texts, with no shuffle.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import (
    lengths_to_offsets,
    row_sums,
    iter_batch_slices,
    sanitize_text,
)
from labtally.llm.tokenizing import (
    MAX_SLICE_BYTES,
    WordCache,
    broadcast_tokenizer,
    pretokenize,
    load_tokenizer,
)

NO_MERGE = np.iinfo(np.int32).max
_UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full `text`, using a byte-level BPE `tokenizers` file.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    A null or empty text has 0 tokens. Each row is counted independently, including duplicates.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _require_byte_level_bpe(json.loads(definition.value))

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        token_counter = _get_token_counter(definition.value)
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_batch_slices(texts, MAX_SLICE_BYTES):
            words = pretokenize(texts[row_slice])
            tokens_per_word = token_counter(words.distinct).to_numpy()
            counts[row_slice] = row_sums(
                tokens_per_word[words.occurrences], words.offsets
            )
        return pa.array(counts)

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text()))


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    components = (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
    if components != ("BPE", "ByteLevel", None) or any(
        map(model.get, _UNSUPPORTED_BPE_OPTIONS)
    ):
        raise ValueError(
            "Token counts need a plain byte-level BPE tokenizer without a normalizer"
        )


class MergeTable:
    """BPE merge rules stored as sorted arrays, for vectorized merging of many sequences."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs]
        )
        order = np.argsort(keys)
        self.keys = np.append(keys[order].astype(np.int64), np.iinfo(np.int64).max)
        self.ranks = np.append(order, NO_MERGE).astype(np.int32)
        self.merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        positions = self.keys.searchsorted(keys)
        return np.where(self.keys[positions] == keys, self.ranks[positions], NO_MERGE)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each row of a ragged array after applying all merges.

        Each iteration merges all occurrences of each sequence's lowest-ranked pair. Only pairs
        adjacent to a merge are re-ranked, and finished sequences are dropped from the arrays.
        """
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        # Terminate each sequence with a sentinel that never merges.
        symbols = np.insert(symbols, np.cumsum(lengths), -1)
        ranks = self.rank(symbols, np.roll(symbols, -1))
        while len(active):
            widths = token_counts[active] + 1
            starts = lengths_to_offsets(widths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, widths)
            keep_mask = target_ranks != NO_MERGE
            positions = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            token_counts[active] -= np.diff(
                positions.searchsorted(starts), append=len(positions)
            )
            active = active[min_ranks != NO_MERGE]

            symbols[positions] = self.merged[ranks[positions]]
            ranks[positions] = -1
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged_positions = np.flatnonzero(ranks == -1)
            for left in (merged_positions - 1, merged_positions):
                ranks[left] = self.rank(symbols[left], symbols[left + 1])
        return token_counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run: in `aaa`, only the first pair merges."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> WordCache:
    """Return a per-word token counter, cached per worker and reused across tasks."""
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    merge_table = MergeTable(vocabulary, config["model"]["merges"])
    pre_tokenize = load_tokenizer(definition).pre_tokenizer.pre_tokenize_str
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
    # Pre-tokens encode each byte as one character, which is itself a token in the vocabulary.
    alphabet = {
        ord(token): symbol for token, symbol in vocabulary.items() if len(token) == 1
    }
    symbol_lookup = np.array(
        [alphabet.get(code, -1) for code in range(max(alphabet) + 1)], np.int64
    )

    def count_word_tokens(words: list[str]) -> pa.Array:
        counts = np.zeros(len(words), np.int64)
        pre_tokens, word_indices = [], []
        for index, word in enumerate(words):
            parts = special_token_pattern.split(word)
            counts[index] = len(parts) - 1
            for part in parts:
                for pre_token, _ in pre_tokenize(part):
                    pre_tokens.append(pre_token)
                    word_indices.append(index)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        merged_lengths = merge_table.surviving_symbols(
            symbol_lookup[code_points], lengths
        )
        np.add.at(counts, np.array(word_indices, np.int64), merged_lengths)
        return pa.array(counts)

    return WordCache(count_word_tokens, batch_words=20_000)
