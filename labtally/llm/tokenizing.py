"""Tokenize each distinct word once.

Words repeat often in natural text. Each batch is split into words without copying, and only the
words missing from the worker's cache are tokenized.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from labtally.llm.batches import distribute_library

MAX_SLICE_BYTES = 4 << 20
MAX_CACHE_BYTES = 24 << 20
# `pretokenize` always splits this string in two, so it cannot occur inside a word.
WORD_DELIMITER = "~\n"
_PROBE_TEXT = "It's  1,024 words,\n \tgrößer über ¡sí! \u00a0 e.g. the end.\n\nNext "


def get_tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a file in `directory` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file to the executors. Its tokens must not span words."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([*added_tokens, _PROBE_TEXT])
    pretokenized = pretokenize(pa.array([probe]))
    words = pretokenized.distinct.take(pretokenized.occurrences).to_pylist()
    probe_ids, *ids_per_word = (
        tokenizer.encode(t, add_special_tokens=False).ids for t in [probe, *words]
    )
    if probe_ids != [token_id for ids in ids_per_word for token_id in ids]:
        raise ValueError(f"The tokenizer {path} does not tokenize words independently")
    distribute_library(spark)
    return spark.sparkContext.broadcast(tokenizer_json)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PretokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` is the concatenation of the words indexed by `occurrences[offsets[i]:offsets[i + 1]]`.
    """

    distinct: pa.Array
    occurrences: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: pa.Array) -> PretokenizedTexts:
    """Split non-null texts into words at guaranteed token boundaries.

    Splits occur before a space or line feed that follows a non-whitespace character, and before a
    comma or period that follows an ASCII letter.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    # Visible ASCII and two-byte UTF-8 characters from U+00C0 onward are never whitespace.
    ends_in_non_space = (data > 0x20) & (data < 0x7F)
    ends_in_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    before, after = data[:-1] | 0x20, data[1:]
    ends_in_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_in_non_space[:-1] & (
        (after == ord(" ")) | (after == ord("\n"))
    )
    is_boundary[1:-1] |= ends_in_letter & ((after == ord(",")) | (after == ord(".")))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    return PretokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets.searchsorted(text_offsets),
    )


class WordCache:
    """Cache of per-word results of `compute`, which receives up to `batch_words` words per call.

    The cache is limited to `MAX_CACHE_BYTES`. Entries are never evicted, since frequent words tend
    to be seen first.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array], batch_words: int):
        self.compute = compute
        self.batch_words = batch_words
        self.words = pa.array([], pa.large_string())
        self.values = compute([])

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the value for each distinct word, computing any that are not cached."""
        positions = pc.index_in(self.words, distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_values = [
            self.compute(new_words.slice(start, self.batch_words).to_pylist())
            for start in range(0, len(new_words), self.batch_words)
        ]
        values = pa.concat_arrays(
            [self.values.filter(positions.is_valid()), *new_values]
        )
        if (
            sum(array.nbytes for array in (self.words, self.values, new_words, values))
            <= MAX_CACHE_BYTES
        ):
            self.words = pa.concat_arrays([self.words, new_words])
            self.values = pa.concat_arrays([self.values, *new_values])
        return values.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
