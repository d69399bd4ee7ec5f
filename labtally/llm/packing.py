"""Pack tokenized documents into fixed-length sequences with online sum-of-squares bin packing.

The algorithm (Csirik et al., 2006) keeps the number of open sequences low and even across fill
levels, so the next document is likely to fill one exactly. Each partition is packed independently
with its own fill-level counts. Texts are tokenized map-side, with no shuffle.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import lengths_to_offsets, iter_batch_slices, sanitize_text
from labtally.llm.tokenizing import (
    WORD_DELIMITER,
    MAX_SLICE_BYTES,
    WordCache,
    broadcast_tokenizer,
    pretokenize,
    load_tokenizer,
)
from labtally.operators.joins import input_bytes

PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
# Each partition ends with some partially filled sequences, so very small partitions are coalesced.
MIN_STREAM_BYTES = 4 << 20
_WINDOW_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    seq_length: int,
    eos_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per packed piece: `doc_id`, `PIECE_COLUMNS` and, optionally, token `ids`.

    Each document is tokenized and terminated with `eos_id`. Only documents longer than `seq_length`
    are split, into full-length pieces and a remainder. `start` is the piece's token offset in its
    document, `offset` is its offset in the sequence, and `ids_crc32` is the checksum of its ids as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just `eos_id`. Duplicate rows are packed separately, and a null
    `doc_id` is preserved. Empty input returns no rows.
    """
    if seq_length < 1:
        raise ValueError("A window holds at least one token")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder = _get_word_encoder(definition.value)
        packer = SumOfSquaresPacker(
            seq_length, TaskContext.get().partitionId() << _WINDOW_BITS
        )
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], MAX_SLICE_BYTES):
                ids, offsets = _encode_documents(
                    batch["text"][row_slice], word_encoder, eos_id
                )
                pieces = _place_documents(
                    batch["doc_id"][row_slice], ids, offsets, packer
                )
                yield pieces if with_ids else pieces.drop_columns("ids")

    columns = [f"{name} long" for name in PIECE_COLUMNS] + ["ids array<int>"] * with_ids
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    # Sorting by hash randomizes document order while keeping task retries deterministic.
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .coalesce(min(input_bytes(docs) // MIN_STREAM_BYTES + 1, 2**30))
        .sortWithinPartitions(F.xxhash64("doc_id", "text"))
        .mapInArrow(pack_partition, ", ".join([f"doc_id {id_type}", *columns]))
    )


def assemble_sequences(pieces: DataFrame, seq_length: int, pad_id: int) -> DataFrame:
    """Build training rows: `sequence_id`, `input_ids` padded to `seq_length`, and piece `offsets`.

    `n_tokens` marks where the padding starts, since `pad_id` may also be a regular token.
    `doc_ids` lists the source document of each piece.
    """
    ids = F.flatten("pieces.ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            F.concat(
                ids, F.array_repeat(F.lit(pad_id), seq_length - F.size(ids))
            ).alias("input_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.size(ids).alias("n_tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


class SumOfSquaresPacker:
    """Online bin packer. `counts[level]` is the number of open sequences with `level` tokens."""

    def __init__(self, seq_length: int, first_id: int = 0):
        self.window = seq_length
        self.next_id = first_id
        self.counts = np.zeros(seq_length + 1, np.int32)
        self.open_at: dict[int, list[int]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level to append to that minimizes the sum of squared counts.

        Level 0 opens a new sequence. Leaving a level changes the sum by 1 - 2 * count and entering
        one by 1 + 2 * count. Empty and full sequences are excluded. Ties go to the fullest sequence.
        """
        max_level = self.window - length
        source_counts = self.counts[: max_level + 1]
        cost_deltas = 2 * (self.counts[length:] - source_counts + 1)
        cost_deltas[0] -= 1
        cost_deltas[max_level] -= 1
        cost_deltas[1:][source_counts[1:] == 0] = np.iinfo(cost_deltas.dtype).max
        return max_level - int(cost_deltas[::-1].argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset."""
        level = self.best_level(length)
        if level:
            self.counts[level] -= 1
            sequence_id = self.open_at[level].pop()
        else:
            sequence_id, self.next_id = self.next_id, self.next_id + 1
        if level + length < self.window:
            self.counts[level + length] += 1
            self.open_at[level + length].append(sequence_id)
        return sequence_id, level


def _place_documents(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, packer: SumOfSquaresPacker
) -> pa.RecordBatch:
    rows = []
    for doc_index, document in enumerate(np.split(ids, offsets[1:-1])):
        for start in range(0, len(document), packer.window):
            piece = document[start : start + packer.window]
            placement = packer.place(len(piece))
            rows.append(
                (
                    doc_index,
                    start,
                    len(piece),
                    zlib.crc32(piece),
                    len(document),
                    *placement,
                )
            )
    doc_indices, *values = np.array(rows, np.int64).T
    columns = dict(zip(PIECE_COLUMNS, values))
    piece_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(columns["length"]).astype(np.int32), ids
    )
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": piece_ids}
    )


def _encode_documents(
    texts: pa.Array, word_encoder: WordCache, eos_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of token ids, appending `eos_id` to each row."""
    words = pretokenize(texts)
    encoded = word_encoder(words.distinct).take(words.occurrences)
    ids = encoded.flatten().to_numpy()
    offsets = encoded.offsets.to_numpy()[words.offsets]
    return np.insert(ids, offsets[1:], eos_id).astype("<i4"), offsets + np.arange(
        len(offsets)
    )


@lru_cache(maxsize=1)
def _get_word_encoder(definition: str) -> WordCache:
    """Return an encoder from words to token ids, cached per worker and reused across tasks."""
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens([WORD_DELIMITER])
    delimiter_id = tokenizer.token_to_id(WORD_DELIMITER)

    def encode(words: list[str]) -> pa.Array:
        joined = WORD_DELIMITER.join(["", *words, ""])
        ids = np.array(tokenizer.encode(joined, add_special_tokens=False).ids, np.int32)
        bounds = np.flatnonzero(ids == delimiter_id)
        return pa.ListArray.from_arrays(
            bounds - np.arange(len(bounds)), ids[ids != delimiter_id]
        )

    return WordCache(encode, batch_words=500)
