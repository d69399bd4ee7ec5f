import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from labtally.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from labtally.llm.queries import PACKING_TOKENIZER, packed_pieces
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
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def validate_and_get_sequence_lengths(pieces, token_ids_by_doc, max_length):
    """Assert that pieces cover documents and sequences exactly once; return the sequence lengths."""
    covered_tokens = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id]
        piece_tokens = token_ids[piece.start : piece.start + piece.length]
        assert (piece.start, piece.doc_tokens) == (
            covered_tokens[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
        covered_tokens[piece.doc_id] += piece.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return list(sequence_lengths.values())


def test_each_placement_minimises_sum_of_squares():
    max_length, rng = 12, random.Random(1)
    packer = SumOfSquaresPacker(max_length)
    sequence_lengths = defaultdict(int)

    def compute_placement_cost(target_id, length):
        level_counts = Counter(
            {
                **sequence_lengths,
                target_id: sequence_lengths.get(target_id, 0) + length,
            }.values()
        )
        return sum(
            count**2 for level, count in level_counts.items() if level < max_length
        )

    for length in rng.choices(range(1, max_length + 1), k=600):
        candidates = [
            "new",
            *(
                seq_id
                for seq_id, level in sequence_lengths.items()
                if level + length <= max_length
            ),
        ]
        min_cost = min(
            compute_placement_cost(candidate, length) for candidate in candidates
        )
        chosen_id, offset = packer.place(length)
        assert (compute_placement_cost(chosen_id, length), offset) == (
            min_cost,
            sequence_lengths[chosen_id],
        )
        sequence_lengths[chosen_id] += length


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(2000),
        generate_text(1, 30_000),
        "a " * 63,
        "a " * 64,
    ]
    expected = dict(enumerate(map(ids_of, texts)))
    packed_df = pack_documents(
        documents(spark, texts), get_tokenizer_path(PACKING_TOKENIZER), 64, 2
    )
    pieces = packed_df.collect()
    validate_and_get_sequence_lengths(pieces, expected, 64)
    assert all(piece.start % 64 == 0 for piece in pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, -1).collect()
    }
    assert {len(row.input_ids) for row in sequences.values()} == {64}
    restored = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        sequence = sequences[piece.sequence_id]
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)
        assert sequence.input_ids.count(-1) == 64 - sequence.n_tokens
        restored[piece.doc_id] += sequence.input_ids[
            piece.offset : piece.offset + piece.length
        ]
    assert restored == expected


def test_streams_are_packed_independently_regardless_of_row_order(
    spark, ids_of, monkeypatch
):
    monkeypatch.setattr("labtally.llm.packing.MIN_STREAM_BYTES", 1)
    texts = [generate_text(seed, seed % 40) for seed in range(300)]
    docs = documents(spark, texts).repartition(4, "doc_id")
    original_df, reordered_df = (
        pack_documents(
            df, get_tokenizer_path(PACKING_TOKENIZER), 128, 2, with_ids=False
        )
        for df in (docs, docs.sortWithinPartitions("doc_id", ascending=False))
    )
    validate_and_get_sequence_lengths(
        original_df.collect(), dict(enumerate(map(ids_of, texts))), 128
    )
    assert len({row.sequence_id >> 32 for row in original_df.collect()}) == 4
    assert rows_of(original_df) == rows_of(reordered_df)


def test_query_has_low_padding_and_no_shuffle(spark, medium_data, ids_of):
    docs = read_table(spark, medium_data, "documents").collect()
    result_df = packed_pieces(spark, medium_data)
    sequence_lengths = validate_and_get_sequence_lengths(
        result_df.collect(), {row.doc_id: ids_of(row.text) for row in docs}, 4096
    )
    assert sum(sequence_lengths) / (4096 * len(sequence_lengths)) > 0.95
    assert "Exchange" not in get_executed_plan(result_df)
