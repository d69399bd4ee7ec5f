"""Executor-side helpers for the Jaccard join: shingling, segmentation and pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from labtally.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_batch_slices,
)

MAX_SLICE_BYTES = 2 << 20
# Extra segments beyond the pigeonhole minimum, so a set can skip its most frequent ones.
SPARE_SEGMENTS_PERCENT = 15
NO_CORE = -1


@dataclass(frozen=True)
class Similarity:
    """Sets of `shingle_words`-word shingles match if their Jaccard index is at least `percent`.

    Size band b contains the set sizes of bit length b. Pairs are joined in the smaller set's band.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the threshold lies in 1 to 100 percent"
            )

    def allowance(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match."""
        return (100 - self.percent) * size // self.percent

    def bands(self, size: int) -> range:
        """Return the size bands from that of the smallest possible match through the set's own."""
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes.

        A text shorter than `shingle_words` yields one shingle, or none if it has no words.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = _mix_hash_bits(hashes + word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def segments(
        self, shingles: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the hash range into the band's segments and return their signatures and offsets.

        A signature is the XOR of the segment's shingles and a salt derived from the band and
        segment. XORing it with one of those shingles gives the signature without that shingle.
        """
        n_segments = (
            self.allowance(1 << band) * (100 + SPARE_SEGMENTS_PERCENT) // 100 + 1
        )
        segment_ids = np.arange(n_segments + 1, dtype=np.uint64)
        offsets = ((shingles >> 32) * n_segments >> 32).searchsorted(segment_ids)
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        salts = _mix_hash_bits(segment_ids[:-1] + (band << 40))
        return (prefix_xor[offsets[1:]] ^ prefix_xor[offsets[:-1]] ^ salts).view(
            np.int64
        ), offsets


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    # The multipliers and shifts of the SplitMix64 finalizer.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _shingle_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"], MAX_SLICE_BYTES):
            texts = batch["text"][row_slice].to_pylist()
            yield batch["key"][row_slice], [similarity.shingles(text) for text in texts]


def text_signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map `key` and `text` to `key`, `size`, `band` and the `signatures` of non-empty segments."""
    for keys, sets in _shingle_batches(similarity, batches):
        rows, signatures = [], []
        for row_index, shingles in enumerate(sets):
            for band in similarity.bands(len(shingles)):
                band_signatures, offsets = similarity.segments(shingles, band)
                rows.append((row_index, len(shingles), band))
                signatures.append(band_signatures[offsets[1:] > offsets[:-1]])
        if rows:
            row_indices, sizes, bands = np.array(rows, np.int64).T
            columns = [keys.take(row_indices), sizes, bands, _to_list_array(signatures)]
            yield pa.record_batch(columns, ["key", "size", "band", "signatures"])


def text_sets(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map `key` and `text` to `key`, `size`, a 128-bit set `fingerprint` and `shingles`."""
    for keys, sets in _shingle_batches(similarity, batches):
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sets))
        columns = [keys, pa.array(map(len, sets)), fingerprints, _to_list_array(sets)]
        yield pa.record_batch(columns, ["key", "size", "fingerprint", "shingles"])


def set_segments(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode `set_id` and `shingles` into one row per segment in each of the set's bands."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            chunk = batch.slice(start, 256)
            metadata = []
            signatures = []
            lengths = []
            shingle_arrays = []
            for set_id, row in zip(chunk["set_id"].to_pylist(), chunk["shingles"]):
                shingles = row.values.to_numpy().view(np.uint64)
                bands = similarity.bands(len(shingles))
                for band in bands:
                    band_signatures, offsets = similarity.segments(shingles, band)
                    metadata.append((set_id, len(shingles), band == bands[-1]))
                    signatures.append(band_signatures)
                    lengths.append(np.diff(offsets))
                    shingle_arrays.append(shingles.view(np.int64))
            ids, sizes, is_own_band = np.repeat(
                np.array(metadata, np.int64), list(map(len, lengths)), 0
            ).T
            offsets = lengths_to_offsets(np.concatenate(lengths)).astype(np.int32)
            subsets = pa.ListArray.from_arrays(offsets, np.concatenate(shingle_arrays))
            columns = [
                ids,
                sizes,
                is_own_band.astype(bool),
                np.concatenate(signatures),
                subsets,
            ]
            yield pa.record_batch(
                columns, ["set_id", "size", "own_band", "signature", "subset"]
            )


class _DictionaryEncodedRows:
    """A list column with dictionary-encoded values, for fast set intersections."""

    def __init__(self, column: pa.ChunkedArray):
        lists = column.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.codes = encoded.indices.to_numpy()
        self.lengths = lists.value_lengths().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.vocabulary = len(encoded.dictionary)

    def row(self, index: int) -> np.ndarray:
        return self.codes[self.offsets[index] : self.offsets[index + 1]]

    def overlaps(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the size of each given row's intersection with `codes`."""
        code_mask = np.zeros(self.vocabulary, bool)
        code_mask[codes] = True
        row_codes = self.codes.take(
            concat_ranges(self.offsets[rows], self.lengths[rows])
        )
        return row_sums(
            code_mask.take(row_codes), lengths_to_offsets(self.lengths[rows])
        )


def verify_block_pair(similarity: Similarity, table: pa.Table) -> pa.Table:
    """Verify candidate pairs between a block of probe sets and a block of indexed sets.

    Each pair is compared at most once across the join: with the smaller set as the probe, at the
    lowest `home` of their shared posting lists. Pairs that share a core are skipped. Matches are
    aggregated within the task into one row per matched set: `set_id`, the `root` of its local
    connected component, and its match count in `links`.
    """
    ids, sizes, copies, cores = (
        table[n].to_numpy() for n in ("set_id", "size", "copies", "core")
    )
    is_probe = table["probing"].to_numpy()
    home = table["home"][0].as_py()
    postings = _DictionaryEncodedRows(table["lists"])
    shingles = _DictionaryEncodedRows(table["shingles"])
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for row in np.flatnonzero(is_probe):
        size = sizes[row]
        homes = table["homes"][row].values.to_numpy()
        is_larger = (sizes > size) | (sizes == size) & (ids > ids[row])
        candidates = np.flatnonzero(
            ~is_probe & is_larger & (sizes * similarity.percent <= 100 * size)
        )
        if cores[row] != NO_CORE:
            candidates = candidates[cores[candidates] != cores[row]]
        candidates = candidates[
            postings.overlaps(postings.row(row)[homes < home], candidates) == 0
        ]
        candidates = candidates[
            postings.overlaps(postings.row(row)[homes == home], candidates) > 0
        ]
        overlap = shingles.overlaps(shingles.row(row), candidates)
        matches = candidates[
            100 * overlap >= similarity.percent * (size + sizes[candidates] - overlap)
        ]
        if len(matches):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merged_roots = np.unique(np.append(roots[matches], roots[row]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    matched = link_counts > 0
    return pa.table(
        {"set_id": ids[matched], "root": roots[matched], "links": link_counts[matched]}
    )
