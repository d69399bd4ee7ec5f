"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training aggregates the n-gram counts of labelled texts within each partition and shuffles only the
sums. The model, a fixed-width matrix, is broadcast, and scoring is one pass without a shuffle.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import (
    lengths_to_offsets,
    distribute_library,
    iter_batch_slices,
    sanitize_text,
)
from labtally.llm.frames import get_unused_column_name
from labtally.scratch import materialize, release

UNDETERMINED = "und"
# With the default 2^17 buckets, this bounds the broadcast matrix at 128 MiB.
MAX_LANGUAGES = 256
MAX_SLICE_BYTES = 256 << 10
# One odd multiplier for each n-gram length, from 1 to 3.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
# N-grams without any letters hash to this bucket, which has zero weight.
_BLANK_BUCKET = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes language classifier.

    `log_likelihoods` has a row per language and a column per hash bucket. `seen` is a mask of the
    buckets observed in training.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    seen: np.ndarray

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most probable language and its score for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        offsets, buckets_by_order = _hash_ngrams(texts, len(self.seen).bit_length() - 1)
        log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        n_seen, n_total = np.zeros((2, len(texts)))
        # Each n-gram order forms a sparse matrix in CSR format, multiplied by the model's rows.
        for buckets in buckets_by_order:
            for language_scores, weights in zip(log_scores, self.log_likelihoods):
                language_scores += np.add.reduceat(
                    weights.take(buckets), offsets, dtype=np.float64
                )
            n_seen += np.add.reduceat(self.seen.take(buckets), offsets, dtype=np.int32)
            n_total += np.add.reduceat(
                buckets != _BLANK_BUCKET, offsets, dtype=np.int32
            )
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        predictions = np.array(self.languages, object)[log_scores.argmax(axis=0)]
        return np.where(
            n_total > 0, predictions, UNDETERMINED
        ), posterior * n_seen / np.maximum(n_total, 1)


def has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def train_language_model(
    labelled: DataFrame,
    label: str = "lang",
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full `text` of every row that has a label and at least one letter.

    Duplicate rows are counted separately. If no rows qualify, the model has no languages.
    """
    distribute_library(labelled.sparkSession)
    ngram_counts = materialize(
        labelled.filter(F.col(label).isNotNull() & has_letter())
        .select(
            F.col(label).cast("string").alias("language"), sanitize_text().alias("text")
        )
        .mapInArrow(
            partial(_count_ngrams, bucket_bits), "language string, bucket long, n long"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
    )
    language_rows = (
        ngram_counts.filter(F.col("bucket") == _BLANK_BUCKET)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column {label} has more than {MAX_LANGUAGES} values")
    languages = sorted(row.language for row in language_rows)
    counts_table = ngram_counts.toArrow()
    release(ngram_counts)

    counts = np.zeros((len(languages), 1 << bucket_bits))
    row_indices = pc.index_in(
        counts_table["language"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[row_indices, counts_table["bucket"].to_numpy()] = counts_table[
        "n"
    ].to_numpy()
    doc_counts = counts[:, _BLANK_BUCKET].copy()
    counts[:, _BLANK_BUCKET] = 0
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_likelihoods = np.zeros(counts.shape, np.float32)
    log_likelihoods[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_likelihoods, seen
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, computed only from each row's full `text`.

    The score is the language's posterior probability times the fraction of the text's n-grams seen
    in training, so text in an unknown script scores near 0. Ties go to the first language by name.
    A text that is null or has no letters gets `und` and 0, as does every text if the model has no
    languages.
    """
    distribute_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.empty(len(texts), object)
        scores = np.empty(len(texts))
        for chunk in iter_batch_slices(texts, MAX_SLICE_BYTES):
            languages[chunk], scores[chunk] = broadcast_model.value.predict(
                texts[chunk].to_pylist()
            )
        columns = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a downstream filter.
    prediction_col = get_unused_column_name(docs, "prediction")
    return (
        docs.withColumn(prediction_col, predict.asNondeterministic()(sanitize_text()))
        .withColumns(
            {field: F.col(prediction_col)[field] for field in ("lang_pred", "score")}
        )
        .drop(prediction_col)
    )


def _count_ngrams(
    bucket_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language and bucket. The blank bucket counts documents."""
    counts = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
    doc_counts = Counter()
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            doc_counts[language] += len(texts)
            for chunk in iter_batch_slices(texts, MAX_SLICE_BYTES):
                for buckets in _hash_ngrams(texts[chunk].to_pylist(), bucket_bits)[1]:
                    np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        bucket_counts[_BLANK_BUCKET] = doc_counts[language]
        used_buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(used_buckets))
        yield pa.record_batch(
            {
                "language": labels,
                "bucket": used_buckets,
                "n": bucket_counts[used_buckets],
            }
        )


def _hash_ngrams(
    texts: list[str], bucket_bits: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's start offset and, per n-gram order, the hash bucket at every position.

    Texts are padded with spaces so that no n-gram spans two of them.
    """
    padding = " " * (len(_HASH_MULTIPLIERS) - 1)
    joined = padding.join(["", *texts, ""]).encode("utf-32-le")
    letters = _build_letter_lookup().take(np.frombuffer(joined, np.uint32))
    offsets = lengths_to_offsets(np.array([len(padding) + len(text) for text in texts]))
    hashes = np.zeros(offsets[-1], np.uint32)
    buckets_by_order = []
    for shift, multiplier in enumerate(_HASH_MULTIPLIERS):
        hashes = (
            (hashes ^ hashes >> 15) + letters[shift : shift + len(hashes)]
        ) * multiplier
        buckets_by_order.append((hashes >> (32 - bucket_bits)).astype(np.intp))
    return offsets[:-1], buckets_by_order


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )
