"""Queries that run each corpus operator on a full table with its production settings.

The data directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.frames import null_to_empty, word_count
from labtally.llm.impact_search import quantize_vectors, top_k_search
from labtally.llm.jaccard_join import jaccard_groups
from labtally.llm.language import identify_languages, train_language_model
from labtally.llm.licenses import (
    LICENSE_NAME_TEMPLATES,
    LICENSE_WORD_PATTERN,
    scan_licenses,
)
from labtally.llm.mixing import mix_to_targets
from labtally.llm.packing import assemble_sequences, pack_documents
from labtally.llm.quality import METRIC_COLUMNS, apply_quality_rules
from labtally.llm.sharding import assign_shards, categorical_coordinate
from labtally.llm.shingle_sets import Similarity
from labtally.llm.token_counts import count_tokens
from labtally.llm.tokenizing import get_tokenizer_path
from labtally.llm.url_filters import (
    filter_urls,
    create_host_rules,
    label_from_lists,
    mine_block_rules,
)
from labtally.sources.tables import read_table
from labtally.sql_definitions import load_sql_definition

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
PAD_TOKEN_ID = 0

# Curated URL rules, and keywords that flag a host as gambling, drugs, adult content or spam.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

LOW_QUALITY = "low_quality"
# Target share of training tokens for each domain.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.02}
MAX_DOMAIN_EXAMPLES = 20_000


def load_corpus_sql(name: str) -> str:
    """Load the brute-force DuckDB query `sql/<name>.sql`, which assumes unique ids."""
    return load_sql_definition(name, ["llm"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, per-source boilerplate counts and `kept` flag."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth vector."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 256
    )
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_size = docs.select("doc_id", "text", _utf8_byte_length().alias("n_bytes"))
    return count_tokens(docs_with_size, get_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's common license name positions, detected licenses and top score."""
    common_labels = [template.label for template in LICENSE_NAME_TEMPLATES]
    spans = F.col("licenses")
    name_spans = F.filter(spans, lambda span: span["label"].isin(common_labels))

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    docs = read_table(spark, data_dir, "documents")
    docs_with_counts = docs.withColumn(
        "n_words", word_count(F.col("text"), LICENSE_WORD_PATTERN)
    )
    return scan_licenses(docs_with_counts).select(
        "doc_id",
        "n_words",
        F.size(name_spans).cast("long").alias("n_base"),
        F.array_min(name_spans["first_word"]).cast("long").alias("first_word"),
        F.array_max(name_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(name_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.zeroifnull(F.array_max(spans["score"])).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the curated rules, falling back to rules mined from the lists."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    curated_rules = create_host_rules(spark, URL_RULES)
    mined_rules = mine_block_rules(
        label_from_lists(pages, curated_rules, UNWANTED_HOST_WORDS)
    )
    return filter_urls(pages, curated_rules, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def sample_domain_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `domain` for up to `MAX_DOMAIN_EXAMPLES` rated documents, sampled by hash.

    The domain is the document's language, or `LOW_QUALITY` if its lowest quality rating is 0.
    """
    ratings = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    sampled_ratings = ratings.sort(F.xxhash64("doc_id")).limit(MAX_DOMAIN_EXAMPLES)
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    rated_docs = docs.select("doc_id", "text", "lang").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    return rated_docs.select("text", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies under `DOMAIN_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    examples = sample_domain_examples(docs, read_table(spark, data_dir, "labels"))
    posteriors = [
        F.col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    ]
    return mix_to_targets(
        docs, examples, DOMAIN_WEIGHTS, max_examples=MAX_DOMAIN_EXAMPLES
    ).select("doc_id", "source", "n_tokens", *posteriors, "rate", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    groups = jaccard_groups(
        read_table(spark, data_dir, "documents"), Similarity(4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def pack_for_training(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of `SEQUENCE_TOKENS` tokens and return each piece's position."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, with_ids
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Return the padded token ids of the sequences packed by `pack_for_training`."""
    return assemble_sequences(
        pack_for_training(docs, with_ids=True), SEQUENCE_TOKENS, PAD_TOKEN_ID
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents in training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, split by language, source and length."""
    size = _utf8_byte_length() + 1
    checksum = F.crc32(null_to_empty("text").cast("binary"))
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"),
        carried=["doc_id", size.alias("size"), checksum.alias("text_crc32")],
        size=size,
        dimensions=[
            categorical_coordinate(F.col("lang")),
            categorical_coordinate(F.col("source")),
            F.log(size),
        ],
        group=null_to_empty("text"),
        shards=16,
    )
    # Shards are balanced by bytes, so adding a shard would move rows between the existing ones.
    return assignments.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = train_language_model(docs.filter(fold != 1))
    return identify_languages(docs, model).select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "lang_pred", "score"
    )


def _utf8_byte_length() -> Column:
    return F.octet_length(null_to_empty("text")).cast("long")
