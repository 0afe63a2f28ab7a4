"""Queries that run the corpus operators with production settings on full tables in a warehouse directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, get, length, lit, lower, lpad

from leafcast.llm import (
    curriculum,
    embedding_dedup,
    language_model,
    packing,
    search,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filter,
)
from leafcast.llm.tokenizing import resolve_tokenizer_path
from leafcast.llm.url_filter import ALLOW, BLOCK, Rule
from leafcast.runtime import create_scratch_dir, materialize_as_parquet
from leafcast.sources import files
from leafcast.sources.warehouse import read_table

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3
MIN_COSINE = 0.93
N_SHARDS = 8

PACKING_TOKENIZER = "byte_bpe_50k.json"
WINDOW = 2048
END_ID = 1
TOKEN_COUNT_VOCABULARY_FILE = "piece_bpe_32k.model"

# Mixture weights at the start, middle and end of training. Their means over training are 5, 2 and 1.
SCHEDULES = ((7, 5, 3), (1, 3, 1), (0.5, 0.5, 2.5))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    verdicts_df = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token IDs."""
    docs_df = read_table(spark, data_dir, "documents")
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), WINDOW, END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages, holding out 25% of the labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(
        docs_df, train_toxicity_model(docs_df, read_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "score", predicted, "passages"
    )


def train_toxicity_model(
    docs_df: DataFrame, labels_df: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the held-out 25% of the labels."""
    return toxicity.fit_toxicity(docs_df, labels_df.filter(~_in_fold(2, of=4)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for the full text of each document whose ID is a multiple of 100."""
    docs_df = read_table(spark, data_dir, "documents")
    return search.search(
        search.build_index(docs_df), docs_df.filter("doc_id % 100 = 0"), k=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 80% of the corpus."""
    scored_df = language_model.score_documents(
        read_table(spark, data_dir, "documents"), ~_in_fold(1, of=5)
    )
    return scored_df.select(
        "doc_id", _in_fold(1, of=5).alias("held_out"), *scored_df.columns[1:]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component within its label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE, label="label"
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the mix, sorted by first use (unused last)."""
    docs_df = read_table(spark, data_dir, "documents")
    doc_sizes_df = materialize_as_parquet(
        docs_df.select(
            "doc_id", "source", curriculum.word_count(col("text")).alias("size")
        )
    )
    plan_df = curriculum.plan_curriculum(
        doc_sizes_df,
        curriculum.assign_schedules_round_robin(doc_sizes_df, SCHEDULES),
        col("size"),
    )
    sorted_df = plan_df.orderBy(get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards balanced by row count and return a manifest of the written rows."""
    sharded_df = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    written_df = sharding.write_shards(
        sharded_df, files.join(create_scratch_dir(spark), "shards")
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document using the SentencePiece unigram vocabulary."""
    vocabulary = token_counts.Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(TOKEN_COUNT_VOCABULARY_FILE)
    )
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select("doc_id", "n_tokens")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the smallest ID in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def _in_fold(fold: int, of: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
