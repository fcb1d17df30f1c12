"""Queries that run each operator with its production settings on a full table from a dataset directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, octet_length, sha2

from tripflow.llm import (
    chat,
    decontamination,
    exact_dedup,
    piece_encoding,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from tripflow.llm.tables import read_table, text_or_empty

REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS phrase
    FROM places
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return per-document word counts and a hash of the remaining text."""
    deduplicated_df = substring_dedup.remove_repeated_passages(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot in a deterministic shuffle into 16 shards balanced by row count."""
    doc_stats_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharding.assign_shards(doc_stats_df).select(
        *doc_stats_df.columns,
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "row_number"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum doc_id of its connected component (Hamming distance <= 3)."""
    components_df = simhash.find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return components_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, excluding those that are a prefix of a longer one."""
    return chat.format_conversations(read_table(spark, sf_dir, "conversations"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    documents_df = read_table(spark, sf_dir, "documents")
    scored_df = toxicity.score_toxicity(
        documents_df, fit_toxicity(documents_df, read_table(spark, sf_dir, "labels"))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_toxicity(
    documents_df: DataFrame, labels_df: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding the holdout set so it can be used for evaluation."""
    return toxicity.train_from_labels(
        documents_df.filter(~is_held_out()), labels_df.filter(~is_held_out())
    )


def is_held_out() -> Column:
    """Return a predicate that is true for a deterministic 20% of doc_ids and false for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    documents_df = read_table(spark, sf_dir, "documents")
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.find_contamination(documents_df, benchmark_df).drop(
        "text_hash"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the record retained after deduplication: the largest doc_id with identical text."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, sf_dir, "documents")
    ).drop("text_hash")


def encoded_documents(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    return build_token_table(read_table(spark, sf_dir, "documents"), model_path)


def build_token_table(
    documents_df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Tokenize ``documents_df`` and return only doc_id and the token and verification columns."""
    encoded_df = piece_encoding.encode_texts(
        documents_df,
        piece_encoding.read_model_file(documents_df.sparkSession, model_path),
    )
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")
