"""Queries that run each operator on a full table from a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.llm import (
    alignment,
    bpe,
    decontamination,
    main_text,
    personal_data,
    repeats,
    secret_scan,
    simhash,
    spans,
    threads,
    toxicity,
    urls,
)
from cartquote.llm.frames import read_table
from cartquote.plans.scratch import materialize

URL_RULES_SQL = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""

# DuckDB equivalent of deduplicated_words.
DEDUPLICATED_WORDS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        SELECT * FROM judged
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 of its token ids and decoded text."""
    tokens = bpe.round_trip(
        read_table(spark, data_dir, "documents"), bpe.load_vocabulary(spark)
    )
    return bpe.with_checksums(tokens).drop("packed_ids")


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's position in reply order, its parent and its text without quotes."""
    return threads.thread_messages(read_table(spark, data_dir, "conversations"))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's severity with a model trained on the ``toxic`` flags in ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_on_flags(docs, read_table(spark, data_dir, "labels"))
    return toxicity.predict_severity(docs, model)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items and report the item with the most overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    return simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES_SQL``, with a word-based fallback model."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.train_on_words(pages, urls.count_page_unigrams(pages))
    return urls.classify_urls(pages, spark.sql(URL_RULES_SQL), model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the email addresses, IPs, card and phone numbers in each document."""
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return spans.summarize_spans(detections, personal_data.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document with a tagger trained on the same table."""
    docs = read_table(spark, data_dir, "documents")
    detections = secret_scan.find_secrets(docs, secret_scan.train_on_synthetic(docs))
    return spans.summarize_spans(detections, secret_scan.BASE_KINDS)


def tokenizer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    tokenizers = alignment.load_tokenizers(spark)
    docs = read_table(spark, data_dir, "documents")
    size_cols = ["n_a", "n_b", "n_groups"]
    digest_sql = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    aligned = alignment.align_texts(docs, tokenizers, [*size_cols, "groups", "pairs"])
    aligned = materialize(aligned.selectExpr("doc_id", *size_cols, digest_sql, "pairs"))
    pair_counts = alignment.count_pairs(aligned, tokenizers)
    scored = alignment.score_links(
        aligned, pair_counts, tokenizers, aligned.drop("pairs").columns
    )
    return scored.select(
        "doc_id", *size_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def deduplicated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduped = repeats.remove_duplicate_passages(
        read_table(spark, data_dir, "documents"), keep_spacing=False
    )
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
