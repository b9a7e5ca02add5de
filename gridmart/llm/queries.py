"""Queries that run each operator on the full tables of a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from gridmart.llm import quality_rules
from gridmart.llm.bpe import encode_and_decode
from gridmart.llm.corpus import (
    select_id_and_text,
    read_documents,
    read_pages,
    read_quality_labels,
)
from gridmart.llm.expressions import split_words
from gridmart.llm.html_extraction import extract_main_text
from gridmart.llm.near_duplicates import cluster_near_duplicates
from gridmart.llm.packing import chunk_documents, assign_chunks_to_sequences
from gridmart.llm.quality_classifier import MIN_SCORE, QualityModel, fit_quality_model
from gridmart.llm.secret_scan import SECRET_PATTERNS, scan_documents
from gridmart.llm.text_statistics import compute_text_statistics
from gridmart.llm.token_files import TokenFileReader, write_token_files
from gridmart.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile
from gridmart.llm.url_rules import ALLOW, BLOCK, evaluate_url_rules, create_rules_df
from gridmart.workspace import resolve_job_folder, materialize

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest ``doc_id`` in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, read them back and summarize each document."""
    folder = resolve_job_folder(spark, output_dir)
    tokenizer = TokenizerFile.read(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(read_documents(spark, data_dir), folder, tokenizer, WORD_END_ID)
    stored_df = TokenFileReader(spark, folder).documents()
    return stored_df.select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules.

    The base rules are evaluated directly from the metrics, so the cascade runs only the style rules.
    """
    docs = select_id_and_text(read_documents(spark, data_dir))
    text, words = col("text"), col("words")
    cascade = quality_rules.profile_rules(docs, quality_rules.STYLE_RULES).cascade()
    metrics = {
        "n_words": size(words).cast("long"),
        "word_chars": quality_rules.count_word_chars(words),
        "n_symbols": quality_rules.count_symbols(text),
        "n_dup_lines": quality_rules.count_duplicate_lines(text),
        "n_repeat_words": quality_rules.count_repeated_words(words),
    }
    base_failed = quality_rules.fails_base_rules(col("n_words"), col("n_repeat_words"))
    passed = ~base_failed & quality_rules.first_failed_rule(text, cascade).isNull()
    metrics_df = docs.withColumn("words", split_words(text)).withColumns(metrics)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passed}).drop(
        "text", "words"
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    chunks = chunk_documents(read_documents(spark, data_dir), tokenizer, BYTE_END_ID)
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page's URL. Unmatched URLs are allowed."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    return evaluate_url_rules(pages, create_rules_df(spark, URL_RULES)).drop("url")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_pages(spark, data_dir))
    return articles.withColumn("n_chars", length("text").cast("long"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the held-out labels."""
    features_df = compute_document_statistics(read_documents(spark, data_dir))
    score = train_on_labels(features_df, data_dir).score(col("statistics"))
    scored_df = features_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def round_trip_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER, tokenizer_dir)
    return encode_and_decode(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        _n_tokens(),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``.

    Also returns per-kind counts and a digest, both covering only the known-pattern matches.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``statistics`` to avoid shuffling the text."""
    statistics = compute_text_statistics(docs.sparkSession, col("text"))
    return materialize(docs.select("doc_id", statistics.alias("statistics")))


def train_on_labels(features_df: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labeled documents, excluding the holdout set."""
    labels = read_quality_labels(features_df.sparkSession, data_dir).filter(
        ~_is_held_out()
    )
    return fit_quality_model(materialize(features_df.join(labels.distinct(), "doc_id")))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _n_tokens() -> Column:
    return (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
