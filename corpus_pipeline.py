"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See each operator's docstring for how it handles
nulls, empty text and duplicate rows; empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from gridmart.llm.corpus import read_documents
from gridmart.llm.near_duplicates import drop_near_duplicates
from gridmart.llm.packing import chunk_documents, assign_chunks_to_sequences
from gridmart.llm.quality_classifier import filter_by_score
from gridmart.llm.quality_rules import filter_by_rules
from gridmart.llm.queries import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    compute_document_statistics,
    train_on_labels,
)
from gridmart.llm.secret_scan import redact_documents
from gridmart.llm.tokenizing import TokenizerFile
from gridmart.sources.filesystem import literal
from gridmart.workspace import resolve_job_folder


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return filter_by_score(
        docs, train_on_labels(compute_document_statistics(docs), sf_dir)
    )


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return filter_by_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, keeping all documents."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position."""
    chunks = chunk_documents(docs, TokenizerFile.read(BYTE_TOKENIZER), BYTE_END_ID)
    return assign_chunks_to_sequences(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_rules),
    ("minhash_near_dedup", deduplicate),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<output_dir>/<stage>``."""
    job_dir = resolve_job_folder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{job_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(literal(f"{job_dir}/{name}"))
    return docs
