"""Corpus table readers and the text and URL expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
)

from gridmart.sources.filesystem import literal

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{literal(data_dir)}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{literal(data_dir)}/pages.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (1 = good, 0 = bad) for the labelled documents."""
    labels = spark.read.parquet(f"{literal(data_dir)}/labels.parquet")
    return labels.select("doc_id", col("quality").alias("label"))


def text_or_empty(text: Column | str = "text") -> Column:
    """Convert null to an empty string and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_host(url: Column | str = "url") -> Column:
    """Extract the lowercased host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Returns an empty string if the URL has no ``://``.
    """
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: Column | str = "url") -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)
