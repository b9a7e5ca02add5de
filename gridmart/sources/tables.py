"""Readers for the input tables in a data directory, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from gridmart.schema import Feed
from gridmart.sources.filesystem import literal

FILE_SCHEMA = "id_arquivo bigint, pasta string, nome string, conteudo binary"
INSPECTION_SCHEMA = (
    "id_inspecao bigint, id_cliente bigint, data_inspecao date, resultado string"
)
LEGACY_LOCATION_SCHEMA = (
    "posicao bigint, cidade string, estado string, "
    "id_cidade string, id_estado string, id_cidade_estado string"
)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{literal(data_dir)}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a raw feed, including each row's position and delivery date."""
    return _read(spark, data_dir, feed.name, feed.schema)


def read_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Read multiple raw feeds and return them in the given order."""
    return [read_feed(spark, data_dir, feed) for feed in feeds]


def read_legacy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy location dimension built from earlier feeds, with its keys as strings."""
    return _read(spark, data_dir, "dim_localidade_anterior", LEGACY_LOCATION_SCHEMA)


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read meter inspections, one row per visit, with the outcome as raw text."""
    return _read(spark, data_dir, "inspecoes", INSPECTION_SCHEMA)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw landing files, one row per file, with their delivery dates."""
    return _read(spark, data_dir, "arquivos_recebidos", f"{FILE_SCHEMA}, entrega date")


def read_checked_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw landing files whose IDs and values were validated by the sender."""
    return _read(spark, data_dir, "arquivos_conferidos", FILE_SCHEMA)


def read_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned files that regional offices submit for loading."""
    return _read(spark, data_dir, "arquivos_carga", FILE_SCHEMA)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).filter(lit(False))
