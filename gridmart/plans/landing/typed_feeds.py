"""Ingest raw CSV files into one typed table per feed, inferring types from all values."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from gridmart.concurrency import run_concurrently
from gridmart.functions.text import trim
from gridmart.operators.columns import column_named
from gridmart.operators.joins import union_all
from gridmart.operators.numbering import with_row_number
from gridmart.plans.landing.inspection import INFERRED_TYPES, breadth, narrowest_type
from gridmart.schema import FILE_ID, POSITION
from gridmart.sources.committed import write_version
from gridmart.sources.csv_scan import (
    CsvScan,
    filter_csv_files,
    feed_name,
    field_value,
    read_landed_csv_files,
)
from gridmart.sources.tables import create_empty_df
from gridmart.workspace import resolve_job_folder, materialize

# Standardized header names contain no spaces, so they cannot collide with these.
SOURCE_FILE = "source file"
SOURCE_RECORD = "source record"
UNNAMED = "unnamed column"
CELL_SCHEMA = (
    "feed string, id_arquivo bigint, record_no bigint, column_name string, column_type string, "
    "bigint_value bigint, double_value double, string_value string"
)


def infer_column_types(records: DataFrame, feed: Column) -> dict[str, dict[str, str]]:
    """Infer each feed's column types, in first-seen order. ``records`` must include headers."""
    cell = posexplode(arrays_zip("names", "values")).alias("index", "cell")
    value = when(col("record_no") > 0, col("cell.values"))
    # Pre-aggregate to numeric values: min() over a struct would make Spark sort every cell.
    inferred = (
        records.select(feed.alias("feed"), FILE_ID, "record_no", cell)
        .groupBy("feed", "cell.names", "index")
        .agg(F.max(breadth(value)).alias("breadth"), F.min(FILE_ID).alias(FILE_ID))
        .groupBy("feed", "names")
        .agg(
            narrowest_type(col("breadth")),
            F.min(struct(FILE_ID, "index")).alias("first_seen"),
        )
    )
    types: dict[str, dict[str, str]] = defaultdict(dict)
    for name, column, dtype, _ in sorted(
        inferred.collect(), key=lambda row: row.first_seen
    ):
        types[name][column] = dtype
    return types


def build_typed_table(files: DataFrame) -> DataFrame:
    """Combine readable files into one typed feed with a ``posicao`` column, for ``clean_feed``."""
    records = materialize(CsvScan(files).records(with_header=True))
    types = infer_column_types(records, lit("all"))["all"]
    numbered = with_row_number(
        records.filter("record_no > 0"), [FILE_ID, "record_no"], POSITION
    )
    return numbered.select(POSITION, *_typed_columns(types))


def ingest_files(files: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Write each feed to ``typed/<feed>_table`` and return the stored tables by feed name.

    Columns are matched by name, and each row includes its source file and record number. Unreadable
    files are recorded in ``failed_files``.
    """
    rows = CsvScan(filter_csv_files(files)).records(with_header=True, with_failed=True)
    rows = rows.select(
        FILE_ID, "pasta", "nome", "error", "names", "values", "record_no"
    )
    # Partition by feed so each table reads only its own rows. Hashing makes any name path-safe.
    rows = materialize(rows.withColumn("part", xxhash64(feed_name())), "part")
    failures = rows.dropna(subset="error").select(FILE_ID, "pasta", "nome", "error")
    write_version(failures, f"{output_dir}/failed_files")
    records = rows.filter(col("error").isNull())

    def write_feed_table(feed: str, types: Mapping[str, str]) -> DataFrame:
        in_feed = (col("part") == xxhash64(lit(feed))) & (feed_name() == feed)
        table = records.filter(in_feed & (col("record_no") > 0)).select(
            col(FILE_ID).alias(SOURCE_FILE),
            col("record_no").alias(SOURCE_RECORD),
            *_typed_columns(types),
        )
        return write_version(table, f"{output_dir}/typed/{quote(feed, safe='')}_table")

    types_by_feed = infer_column_types(records, feed_name())
    write_tasks = [partial(write_feed_table, *item) for item in types_by_feed.items()]
    return dict(zip(types_by_feed, run_concurrently(files.sparkSession, write_tasks)))


def _typed_columns(types: Mapping[str, str]) -> list[Column]:
    return [
        (
            field_value(name)
            if dtype == "string"
            else trim(field_value(name)).cast(dtype)
        ).alias(name or UNNAMED)
        for name, dtype in types.items()
    ]


def _unpivot_to_cells(feed: str, table: DataFrame) -> DataFrame:
    def build_cell(name: str, dtype: str) -> Column:
        values = {
            type_name: lit(None).cast(type_name) for type_name in INFERRED_TYPES
        } | {dtype: column_named(name)}
        return struct(
            lit("" if name == UNNAMED else name).alias("column_name"),
            lit(dtype).alias("column_type"),
            *(value.alias(f"{type_name}_value") for type_name, value in values.items()),
        )

    cells = (
        build_cell(*column) for column in table.drop(SOURCE_FILE, SOURCE_RECORD).dtypes
    )
    return table.select(
        lit(feed).alias("feed"),
        col(SOURCE_FILE).alias(FILE_ID),
        col(SOURCE_RECORD).alias("record_no"),
        inline(array(*cells)),
    )


def ingest_typed_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landed files as one typed table per feed, and return one row per stored cell."""
    tables = ingest_files(
        read_landed_csv_files(spark, data_dir), resolve_job_folder(spark, output_dir)
    )
    return union_all(
        [
            create_empty_df(spark, CELL_SCHEMA),
            *(_unpivot_to_cells(*item) for item in tables.items()),
        ]
    )
