"""End-to-end pipeline: clean landing files, assign location keys and load the star schema.

Cleaned files keep the column order of their sources, so these loads match columns by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    try_sum,
    when,
)
from pyspark.sql.types import DateType, DecimalType

from gridmart.operators.joins import union_all
from gridmart.plans.landing.folder_run import FinishedRun, FolderRun
from gridmart.plans.warehouse.bulk_load import load_files
from gridmart.plans.warehouse.star import open_table
from gridmart.schema import (
    CLEANED_SUFFIX,
    ENERGY_TOTAL,
    FILE_ID,
    LOCATION_TABLE,
    STAR_SCHEMA_TABLES,
    WHOLE_FILE_ID,
    Table,
)
from gridmart.sources.catalog import Namespace
from gridmart.sources.csv_scan import spread
from gridmart.sources.folders import named, path_level, read_files, require_folder
from gridmart.sources.tables import read_checked_files
from gridmart.workspace import resolve_job_folder, materialize

# File id assigned to exports. A constant is enough because each load has one export per table.
EXPORT_ID = 0


def load_run(run: FinishedRun, namespace: Namespace) -> DataFrame:
    """Load a run's successful outputs and location dimension, and return each load status."""
    files = [
        run.outputs().withColumn("nome", concat("feed", lit(f"{CLEANED_SUFFIX}.csv")))
    ]
    if run.has_dimension:
        files.append(_read_exports(namespace.spark, run.output_dir, [LOCATION_TABLE]))
    return load_files(spread(materialize(union_all(files))), namespace, by_name=True)


def load_exports(output_dir: str, namespace: Namespace) -> DataFrame:
    """Load the feed jobs' CSV exports from ``output_dir``, treating each export as one file."""
    require_folder(namespace.spark, output_dir)
    return load_files(
        _read_exports(namespace.spark, output_dir, STAR_SCHEMA_TABLES),
        namespace,
        by_name=True,
    )


def clean_and_load_files(
    files: DataFrame, output_dir: str, namespace: Namespace, **options
) -> DataFrame:
    """Execute a ``FolderRun`` with ``options``, load its outputs and return a per-file report.

    ``verdict`` is the load status, 'failed' if cleaning failed, or 'no_table' if the feed has no
    warehouse table. The location dimension is reported with a null file id. All counts and totals
    are computed from the stored tables.
    """
    run_report = FolderRun(files, output_dir, **options).run()
    load_results = load_run(FinishedRun(files.sparkSession, output_dir), namespace)
    totals = union_all(
        _compute_loaded_totals(namespace, table) for table in STAR_SCHEMA_TABLES
    )
    is_feed_table = col("table_name") != LOCATION_TABLE.name
    load_report = load_results.drop("rows_loaded").join(
        totals, [FILE_ID, "table_name"], "left"
    )
    load_report = load_report.withColumn(FILE_ID, when(is_feed_table, col(FILE_ID)))
    skip_reason = when(col("status") == "failed", "failed").otherwise("no_table")
    skipped_files = run_report.join(
        load_results.filter(is_feed_table), FILE_ID, "left_anti"
    ).select(FILE_ID, col("feed").alias("table_name"), skip_reason.alias("verdict"))
    return union_all([load_report, skipped_files]).fillna(
        0, ["rows_loaded", "n_states"]
    )


def _read_exports(
    spark: SparkSession, output_dir: str, tables: list[Table]
) -> DataFrame:
    folders = [
        f"{output_dir}/{table.file_name.removesuffix('.csv')}" for table in tables
    ]
    part_files = named(
        read_files(spark, folders), lit(""), concat(path_level(2), lit(".csv"))
    )
    return part_files.withColumn(WHOLE_FILE_ID, lit(EXPORT_ID).cast("bigint"))


def _compute_loaded_totals(namespace: Namespace, table: Table) -> DataFrame:
    def first_existing_column(*names: str) -> Column:
        return next((col(name) for name in names if name in table.types), lit(None))

    def columns_of_type(type_class: type) -> list[str]:
        return [
            name for name, dtype in table.types.items() if isinstance(dtype, type_class)
        ]

    sums = map(F.sum, columns_of_type(DecimalType))
    amount_total = reduce(
        lambda acc, x: coalesce(acc + x, acc, x), sums, lit(None).cast(ENERGY_TOTAL)
    )
    return (
        open_table(namespace, table)
        .read()
        .groupBy(FILE_ID, lit(table.name).alias("table_name"))
        .agg(
            count("*").alias("rows_loaded"),
            count_distinct(first_existing_column("estado").cast("string")).alias(
                "n_states"
            ),
            try_sum(
                first_existing_column("id_cidade_estado", "id_estado").cast("bigint")
            ).alias("key_total"),
            amount_total.cast(ENERGY_TOTAL).alias("amount_total"),
            F.max(first_existing_column(*columns_of_type(DateType)).cast("date")).alias(
                "last_date"
            ),
        )
    )


def landing_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, key and load the checked landing folders, and return the load status of each file."""
    job_dir = resolve_job_folder(spark, output_dir)
    files = spread(read_checked_files(spark, data_dir))
    return clean_and_load_files(
        files, f"{job_dir}/cleaned", Namespace(spark, f"{job_dir}/warehouse")
    )
