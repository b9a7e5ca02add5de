"""Batch cleaning of CSV records, with rules selected by column name."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from gridmart.functions.dates import (
    MONTH_FIRST_DATE_FORMATS,
    is_date_column,
    standardize_date,
)
from gridmart.operators.dedup import first_per_key
from gridmart.operators.joins import lookup_join
from gridmart.plans.feeds import CUSTOMER_RULES, LOCATION_RULES
from gridmart.plans.landing.inspection import find_month_first_columns
from gridmart.schema import CLEANED_SUFFIX, CUSTOMERS, FILE_ID, INCIDENTS, LOSSES
from gridmart.sources.csv_outputs import archive_outputs, write_csv_outputs
from gridmart.sources.csv_scan import (
    CsvScan,
    explode_cells,
    feed_name,
    file_stem,
    read_landed_csv_files,
)
from gridmart.workspace import resolve_job_folder, materialize

KEYED_FEEDS = (CUSTOMERS.name, INCIDENTS.name, LOSSES.name)
STEPS = (CUSTOMERS.name, INCIDENTS.name, "others")
# How to parse an ambiguous date such as 03/04/2023. "detected" infers it per file and column.
DATE_ORDERS = ("day_first", "month_first", "detected")


def step_for_feed(feed: Column) -> Column:
    """Map a feed to one of the ``STEPS``. Feeds that update the dimension run first."""
    return when(feed.isin(*STEPS[:-1]), feed).otherwise(STEPS[-1])


def outputs_root(output_dir: str) -> str:
    """Return the root directory for cleaned files."""
    return f"{output_dir}/files"


def deduplicate_records(scan: CsvScan) -> DataFrame:
    """Deduplicate records within each file, keeping the first, and add the file's ``feed``."""
    records = scan.records().select(
        FILE_ID, feed_name().alias("feed"), "names", "values", "record_no"
    )
    return first_per_key(records, records.drop("record_no").columns, "record_no")


def _with_month_first_columns(
    rows: DataFrame, scan: CsvScan, date_order: str
) -> DataFrame:
    """Add ``month_first``, the columns of the row's file to parse as month-first dates."""
    if date_order not in DATE_ORDERS:
        raise ValueError(f"The date order must be one of {', '.join(DATE_ORDERS)}")
    if date_order != "detected":
        is_month_first = lit(date_order == "month_first")
        return rows.withColumn("month_first", when(is_month_first, col("names")))
    month_first_columns = materialize(find_month_first_columns(scan))
    return lookup_join(rows, month_first_columns, [FILE_ID], spread_by=["record_no"])


def _clean_cell(value: Column, name: Column) -> Column:
    date = when(
        array_contains("month_first", name),
        standardize_date(value, MONTH_FIRST_DATE_FORMATS),
    ).otherwise(standardize_date(value))
    cleaned = when(is_date_column(name), date)
    for column, rule in CUSTOMER_RULES.items():
        rule_applies = lit(column in LOCATION_RULES) | (col("feed") == CUSTOMERS.name)
        cleaned = cleaned.when((name == column) & rule_applies, rule(value))
    return cleaned.otherwise(value)


def _clean_records(records: DataFrame) -> DataFrame:
    # Only the date rule turns a value into null.
    invalid_dates = zip_with(
        "raw_values", "values", lambda raw, cleaned: when(cleaned.isNull(), raw)
    )
    return (
        records.withColumnRenamed("values", "raw_values")
        .withColumn("values", zip_with("raw_values", "names", _clean_cell))
        .withColumn("dates_blanked", size(array_compact(invalid_dates)))
    )


def _with_output_names(files: DataFrame) -> DataFrame:
    """Add ``<stem>_tratado.csv``. Where a folder has a stem twice, the later one carries its id."""
    files = files.withColumn("stem", file_stem())
    is_first = col(FILE_ID) == F.min(FILE_ID).over(Window.partitionBy("pasta", "stem"))
    stem = concat_ws("_", "stem", when(~is_first, col(FILE_ID)))
    return files.withColumn("output", concat(stem, lit(f"{CLEANED_SUFFIX}.csv"))).drop(
        "stem"
    )


@dataclass(frozen=True)
class CleanedFiles:
    """Metadata for all scanned ``files``, including failures, and the cleaned ``records``."""

    files: DataFrame
    records: DataFrame

    @classmethod
    def of(
        cls, scan: CsvScan, date_order: str = "day_first", keep_raw: bool = False
    ) -> CleanedFiles:
        """Deduplicate and clean each file's records, then materialize both DataFrames.

        File metadata is attached to the header row so that each file is parsed only once.
        """
        is_header = col("record_no") == 0
        step = step_for_feed(col("feed"))
        rows = scan.records(with_header=True, with_failed=True).select(
            FILE_ID,
            feed_name().alias("feed"),
            "names",
            when(~is_header, col("values")).alias("values"),
            when(is_header, struct("pasta", "nome", "n_records", "error")).alias(
                "file"
            ),
            "record_no",
        )
        rows = first_per_key(rows, rows.drop("record_no").columns, "record_no")
        rows = _clean_records(_with_month_first_columns(rows, scan, date_order))
        rows = rows if keep_raw else rows.drop("raw_values", "month_first")
        rows = rows.withColumn("step", when(is_header, "files").otherwise(step))
        rows = materialize(rows, "step")
        records = rows.filter(col("step") != "files").drop("file")
        counts = records.groupBy(FILE_ID).agg(
            count("*").alias("rows_written"),
            F.sum("dates_blanked").alias("dates_blanked"),
        )
        headers = rows.filter(col("step") == "files")
        files = headers.select(FILE_ID, "feed", "names", "file.*", step.alias("step"))
        return cls(
            materialize(_with_output_names(files).join(counts, FILE_ID, "left")),
            records,
        )

    def of_step(self, step: str) -> CleanedFiles:
        """Return the files and records for one of the ``STEPS``."""
        in_step = col("step") == step
        return CleanedFiles(self.files.filter(in_step), self.records.filter(in_step))

    def write(self, output_dir: str) -> None:
        """Overwrite the outputs of readable files and archive previous outputs of failed files."""
        outputs = self.files.withColumn("nome", col("output"))
        root = outputs_root(output_dir)
        archive_dir = f"{output_dir}/withdrawn/{uuid.uuid4().hex}"
        archive_outputs(outputs.filter(col("error").isNotNull()), root, archive_dir)
        write_csv_outputs(outputs.filter(col("error").isNull()), self.records, root)


def clean_other_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the landed CSV files that need no location keys, and return their cells."""
    files = read_landed_csv_files(spark, data_dir).filter(
        ~feed_name().isin(*KEYED_FEEDS)
    )
    cleaned = CleanedFiles.of(CsvScan(files))
    cleaned.write(resolve_job_folder(spark, output_dir))
    return explode_cells(cleaned.records)


def clean_month_first_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and write the landed files using their detected date orders, and return the date cells.

    ``differs`` flags dates where default day-first parsing would swap day and month or return null.
    """
    cleaned = CleanedFiles.of(
        CsvScan(read_landed_csv_files(spark, data_dir)), "detected", keep_raw=True
    )
    cleaned.write(resolve_job_folder(spark, output_dir))
    name = col("column_name")
    raw_value = col("raw_value")
    cleaned_date = col("cleaned")
    fields = inline(arrays_zip("names", "raw_values", "values"))
    date_order = when(array_contains("month_first", name), "month_first").otherwise(
        "day_first"
    )
    differs = ~cleaned_date.eqNullSafe(standardize_date(raw_value))
    return (
        cleaned.records.select("*", fields.alias("column_name", "raw_value", "cleaned"))
        .filter(is_date_column(name))
        .withColumns({"date_order": date_order, "differs": differs})
        .select(
            FILE_ID, "record_no", name, raw_value, "date_order", cleaned_date, "differs"
        )
    )
