"""Jobs that profile landed files before cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    decode,
    get,
    length,
    lit,
    posexplode,
    replace,
    when,
)

from gridmart.functions import csv_text, dates
from gridmart.functions.numbers import is_numeral, parse_integer
from gridmart.schema import CUSTOMERS, FILE_ID
from gridmart.sources.committed import write_version
from gridmart.sources.csv_scan import (
    CsvScan,
    explode_cells,
    filter_csv_files,
    feed_name,
    field_value,
    read_landed_csv_files,
)
from gridmart.sources.tables import read_landed_files
from gridmart.workspace import resolve_job_folder

REMARKS_HEADER = "observação"

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ["bigint", "double", "string"]


def detect_dialects(files: DataFrame) -> DataFrame:
    """Detect each file's encoding, byte-order mark, delimiter, header field count and size."""
    content = col("conteudo")
    text = col("text")
    counts = col("counts")
    encoding = when(csv_text.is_utf8(content), csv_text.UTF8).otherwise(csv_text.LATIN1)
    delimiter_index = csv_text.delimiter_index(counts)
    field_count = when(
        csv_text.has_records(text), get(counts, delimiter_index) + 1
    ).otherwise(0)
    # Delimiters, quotes and line endings are the same bytes in both encodings.
    return (
        files.withColumn("text", decode(csv_text.strip_bom(content), csv_text.LATIN1))
        .withColumn("counts", csv_text.delimiter_counts(text))
        .select(
            FILE_ID,
            encoding.alias("encoding"),
            csv_text.has_bom(content).alias("has_bom"),
            get(lit(list(csv_text.DELIMITERS)), delimiter_index).alias("delimiter"),
            field_count.alias("header_fields"),
            length(content).cast("bigint").alias("n_bytes"),
        )
    )


def _explode_column_values(scan: CsvScan) -> DataFrame:
    """Return one row per cell with column metadata. Headers yield nulls so no column is missed."""
    cell = posexplode(arrays_zip("raw_names", "names", "values")).alias("index", "cell")
    return (
        scan.records(with_header=True)
        .select(FILE_ID, "n_records", "record_no", cell)
        .select(
            FILE_ID,
            "n_records",
            (col("index") + 1).alias("ordinal"),
            col("cell.raw_names").alias("raw_name"),
            col("cell.names").alias("column_name"),
            when(col("record_no") > 0, col("cell.values")).alias("value"),
        )
    )


def breadth(value: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the value's narrowest type, or null for null."""
    numeric_rank = when(parse_integer(value).isNotNull(), 0).when(is_numeral(value), 1)
    return numeric_rank.when(value.isNotNull(), 2)


def narrowest_type(type_ranks: Column) -> Column:
    """Aggregate ``breadth`` ranks to the narrowest common type, or string if all are null."""
    return get(lit(INFERRED_TYPES), coalesce(F.max(type_ranks), lit(2)))


def infer_schemas(scan: CsvScan) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each readable file."""
    value = col("value")
    group_keys = [FILE_ID, "ordinal", "raw_name", "column_name"]
    return (
        _explode_column_values(scan)
        .groupBy(*group_keys)
        .agg(
            narrowest_type(breadth(value)).alias("inferred_type"),
            count(value).alias("n_values"),
            (F.max("n_records") - count(value)).alias("n_nulls"),
        )
    )


def infer_date_orders(scan: CsvScan) -> DataFrame:
    """Infer day-first or month-first order per file and date column, with counts per format."""
    value = col("value")
    parsed_dates = {
        "by_year": dates.parse_date(value, [dates.ISO, dates.YEAR_FIRST]),
        "by_day": dates.parse_date(value, [dates.DAY_FIRST]),
        "by_month": dates.parse_date(value, [dates.MONTH_FIRST]),
    }
    by_year, by_day, by_month = map(col, parsed_dates)
    day_first_count = count_if(by_day.isNotNull() & by_month.isNull())
    month_first_count = count_if(by_month.isNotNull() & by_day.isNull())

    def aggregate_dates(agg_func) -> Column:
        month_first_result = when(
            month_first_count > day_first_count, agg_func(coalesce(by_year, by_month))
        )
        return month_first_result.otherwise(agg_func(coalesce(by_year, by_day)))

    date_order = when(month_first_count > day_first_count, "month_first").otherwise(
        "day_first"
    )
    return (
        _explode_column_values(scan)
        .filter(dates.is_date_column(col("column_name")))
        .withColumns(parsed_dates)
        .groupBy(FILE_ID, "column_name")
        .agg(
            count(by_year).alias("year_first"),
            day_first_count.alias("day_first"),
            month_first_count.alias("month_first"),
            count_if(by_day.isNotNull() & by_month.isNotNull()).alias("ambiguous"),
            (count(value) - count(coalesce(by_year, by_day, by_month))).alias(
                "invalid"
            ),
            date_order.alias("date_order"),
            aggregate_dates(F.min).alias("first_date"),
            aggregate_dates(F.max).alias("last_date"),
        )
    )


def find_month_first_columns(scan: CsvScan) -> DataFrame:
    """List each file's ``month_first`` columns, as ``infer_date_orders`` would classify them.

    Files with no such column are omitted. A date is unambiguous only if one of its first two
    numbers exceeds 12, so only those values are parsed, and records without one are never split.
    """
    above_twelve = r"(?:1[3-9]|[23]\d)"
    unambiguous_pattern = (
        rf"(?<!\d)(?:{above_twelve}/\d\d?|\d\d?/{above_twelve})/\d{{4}}"
    )
    records = scan.records(where=replace("line", lit('"')).rlike(unambiguous_pattern))
    name, value = col("column_name"), col("value")
    month_first_count = count(dates.parse_date(value, [dates.MONTH_FIRST]))
    day_first_count = count(dates.parse_date(value, [dates.DAY_FIRST]))
    return (
        explode_cells(records)
        .filter(dates.is_date_column(name) & value.rlike(unambiguous_pattern))
        .groupBy(FILE_ID, name)
        .agg((month_first_count > day_first_count).alias("swapped"))
        .filter("swapped")
        .groupBy(FILE_ID)
        .agg(collect_list(name).alias("month_first"))
    )


def align_customer_columns(scan: CsvScan) -> DataFrame:
    """Align customer records to a common schema, matching columns by standardized name."""
    return scan.records().select(
        FILE_ID,
        "record_no",
        parse_integer(field_value(CUSTOMERS.id)).alias(CUSTOMERS.id),
        *(field_value(name).alias(name) for name in CUSTOMERS.columns[1:]),
        field_value(REMARKS_HEADER).alias("observacao"),
    )


def scan_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Return the cells of readable CSV files and record unreadable ones in ``failed_files``."""
    scan = CsvScan(filter_csv_files(files))
    write_version(scan.failures(), f"{output_dir}/failed_files")
    return explode_cells(scan.records())


def scan_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read landed CSV files of any dialect into one table of cells."""
    return scan_files(
        read_landed_csv_files(spark, data_dir), resolve_job_folder(spark, output_dir)
    )


def detect_csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the dialect of every landed CSV file, including malformed ones."""
    return detect_dialects(filter_csv_files(read_landed_files(spark, data_dir)))


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's schema from all its values to catch schema drift early."""
    return infer_schemas(CsvScan(read_landed_csv_files(spark, data_dir)))


def detect_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect month-first dates in landed files before cleaning misparses them as day-first."""
    return infer_date_orders(CsvScan(read_landed_csv_files(spark, data_dir)))


def union_customer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the landed customer files into one stored table, and record those that failed."""
    job_dir = resolve_job_folder(spark, output_dir)
    scan = CsvScan(
        read_landed_csv_files(spark, data_dir).filter(feed_name() == CUSTOMERS.name)
    )
    write_version(scan.failures(), f"{job_dir}/failed_files")
    return write_version(align_customer_columns(scan), f"{job_dir}/gathered_customers")
