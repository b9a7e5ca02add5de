"""Parse many CSV files in one job, each with its own encoding, delimiter and header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gridmart.functions import csv_text
from gridmart.functions.text import normalize_header
from gridmart.operators.joins import estimate_size_bytes, lookup_join
from gridmart.schema import FILE_ID
from gridmart.sources.csv_format import RAW_FORMAT, CsvFormat
from gridmart.sources.csv_splits import SPLIT_PATH, read_large_file_records
from gridmart.sources.tables import read_landed_files
from gridmart.workspace import materialize

HIDDEN_NAME_ERROR = "a name that starts with '_' or '.' cannot be read"
NO_HEADER_ERROR = "no header"
UNCLOSED_QUOTE_ERROR = "unclosed quote"
DUPLICATE_COLUMN_ERROR = "two columns have the same name"
TOO_MANY_FIELDS_ERROR = "a record is longer than the header"

# Kept small because parsed records are dozens of times larger than the compressed input.
STORED_BYTES_PER_TASK = 4 * 2**20


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep files with a .csv extension (case-insensitive), excluding those in subfolders."""
    file_name = col("nome")
    return files.filter(lower(file_name).endswith(".csv") & ~file_name.contains("/"))


def file_stem() -> Column:
    """Return the file name without its extension, for rows from ``filter_csv_files``."""
    return left("nome", length("nome") - len(".csv"))


def feed_name() -> Column:
    """Return the feed name (the lowercase file stem), for rows from ``filter_csv_files``."""
    return lower(file_stem())


def field_value(column_name: str) -> Column:
    """Return a record's value for ``column_name``, or null if its file has no such column."""
    return get("values", (array_position("names", column_name) - 1).cast("int"))


def spread(files: DataFrame) -> DataFrame:
    """Repartition files if needed to use every core and fit each task's parsed data in memory."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(files) if files.inputFiles() else 0
    n_tasks = max(parallelism, n_bytes // STORED_BYTES_PER_TASK)
    return (
        files
        if files.rdd.getNumPartitions() >= n_tasks
        else files.repartition(n_tasks, FILE_ID)
    )


def read_landed_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files in the landing folders, partitioned for parallel parsing."""
    return filter_csv_files(spread(read_landed_files(spark, data_dir)))


class CsvScan:
    """CSV parser for a DataFrame of files with binary content in ``conteudo``.

    Results keep the other input columns and add ``is_utf8``, ``delimiter``, the header as
    ``raw_names`` and ``names``, ``n_records``, and an ``error`` for unreadable files.
    Checkpoint a result before filtering on these, or Spark parses each file again for the filter.
    """

    def __init__(self, files: DataFrame, csv_format: CsvFormat = RAW_FORMAT):
        self.format = csv_format
        self._pieces = _pieces(files, csv_format)

    def fail_where(self, condition: Column, message: str) -> CsvScan:
        """Mark files as unreadable if their name or header matches ``condition``."""
        error = coalesce("error", when(condition, message))
        self._pieces = self._pieces.withColumn("error", error)
        return self

    def files(self) -> DataFrame:
        """Return one row of metadata per file."""
        return self._pieces.filter(col("_first") == 0).drop("_first", "_lines")

    def failures(self) -> DataFrame:
        """Return the unreadable files, each with its ``error``."""
        errors = explode(array_compact(array("error")))
        return self.files().select(FILE_ID, "pasta", "nome", errors.alias("error"))

    def lines(self) -> DataFrame:
        """Return each raw record as a ``line``, including records from unreadable files.

        The header has ``record_no`` 0. An empty file yields one row with null ``line`` and
        ``record_no``. A record with an unclosed quote is truncated to its first line.
        """
        line = col("line")
        is_last = col("record_no") == col("n_records")
        has_unclosed_quote = is_last & csv_text.ends_inside_quotes(
            line, col("delimiter")
        )
        lines = self._exploded(posexplode_outer("_lines"))
        first_line = substring_index(line, "\n", 1)
        return lines.withColumn(
            "line", when(has_unclosed_quote, first_line).otherwise(line)
        )

    def records(
        self,
        with_header: bool = False,
        with_failed: bool = False,
        where: Column | None = None,
    ) -> DataFrame:
        """Parse each record of the readable files into a ``values`` array aligned with ``names``.

        ``with_failed`` adds a placeholder header row for each unreadable file, so a single pass
        covers every file. ``where`` filters on the raw ``line`` before it is split into fields.
        """
        placeholder = when(lit(with_failed) & (col("_first") == 0), array(lit("")))
        valid_lines = when(col("error").isNull(), col("_lines"))
        lines = self._exploded(posexplode(valid_lines.otherwise(placeholder)))
        fields = csv_text.split_fields(col("line"), col("delimiter"))
        null_tokens = self.format.null_tokens
        values = zip_with(
            fields, "names", lambda value, _: when(~value.isin(*null_tokens), value)
        )
        records = lines if with_header else lines.filter(col("record_no") > 0)
        records = records if where is None else records.filter(where)
        return records.withColumn("values", values).drop("line")

    def _exploded(self, indexed_lines: Column) -> DataFrame:
        lines = self._pieces.select("*", indexed_lines.alias("_index", "line"))
        record_no = col("_first").cast("bigint") + col("_index")
        return lines.withColumn("record_no", record_no).drop(
            "_first", "_lines", "_index"
        )


def _pieces(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse files into chunks of ``_lines`` starting at record ``_first``, with file metadata."""
    if SPLIT_PATH not in files.columns:
        return _parse_whole_files(files, csv_format)
    is_large = col(SPLIT_PATH).isNotNull()
    chunks = _parse_whole_files(files.filter(~is_large), csv_format)
    large_files = files.filter(is_large)
    return (
        chunks
        if large_files.isEmpty()
        else chunks.unionByName(_parse_split_files(large_files, csv_format))
    )


def _validate_files(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Derive ``names`` and ``error`` from ``raw_names``, ``_unclosed`` and ``_too_wide``."""
    raw_names = col("raw_names")
    names = col("names")
    header = (
        transform(raw_names, normalize_header)
        if csv_format.normalize_names
        else raw_names
    )
    error = (
        when(names.isNull(), NO_HEADER_ERROR)
        .when(col("_unclosed"), UNCLOSED_QUOTE_ERROR)
        .when(size(array_distinct(names)) < size(names), DUPLICATE_COLUMN_ERROR)
        .when(col("_too_wide"), TOO_MANY_FIELDS_ERROR)
    )
    validated_files = files.withColumn("names", header).withColumn("error", error)
    return validated_files.drop("_unclosed", "_too_wide")


def _parse_whole_files(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse and validate each file as a single chunk, without a shuffle."""
    content, text = col("conteudo"), col("_text")
    lines = col("_lines")
    delimiter = col("delimiter")
    metadata_columns = {
        "n_records": greatest(size(lines) - 1, lit(0)).cast("bigint"),
        "_unclosed": csv_text.ends_inside_quotes(
            try_element_at(lines, lit(-1)), delimiter
        ),
        "_too_wide": csv_text.has_too_many_fields(
            text, delimiter, array_size("raw_names")
        ),
        "_first": lit(0),
    }
    files = files.withColumns(
        {"is_utf8": csv_text.is_utf8(content), "_hidden": content.isNull()}
    )
    files = files.withColumn("_text", csv_format.decode(content, col("is_utf8")))
    return (
        csv_format.with_delimiter(files, csv_text.delimiter_counts(text))
        .withColumn(
            "_lines",
            csv_text.split_records(text, delimiter, csv_format.skip_empty_lines),
        )
        .withColumn("raw_names", csv_text.split_fields(get(lines, 0), delimiter))
        .withColumns(metadata_columns)
        .transform(_validate_files, csv_format)
        .withColumn(
            "error", when(col("_hidden"), HIDDEN_NAME_ERROR).otherwise(col("error"))
        )
        .drop("conteudo", "_text", "_hidden")
    )


def _parse_split_files(files: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse and validate large files read in splits, producing one chunk per record."""
    records = read_large_file_records(files, csv_format)
    line = col("line")
    delimiter = col("delimiter")
    record_no = col("record_no")
    fields = csv_text.split_fields(line, delimiter)
    file_stats = (
        records.withColumns(
            {
                "_width": size(fields),
                "_unclosed": csv_text.ends_inside_quotes(line, delimiter),
                "line": when(record_no == 0, line),
            }
        )
        .groupBy(FILE_ID, "is_utf8", "delimiter")
        .agg(
            F.max(record_no).alias("n_records"),
            *(F.max(name).alias(name) for name in ("_width", "_unclosed", "line")),
        )
    )
    headers = materialize(
        files.drop("conteudo")
        .join(file_stats, FILE_ID, "left")
        .fillna({"n_records": 0, "is_utf8": True})
        .withColumns({"raw_names": fields, "_too_wide": col("_width") > size(fields)})
        .drop("_width")
        .transform(_validate_files, csv_format)
    )
    data_rows = records.filter(record_no > 0).select(
        FILE_ID, record_no.alias("_first"), line
    )
    data_rows = lookup_join(
        data_rows, headers.drop("line"), [FILE_ID], spread_by=["_first"]
    )
    chunks = headers.withColumn("_first", lit(0)).unionByName(data_rows)
    return chunks.withColumn("_lines", when(line.isNotNull(), array(line))).drop("line")


def explode_cells(records: DataFrame) -> DataFrame:
    """Unpivot records to long format, with one row per record and column."""
    pairs = arrays_zip("names", "values")
    return records.select(
        FILE_ID, "record_no", inline(pairs).alias("column_name", "value")
    )
