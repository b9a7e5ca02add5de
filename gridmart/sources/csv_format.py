"""CSV parsing options."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, make_valid_utf8, when

from gridmart.functions import csv_text


@dataclass(frozen=True)
class CsvFormat:
    """Options for parsing CSV files. The defaults suit raw files of unknown origin.

    Attributes:
        delimiter: A fixed delimiter, or None to detect it per file.
        latin1_fallback: Decode the entire file as Latin-1 if it is not valid UTF-8, instead of
            replacing invalid bytes with U+FFFD.
        skip_empty_lines: Skip empty lines instead of parsing them as records with one empty field.
        normalize_names: Trim and lowercase header names, and replace each space with '_'.
        null_tokens: Field values to parse as null.
    """

    delimiter: str | None = None
    latin1_fallback: bool = True
    skip_empty_lines: bool = True
    normalize_names: bool = True
    null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NULL", "NaN")

    def decode(
        self, content: Column, is_utf8: Column, starts_file: bool = True
    ) -> Column:
        """Decode bytes using the file-level ``is_utf8`` flag, stripping a BOM if ``starts_file``."""
        without_bom = csv_text.strip_bom(content) if starts_file else content
        utf8_text = make_valid_utf8(without_bom.cast("string"))
        if not self.latin1_fallback:
            return utf8_text
        return when(is_utf8, utf8_text).otherwise(F.decode(content, csv_text.LATIN1))

    def with_delimiter(self, files: DataFrame, delimiter_counts: Column) -> DataFrame:
        """Add a ``delimiter`` column, either fixed or inferred from the header's delimiter counts."""
        if self.delimiter:
            return files.withColumn("delimiter", lit(self.delimiter))
        candidates = lit(list(csv_text.DELIMITERS.values()))
        return (
            files.withColumn("_counts", delimiter_counts)
            .withColumn(
                "delimiter", get(candidates, csv_text.delimiter_index(col("_counts")))
            )
            .drop("_counts")
        )


RAW_FORMAT = CsvFormat()

# Format of load-ready files: comma-delimited UTF-8, exact header names, and only '' as null.
CLEANED_FORMAT = CsvFormat(
    delimiter=",", latin1_fallback=False, normalize_names=False, null_tokens=("",)
)
