"""Read and write CSV exports in a dialect compatible with database bulk loaders."""

from __future__ import annotations

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridmart.sources import filesystem

# Comma-delimited UTF-8 with a header. Quotes are escaped by doubling, backslashes are literal,
# whitespace is preserved, and both null and '' are written as an empty field.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "dateFormat": "dd/MM/yyyy",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_export(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with CSV part files, each with a header.

    Raises:
        FileExistsError: If the folder contains anything other than a previous export.
    """
    file_names = map(basename, filesystem.glob(df.sparkSession, path, "*"))
    if not all(name.startswith(("part-", "_", ".")) for name in file_names):
        raise FileExistsError(f"{path} holds files that are not part of an export")
    df.write.mode("overwrite").options(**DIALECT).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing the job on any record that does not match ``schema``."""
    reader = spark.read.options(**DIALECT)
    return reader.csv(filesystem.literal(path), schema, multiLine=True, mode="FAILFAST")
