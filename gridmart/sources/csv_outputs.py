"""Read and write CSV outputs in bulk, one per input file and each with its own header."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    pmod,
    sequence,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from gridmart.functions.csv_text import join_fields
from gridmart.functions.keys import zero_pad
from gridmart.functions.text import percent_decode
from gridmart.operators.joins import lookup_join
from gridmart.schema import FILE_ID
from gridmart.sources import filesystem, mounted
from gridmart.sources.folders import named, path_level, read_files, read_listed

# Target sizes for splitting large outputs across tasks. Readers treat the parts as one file.
RECORDS_PER_PART = 100_000
RECORDS_PER_TASK = 2_000_000
# Adjacent file ids in a folder share a task, so fewer folders are created and merged.
FILE_IDS_PER_GROUP = 64

_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that Spark percent-encodes in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def write_csv_outputs(outputs: DataFrame, records: DataFrame, root: str) -> None:
    """Write each output to ``root/pasta=<folder>/nome=<name>`` as CSV part files.

    Parts are comma-delimited UTF-8 and include the output's header. A single job writes all
    outputs, which are published only once complete. Only outputs of the same name are overwritten.

    Args:
        outputs: One row per file: its id, ``pasta``, ``nome``, header ``names`` and ``n_records``.
        records: The file id, ``record_no`` up to ``n_records``, and the ``values`` to write.
    """
    n_records = outputs.agg(F.sum("n_records")).first()[0] or 0
    n_partitions = int(outputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, n_records // RECORDS_PER_TASK)
    # Split large files into contiguous ranges assigned to consecutive tasks. Explicit partition ids
    # keep a file's ranges in separate tasks, so each part file gets exactly one header.
    n_parts = least(floor(col("n_records") / RECORDS_PER_PART) + 1, lit(n_tasks))
    group_hash = xxhash64("pasta", floor(col(FILE_ID) / FILE_IDS_PER_GROUP))
    assignments = outputs.select(
        FILE_ID,
        "pasta",
        "nome",
        "names",
        "n_records",
        n_parts.alias("n_parts"),
        pmod(group_hash, n_tasks - n_parts + 1).alias("first_task"),
    )
    headers = assignments.withColumns(
        {"record_no": lit(0), "line": join_fields(col("names"))}
    )
    headers = headers.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    lines = records.select(
        FILE_ID, "record_no", join_fields(col("values")).alias("line")
    )
    lines = lookup_join(
        lines, assignments.drop("names"), [FILE_ID], spread_by=["record_no"]
    )
    lines = lines.withColumn("part", expr("(record_no - 1) * n_parts DIV n_records"))
    partition_id = (col("first_task") + col("part")).cast("int")
    lines = lines.unionByName(headers.drop("names")).withColumn("task", partition_id)
    lines = lines.select(FILE_ID, "pasta", "nome", "record_no", "line", "task")
    lines = lines.repartitionById(n_tasks, "task")
    local_root = mounted.to_local_path(outputs.sparkSession, root)
    if local_root and not _any_output_exists(outputs, local_root):
        _write_and_commit_local(outputs, lines, local_root)
    else:
        _overwrite(lines, root)


def _any_output_exists(outputs: DataFrame, root: str) -> bool:
    parts = _list_local_parts(outputs.select("pasta", "nome"), root)
    return (
        filesystem.exists(outputs.sparkSession, mounted.SCHEME + root)
        and parts.count() > 0
    )


def _write_and_commit_local(outputs: DataFrame, lines: DataFrame, root: str) -> None:
    """Stage new outputs next to ``root`` and commit them by renaming.

    A new root takes a single rename; otherwise each output is moved individually.
    """
    spark = outputs.sparkSession
    staging_dir = _new_staging_path(root)
    is_new_root = not filesystem.exists(spark, mounted.SCHEME + root)
    staged_output = (
        _output_folder(staging_dir)
        if is_new_root
        else concat(lit(f"{staging_dir}/"), FILE_ID)
    )
    path = concat(staged_output, lit("/part-"), zero_pad(col("task"), 5), lit(".txt"))
    sorted_lines = lines.sortWithinPartitions(FILE_ID, "record_no")
    mounted.write_lines(sorted_lines.withColumn("path", path), staging_dir)
    if is_new_root:
        filesystem.write_text(spark, f"{mounted.SCHEME}{staging_dir}/_SUCCESS", "")
        filesystem.move(spark, mounted.SCHEME + staging_dir, mounted.SCHEME + root)
    else:
        moves = outputs.select(
            staged_output.alias("folder"), _output_folder(root).alias("new_path")
        )
        mounted.move_folders(moves)


def _overwrite(lines: DataFrame, root: str) -> None:
    """Write with Spark's writer, which supports any filesystem and can overwrite outputs."""
    sorted_lines = lines.sortWithinPartitions("pasta", "nome", "record_no")
    writer = sorted_lines.select("pasta", "nome", "line").write.partitionBy(
        "pasta", "nome"
    )
    if filesystem.exists(lines.sparkSession, root):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)
    else:
        # With nothing to overwrite, commit with a single rename instead of one per output.
        writer.text(staging_dir := _new_staging_path(root))
        filesystem.move(lines.sparkSession, staging_dir, root)


def _new_staging_path(root: str) -> str:
    return f"{root}-unfinished-{uuid.uuid4().hex}"


def read_csv_outputs(outputs: DataFrame, root: str) -> DataFrame:
    """Return one row per part file, joined to ``outputs`` on ``pasta`` and ``nome``."""
    spark = outputs.sparkSession
    if local_root := mounted.to_local_path(spark, root):
        return read_listed(_list_local_parts(outputs, local_root))
    parts = named(
        read_files(spark, [root], depth=3), _partition_value(3), _partition_value(2)
    )
    # Rebalance so downstream stages do not inherit the scan's many small partitions.
    return parts.join(outputs, ["pasta", "nome"]).hint("rebalance", FILE_ID)


def archive_outputs(outputs: DataFrame, root: str, archive_dir: str) -> None:
    """Move existing outputs, identified by ``pasta`` and ``nome``, to ``archive_dir``."""
    spark = outputs.sparkSession
    if not filesystem.exists(spark, root) or outputs.isEmpty():
        return
    if local_root := mounted.to_local_path(spark, root):
        parts = _list_local_parts(outputs.select("pasta", "nome"), local_root)
    else:
        partition_columns = {"pasta": _partition_value(3), "nome": _partition_value(2)}
        parts = read_files(spark, [root], depth=3).withColumns(partition_columns)
        parts = parts.join(outputs, list(partition_columns), "semi")
    for folder, name in (
        parts.select(path_level(3), path_level(2)).distinct().toLocalIterator()
    ):
        filesystem.move(
            spark, f"{root}/{folder}/{name}", f"{archive_dir}/{folder}/{name}"
        )


def _list_local_parts(outputs: DataFrame, root: str) -> DataFrame:
    parallelism = outputs.sparkSession.sparkContext.defaultParallelism
    folders = outputs.withColumn("folder", _output_folder(root))
    return mounted.list_files(folders.repartition(parallelism, "folder"))


def _output_folder(root: str) -> Column:
    """Build an output's partition path, matching the naming of Spark's partitioned writer."""

    def escape_char(char: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(char))
        return when(char.rlike(_ESCAPED_CHARS_PATTERN), encoded).otherwise(char)

    def partition_segment(name: str) -> Column:
        raw = col(name)
        escaped = array_join(transform(split(name, ""), escape_char), "")
        value = when(raw.rlike(_ESCAPED_CHARS_PATTERN), escaped).when(raw != "", raw)
        return concat(lit(f"/{name}="), value.otherwise(_EMPTY_PARTITION))

    return concat(lit(root), partition_segment("pasta"), partition_segment("nome"))


def _partition_value(level: int) -> Column:
    value = percent_decode(substring_index(path_level(level), "=", -1))
    return when(value != _EMPTY_PARTITION, value).otherwise("")
