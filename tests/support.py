"""Helpers that build small test inputs and compare results."""

from __future__ import annotations

import csv
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import date
from itertools import count, product
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridmart.equivalent_sql import with_feed_views
from gridmart.sources.tables import FILE_SCHEMA

DELIVERY_DATE = date(2024, 6, 1)
PLANS_OF = "tests.plans_of"

# Disable automatic broadcast joins and partition coalescing to exercise large-input code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def make_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_raw_feed_df(spark, feed, rows):
    """Create a raw feed DataFrame, adding a sequential position and a fixed delivery date to each row."""
    raw_rows = [(position, *row, DELIVERY_DATE) for position, row in enumerate(rows, 1)]
    return make_df(spark, raw_rows, feed.schema)


def make_files_df(spark, files):
    """Create a DataFrame from (folder, name, content) tuples, with file IDs starting at 1."""
    rows = [
        (
            file_id,
            folder,
            name,
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (folder, name, content) in enumerate(files, 1)
    ]
    return make_df(spark, rows, FILE_SCHEMA)


def write_files(root, contents):
    """Write files under ``root`` from a mapping of relative paths to text or bytes."""
    for relative_path, content in contents.items():
        path = Path(root, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)


def evaluate(spark, column_fn, values, dtype="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = make_df(spark, list(enumerate(values)), f"n int, value {dtype}")
    return [row[1] for row in sorted(df.select("n", column_fn(df.value)).collect())]


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _same(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual_df, expected):
    """Assert that the DataFrame's rows match ``expected`` in any order, with a tolerance for floats."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_same, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def query(data_dir, statement):
    """Run a SQL statement against the tables in ``data_dir`` and the feed views, and return its rows."""
    return connect_duckdb(data_dir).sql(with_feed_views(statement)).fetchall()


def assert_matches_sql(actual_df, data_dir, statement):
    """Assert that the DataFrame's columns, types and rows match the SQL statement's result in DuckDB."""
    expected = connect_duckdb(data_dir).sql(statement)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_rows(actual_df, expected.fetchall())


def read_csv_parts(folder):
    """Return the header and records of a folder's CSV part files, which must all have the same header."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as part_file:
            header, *rows = csv.reader(part_file)
        headers.add(tuple(header))
        records += rows
    (header,) = headers
    return list(header), records


def get_physical_plan(df):
    """Return the physical plan as printed by ``explain("formatted")``."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield plan.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            yield from iter_shuffle_counts(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(plan.plan())
        for index in range(plan.children().size()):
            yield from iter_shuffle_counts(plan.children().apply(index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def stored_plans():
    """Capture plans of written or checkpointed DataFrames, keyed by the thread-local ``PLANS_OF`` property."""
    plans = defaultdict(list)
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def record_plan(df):
        if owner := df.sparkSession.sparkContext.getLocalProperty(PLANS_OF):
            plans[owner].append(get_physical_plan(df))
        return df

    with (
        patch.object(
            DataFrame, "write", property(lambda df: original_write(record_plan(df)))
        ),
        patch.object(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
    ):
        yield plans


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_call(owner, method, number, after=False):
    """Inject a failure at call ``number`` of ``method`` and expect the block to raise it.

    The error is raised before the method runs, or after it returns if ``after`` is set.
    """
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) == number
        result = None if should_fail and not after else original(*args, **kwargs)
        if should_fail:
            raise RuntimeError("stopped by the test")
        return result

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def parametrize_runs(jobs, datasets=("sample", "odd")):
    """Parametrize a test over every (job, dataset) pair. The ``run`` fixture provides the result."""
    pairs = product(jobs, datasets)
    cases = [
        pytest.param(job, dataset, id=f"{job.__name__}-{dataset}")
        for job, dataset in pairs
    ]
    return pytest.mark.parametrize("job, dataset", cases)
