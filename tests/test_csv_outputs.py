"""Tests for writing and reading CSV outputs in bulk. All files are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from gridmart.plans.landing.folder_run import FinishedRun, FolderRun
from gridmart.sources import mounted
from gridmart.sources.csv_outputs import read_csv_outputs, write_csv_outputs
from gridmart.sources.csv_scan import CsvScan
from tests.support import assert_rows, make_files_df, make_df, settings, stop_at_call

EDGE_CASE_NAMES = ["", "a/b", "..", "100% ação+", "x=[1]{2}*?", "q\"'#:^\\\t", "%41😀"]


def write_outputs(spark, root, values_by_name):
    """Write a single-value CSV output for each name, using it as both folder and file name."""
    df = [
        (n, name, name, ["v"], 1, 1, [value])
        for n, (name, value) in enumerate(values_by_name.items())
    ]
    schema = (
        "id_arquivo bigint, pasta string, nome string, names array<string>, n_records bigint, "
        "record_no bigint, values array<string>"
    )
    df = make_df(spark, df, schema)
    write_csv_outputs(df.drop("record_no", "values"), df, root)
    return df.select("pasta", "nome")


def read_outputs(outputs_df, root):
    return (
        CsvScan(read_csv_outputs(outputs_df, root))
        .records()
        .selectExpr("nome", "values[0]")
    )


def test_small_outputs_are_read_into_few_partitions(spark, folder):
    parallelism = spark.sparkContext.defaultParallelism
    landing_files = [(f"in{n}", "a.csv", f"v\n{n}\n") for n in range(5 * parallelism)]
    FolderRun(make_files_df(spark, landing_files), folder).run()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        parts_df = FinishedRun(spark, folder).outputs()
        assert parts_df.rdd.getNumPartitions() <= parallelism
        assert_rows(
            parts_df.selectExpr("pasta", "'a.csv'", "string(conteudo)"), landing_files
        )


def test_tasks_write_new_outputs_directly_without_exposing_partial_writes(
    spark, folder, monkeypatch
):
    monkeypatch.delattr(DataFrameWriter, "text")
    first_df = write_outputs(spark, folder, {"a": "1"})
    with stop_at_call(mounted, "write_lines", 1, after=True):
        write_outputs(spark, folder, {"b": "lost"})
    assert [path.name for path in Path(folder).glob("*/*")] == ["nome=a"]

    second_df = write_outputs(spark, folder, {"b": "2", "c": "3"})

    assert_rows(
        read_outputs(first_df.union(second_df), folder),
        [("a", "1"), ("b", "2"), ("c", "3")],
    )


def test_outputs_with_edge_case_names_are_overwritten_in_place(spark, folder):
    write_outputs(spark, folder, dict.fromkeys(EDGE_CASE_NAMES, "old"))
    write_outputs(spark, folder, dict.fromkeys(EDGE_CASE_NAMES, "new"))

    contents = [path.read_text() for path in Path(folder).glob("*/*/part-*")]
    assert contents == ["v\nnew\n"] * len(EDGE_CASE_NAMES)
