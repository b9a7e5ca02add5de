"""Tests for reading and writing CSV files. The malformed files are synthetic."""

import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, get, length, lit

from gridmart.plans.cleaning.feed_jobs import clean_feed
from gridmart.plans.landing.inspection import (
    infer_date_orders,
    find_month_first_columns,
)
from gridmart.plans.landing.typed_feeds import (
    infer_column_types,
    ingest_files,
    build_typed_table,
)
from gridmart.sources import csv_outputs, csv_scan
from gridmart.sources.csv_export import read_export, write_export
from gridmart.sources.csv_scan import CsvScan
from tests import sequential
from tests.support import (
    assert_rows,
    make_files_df,
    make_df,
    get_physical_plan,
    read_csv_parts,
    write_files,
)

SAMPLE_ROWS = [["Cidade", "Nota"], ["São Zé", 'a "b"\r\nc;,|\t'], [" Itu ", "NA"]]


def as_csv(delimiter, line_ending):
    quoted_lines = (
        delimiter.join('"' + v.replace('"', '""') + '"' for v in row)
        for row in SAMPLE_ROWS
    )
    return line_ending.join(quoted_lines)


def test_all_dialects_parse_to_same_records(spark):
    contents = [
        as_csv(delimiter, line_ending).encode(encoding)
        for delimiter in ",;\t|"
        for line_ending in ("\n", "\r\n", "\n\r\n")
        for encoding in ("utf-8", "utf-8-sig", "latin-1")
    ]
    records_df = CsvScan(
        make_files_df(spark, [("f", "a.csv", data) for data in contents])
    ).records()

    assert_rows(
        records_df.groupBy("names", "record_no", "values").count(),
        [
            (["cidade", "nota"], 1, SAMPLE_ROWS[1], 36),
            (["cidade", "nota"], 2, [" Itu ", None], 36),
        ],
    )


def test_malformed_files_are_reported_with_error(spark):
    expected_errors = {
        "": csv_scan.NO_HEADER_ERROR,
        "\r\n\n": csv_scan.NO_HEADER_ERROR,
        'a,b\n1,"x""\n2,y': csv_scan.UNCLOSED_QUOTE_ERROR,
        "A b,a_B\n": csv_scan.DUPLICATE_COLUMN_ERROR,
        "a,b\n1,2\n1,2,": csv_scan.TOO_MANY_FIELDS_ERROR,
        'a,b\n5" pipe,2\n1\r': None,
    }
    scan = CsvScan(
        make_files_df(spark, [("f", text, text) for text in expected_errors])
    )

    assert_rows(scan.files().select("nome", "error"), expected_errors.items())
    assert scan.failures().count() == 5
    assert_rows(scan.records().select("values"), [(['5" pipe', "2"],), (["1", None],)])


def test_parser_matches_python_reference_on_random_input(spark):
    rng = Random(1)
    tokens = ["a", "b", ",", ",", ";", '"', '"', "\n", "\r\n", " ", "NA"]
    texts = ("".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(5000))
    files = (
        sequential.LandedFile(0, "f", "a.csv", text.encode(), None) for text in texts
    )
    readable_files = [file for file in files if file.readable]

    scan = CsvScan(
        make_files_df(spark, [("f", "a.csv", file.content) for file in readable_files])
    )

    assert_rows(
        scan.records().select("id_arquivo", "raw_names", "record_no", "values"),
        [
            (file_id, file.header, record_no, list(record))
            for file_id, file in enumerate(readable_files, 1)
            for record_no, record in enumerate(file.records, 1)
        ],
    )


def test_long_fields_and_files_do_not_overflow_stack(spark):
    content = "a,b\n" + '1,"' + 'x""\r\n' * 100_000 + '"\n' + '2,"y"\n' * 100_000
    records_df = CsvScan(make_files_df(spark, [("f", "a.csv", content)])).records()

    max_length = F.max(length(get("values", 1)))
    assert_rows(records_df.agg(count("*"), max_length), [(100_001, 400_000)])


def test_large_output_is_split_into_ordered_part_files_with_headers(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(csv_outputs, "RECORDS_PER_PART", 10)
    outputs_df = make_df(
        spark,
        [(1, "p", "big.csv", ["n"], 200), (2, "p", "empty.csv", ["a,b", "c"], 0)],
        "id_arquivo bigint, pasta string, nome string, names array<string>, n_records bigint",
    )
    values = [[None], *([str(n)] for n in range(2, 201))]
    rows = [(1, record_no, record) for record_no, record in enumerate(values, 1)]
    records_df = make_df(
        spark, rows, "id_arquivo bigint, record_no bigint, values array<string>"
    )

    for _ in range(2):
        csv_outputs.write_csv_outputs(outputs_df, records_df.repartition(5), folder)

    big_output_dir = Path(folder, "pasta=p", "nome=big.csv")
    assert len(list(big_output_dir.glob("part-*"))) == 8
    assert read_csv_parts(big_output_dir) == (["n"], [[""], *values[1:]])
    assert read_csv_parts(big_output_dir.with_name("nome=empty.csv")) == (
        ["a,b", "c"],
        [],
    )


def test_date_order_from_unambiguous_dates_matches_full_inference(spark):
    rng = Random(5)
    date_parts = ["0", "1", "02", "4", "12", "13", "19", "20", "29", "30", "31", "32"]
    templates = [
        "{}/{}/2024",
        " {}/{}/2023\xa0",
        '"{}/"{}/2023',
        "2023/{}/{}",
        "{}/{}/20233",
    ]

    def random_date():
        return rng.choice(templates).format(*rng.choices(date_parts, k=2))

    csv_bodies = (
        "\n".join(f"{random_date()},{random_date()},{random_date()}" for _ in range(4))
        for _ in range(300)
    )
    scan = CsvScan(
        make_files_df(
            spark, [("f", "a.csv", f"data,date,x\n{body}") for body in csv_bodies]
        )
    )
    month_first_df = infer_date_orders(scan).filter("date_order = 'month_first'")
    expected = month_first_df.select("id_arquivo", "column_name").collect()

    assert len(expected) > 50
    assert_rows(
        find_month_first_columns(scan).select("id_arquivo", explode("month_first")),
        expected,
    )


def test_typed_table_built_from_files_can_be_cleaned(spark):
    files = [
        (
            "a",
            "t.csv",
            "Cód. Tarifa;Valor;Data Início\n007;1;2024-1-2\n007;1;2024-1-2\n",
        ),
        ("b", "t.csv", "valor,CÓD. TARIFA,Cidade\n 2.5,NA,Itú\n"),
    ]
    typed_df = build_typed_table(make_files_df(spark, files))

    assert typed_df.dtypes[1:3] == [("cód._tarifa", "bigint"), ("valor", "double")]
    assert_rows(
        clean_feed(typed_df),
        [(1, 7, 1.0, "02/01/2024", ""), (3, None, 2.5, None, "ITU")],
    )


def test_type_inference_uses_hash_aggregate(spark, monkeypatch):
    files_df = make_files_df(
        spark, [("a", "t.csv", "b,a,c\n1,2,"), ("b", "t.csv", "d,a,b\nx,3,.5")]
    )
    records_df = CsvScan(files_df).records(with_header=True)
    plans = []
    original_collect = type(records_df).collect

    def spy_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(records_df), "collect", spy_collect)
    column_types = infer_column_types(records_df, lit("t"))["t"]

    assert list(column_types.items()) == list(
        zip("bacd", ["double", "bigint", "string", "string"])
    )
    assert re.search(r"\) (\w+Aggregate)\n", plans[0])[1] == "HashAggregate"


def test_partition_count_scales_with_stored_bytes(spark, folder, monkeypatch):
    make_files_df(spark, [("f", "a.csv", "v\n1")]).coalesce(1).write.parquet(folder)
    (part_file,) = Path(folder).glob("part-*")
    monkeypatch.setattr(csv_scan, "STORED_BYTES_PER_TASK", 4)

    repartitioned_df = csv_scan.spread(spark.read.parquet(folder))

    assert repartitioned_df.rdd.getNumPartitions() == part_file.stat().st_size // 4


def test_ingest_preserves_columns_with_edge_case_names(spark, folder):
    files = [("a", "T [1]%.csv", "id_arquivo,,a.`b\n+7,x, 1.\n"), ("a", "cut.csv", '"')]

    (typed_df,) = ingest_files(make_files_df(spark, files), folder).values()

    assert typed_df.columns[2:] == ["id_arquivo", "unnamed column", "a.`b"]
    assert_rows(typed_df, [(1, 1, 7, "x", 1.0)])
    assert_rows(
        spark.read.parquet(f"{folder}/failed_files/*").select("nome"), [("cut.csv",)]
    )


def test_export_overwrites_previous_export_and_round_trips(spark, folder):
    texts = [
        " a ",
        'q"q',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        'a\\"',
        "#x",
        "NA",
        "é",
        None,
    ]
    rows = list(enumerate(texts))
    write_export(make_df(spark, [(99, "earlier")], "n int, text string"), folder)
    write_export(make_df(spark, [*rows, (50, "")], "n int, text string"), folder)

    assert_rows(read_export(spark, folder, "n int, text string"), [*rows, (50, None)])
    assert [text for _, text in read_csv_parts(folder)[1]] == [*texts[:-1], "", ""]


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, folder):
    write_files(folder, {"notes.txt": "keep me"})
    with pytest.raises(FileExistsError):
        write_export(spark.range(1), folder)
    assert Path(folder, "notes.txt").exists()
