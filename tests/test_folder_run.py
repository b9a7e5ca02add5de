"""Tests for FolderRun failure recovery and edge cases, and for the CLI that wraps it.

All files, including the malformed one, are synthetic.
"""

from pathlib import Path

import pytest

from gridmart import cli
from gridmart.plans.landing.file_cleaning import CleanedFiles
from gridmart.plans.landing.folder_run import FolderRun
from tests.support import (
    assert_rows,
    make_files_df,
    read_csv_parts,
    stop_at_call,
    write_files,
)

LANDING_FILES = {
    "Clientes.csv": (
        "ID Cliente;Nome Cliente;Cidade;Estado;Tipo Cliente;Data Adesao\n"
        "1;Dr. Zé;Itú;sp;Moradia;2020-01-02\n"
    ).encode("latin-1"),
    "medicoes_energia.csv": (
        "id_medicao,id_cliente,data_medicao,consumo_kwh,tipo_medicao\n"
        "9,1,2024-01-31,1.005,Telemetria\n"
        "9,1,2024-01-31,1.005,Telemetria\n"
    ),
    "ocorrencias_tecnicas.csv": (
        "id_ocorrencia|data_ocorrencia|cidade|estado|tipo_ocorrencia|tempo_reparo_h\n"
        "5|ontem|Una|BA|Queda|2\n"
    ),
    "perdas_energia.csv": (
        "id_perda,data_perda,estado,perda_tecnica_kwh,perda_nao_tecnica_kwh\n7,2024-03-01,ba,1,2\n"
    ),
}
REPORT_COLUMNS = (
    "feed",
    "rows_read",
    "rows_written",
    "dates_blanked",
    "places_added",
    "keyed",
)
EXPECTED_REPORT_ROWS = [
    ("clientes", 1, 1, 0, 1, True),
    ("medicoes_energia", 2, 1, 0, 0, False),
    ("ocorrencias_tecnicas", 1, 1, 1, 1, True),
    ("perdas_energia", 1, 1, 0, 0, True),
]


def output(folder, stem):
    return Path(folder, "files", "pasta=in", f"nome={stem}_tratado.csv")


@pytest.mark.parametrize(
    "owner, method", [(CleanedFiles, "write"), (FolderRun, "_log_outcomes")]
)
def test_run_resumes_after_failure_in_incidents_feed(spark, folder, owner, method):
    files_df = make_files_df(spark, [("in", *file) for file in LANDING_FILES.items()])
    FolderRun(files_df, folder, "nightly").run(through="clientes")
    customer_parts = set(output(folder, "Clientes").iterdir())
    with stop_at_call(owner, method, 1):
        FolderRun(files_df, folder, "nightly").run()

    report_df = FolderRun(files_df, folder, "nightly").run()

    assert_rows(report_df.select(*REPORT_COLUMNS), EXPECTED_REPORT_ROWS)
    assert report_df.filter("started_at IS NULL OR NOT seconds > 0").isEmpty()
    assert set(output(folder, "Clientes").iterdir()) == customer_parts
    _, incidents = read_csv_parts(output(folder, "ocorrencias_tecnicas"))
    assert incidents == [["5", "", "UNA", "BA", "Queda", "2", "2", "2", "202"]]
    assert_rows(
        FolderRun(files_df, folder, "nightly").run().select(*REPORT_COLUMNS),
        EXPECTED_REPORT_ROWS,
    )


@pytest.mark.parametrize(
    "options, keys",
    [
        ({"run_id": "first"}, [("ITU", 1), ("ABA", 2)]),
        ({"keep_keys": True}, [("ITU", 1), ("ABA", 2)]),
        ({}, [("ITU", 2), ("ABA", 1)]),
    ],
)
def test_late_customer_file_reassigns_keys_only_on_new_full_run(
    spark, folder, options, keys
):
    initial_file = ("in", "clientes.csv", "cidade,estado\nItu,SP")
    late_content = "cidade,estado\nAba,SP"
    FolderRun(make_files_df(spark, [initial_file]), folder, "first").run()

    second_run = FolderRun(
        make_files_df(spark, [("a", "clientes.csv", late_content), initial_file]),
        folder,
        **options,
    )
    assert second_run.run().count() == 2
    assert_rows(second_run.store.members().select("cidade", "id_cidade"), keys)


def test_facts_have_no_location_keys_when_customer_locations_are_missing(spark, folder):
    landing_files = LANDING_FILES | {"Clientes.csv": "id_cliente,cidade\n1,Itu"}

    report_df = FolderRun(
        make_files_df(spark, [("in", *file) for file in landing_files.items()]), folder
    ).run()

    assert_rows(
        report_df.select("status", "places_added", "keyed"), [("ok", 0, False)] * 4
    )
    assert read_csv_parts(output(folder, "perdas_energia"))[1] == [
        ["7", "01/03/2024", "BA", "1", "2"]
    ]


def test_run_supports_month_first_date_order(spark, folder):
    files_df = make_files_df(
        spark, [("in", "a.csv", "n,data\n1,03/04/2023\n2,25/04/2023\n3,2023-4-3")]
    )
    FolderRun(files_df, folder, date_order="month_first").run()

    assert read_csv_parts(output(folder, "a"))[1] == [
        ["1", "04/03/2023"],
        ["2", ""],
        ["3", "03/04/2023"],
    ]


def test_files_with_same_stem_get_separate_outputs(spark, folder):
    FolderRun(
        make_files_df(spark, [("in", "a.csv", "x\n1"), ("in", "a.CSV", "y\n2")]), folder
    ).run()

    assert read_csv_parts(output(folder, "a")) == (["x"], [["1"]])
    assert read_csv_parts(output(folder, "a_2")) == (["y"], [["2"]])


def test_cli_loads_raw_files_into_star_schema(spark, tmp_path, folder, capsys):
    write_files(tmp_path / "in", LANDING_FILES | {"broken.csv": 'a\n"cut'})

    assert cli.main(["transform", f"{tmp_path}/in", "--output", folder]) == 1
    assert "unclosed quote" in capsys.readouterr().out
    target_args = ["--warehouse", f"{tmp_path}/warehouse", "--namespace", "star"]
    assert cli.main(["load", "--run-output", folder, *target_args]) == 0

    joined_df = spark.sql(
        "SELECT nome_cliente, id_localidade, string(consumo_kwh) FROM star.medicoes_energia "
        "JOIN star.clientes USING (id_cliente) JOIN star.dim_localidade USING (id_cidade_estado)"
    )
    assert_rows(joined_df, [("Ze", 2, "1.01")])


def test_cli_fails_on_missing_input_folder(spark, folder, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["transform", f"{folder}/nowhere", "--output", folder])
    assert "There is no folder" in capsys.readouterr().err


def test_cli_lists_and_runs_jobs(spark, odd_dir, folder, capsys):
    assert cli.main(["jobs"]) == 0
    assert "clean_incidents" in capsys.readouterr().out
    assert cli.main(["run", "clean_readings", odd_dir, "--output", folder]) == 0

    _, csv_records = read_csv_parts(f"{folder}/medicoes_energia_tratado")
    assert spark.read.parquet(f"{folder}/results/clean_readings/*").count() == len(
        csv_records
    )
