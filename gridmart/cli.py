"""Clean, load and report on an electricity distributor's feeds."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from argparse import Namespace as Arguments
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridmart.jobs import discover_jobs, takes_output_dir
from gridmart.plans.landing.file_cleaning import DATE_ORDERS
from gridmart.plans.landing.folder_run import FinishedRun, transform_folders
from gridmart.plans.warehouse.bulk_load import load_files
from gridmart.plans.warehouse.landing_load import load_exports, load_run
from gridmart.plans.warehouse.manifest import import_folders
from gridmart.schema import FILE_ID
from gridmart.session import build_session
from gridmart.sources.catalog import Namespace
from gridmart.sources.committed import write_version
from gridmart.sources.folders import read_folders

# A JVM launched by this CLI runs all tasks locally, so Spark's default of 1 GiB is not enough.
LAUNCH_SETTINGS = {"spark.driver.memory": "8g"}


def _create_session(arguments: Arguments) -> SparkSession:
    return build_session(settings=LAUNCH_SETTINGS | dict(arguments.conf))


def _parse_conf(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _print_summary(report: DataFrame, status_column: str, success_status: str) -> int:
    """Print counts by status and the first failed files; return exit code 1 if any failed."""
    report.groupBy(status_column).count().orderBy(status_column).show()
    failures = report.filter(col(status_column) != success_status)
    if failures.isEmpty():
        return 0
    failures.show(truncate=False)
    return 1


def _run_transform(arguments: Arguments) -> int:
    report = transform_folders(
        _create_session(arguments),
        arguments.folders,
        arguments.output,
        run_id=arguments.resume,
        keep_keys=arguments.keep_keys,
        legacy_keys=arguments.legacy_keys,
        date_order=arguments.date_order,
    )
    return _print_summary(
        report.select("pasta", "nome", "status", "error"), "status", "ok"
    )


def _load(arguments: Arguments) -> int:
    spark = _create_session(arguments)
    namespace = Namespace(spark, arguments.warehouse, arguments.namespace)
    if arguments.exports:
        return _print_summary(
            load_exports(arguments.exports, namespace), "verdict", "loaded"
        )
    if arguments.run_output:
        run = FinishedRun(spark, arguments.run_output)
        files = run.report
        load_results = load_run(run, namespace)
    else:
        files = read_folders(spark, arguments.folders)
        load_results = load_files(files, namespace)
    report = load_results.join(files.select(FILE_ID, "pasta"), FILE_ID, "left")
    return _print_summary(report, "verdict", "loaded")


def _run_import(arguments: Arguments) -> int:
    staging_dir = f"{arguments.warehouse}/staging"
    namespace = Namespace(_create_session(arguments), staging_dir, arguments.namespace)
    return _print_summary(
        import_folders(arguments.folders, namespace), "status", "imported"
    )


def _run_job(arguments: Arguments) -> int:
    job = discover_jobs()[arguments.job]
    options = {"output_dir": arguments.output} if takes_output_dir(job) else {}
    result = job(_create_session(arguments), arguments.data, **options)
    write_version(result, f"{arguments.output}/results/{arguments.job}").show()
    return 0


def _list_jobs(_: Arguments) -> int:
    for name, job in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridmart", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_conf,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    transform_cmd = commands.add_parser(
        "transform", help="clean and key folders of raw CSV files"
    )
    transform_cmd.add_argument("folders", nargs="+")
    transform_cmd.add_argument(
        "--output", required=True, help="folder for files, dimension and log"
    )
    transform_cmd.add_argument(
        "--resume", metavar="RUN_ID", help="take up a run that stopped"
    )
    transform_cmd.add_argument(
        "--keep-keys",
        action="store_true",
        help="extend the stored dimension, do not rebuild it",
    )
    transform_cmd.add_argument(
        "--legacy-keys",
        action="store_true",
        help="leave added places' state suffix unpadded",
    )
    transform_cmd.add_argument(
        "--date-order",
        choices=DATE_ORDERS,
        default=DATE_ORDERS[0],
        help="how to read 03/04/2023",
    )
    transform_cmd.set_defaults(command=_run_transform)

    load_cmd = commands.add_parser(
        "load", help="check cleaned files and load them into typed tables"
    )
    source = load_cmd.add_mutually_exclusive_group(required=True)
    source.add_argument("folders", nargs="*", default=[])
    source.add_argument(
        "--run-output", help="load what 'transform' wrote to this folder"
    )
    source.add_argument(
        "--exports", help="load what the clean_ jobs wrote to this folder"
    )
    load_cmd.set_defaults(command=_load)

    import_cmd = commands.add_parser(
        "import", help="append published files to staging tables as text"
    )
    import_cmd.add_argument("folders", nargs="+")
    import_cmd.set_defaults(command=_run_import)
    for command in (load_cmd, import_cmd):
        command.add_argument(
            "--warehouse", required=True, help="folder that holds the tables"
        )
        command.add_argument("--namespace", help="catalog schema of the tables")

    run_cmd = commands.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="job")
    run_cmd.add_argument("data")
    run_cmd.add_argument(
        "--output", required=True, help="folder for what it writes and its result"
    )
    run_cmd.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridmart").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments)
    except FileNotFoundError as error:
        parser.error(str(error))
