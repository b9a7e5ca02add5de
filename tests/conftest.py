import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from gridmart.jobs import takes_output_dir
from gridmart.session import build_session
from gridmart.workspace import checkpoint
from tests.odd_data import write_data_folder
from tests.support import LARGE_DATA_CONF, PLANS_OF, get_physical_plan, stored_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # Test runs are too short to benefit from the JVM's optimizing compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def datasets(spark, data_root, odd_dir, tmp_path_factory):
    """Map each dataset name to its Spark session and data directory.

    The edge-case dataset uses the large-data config and a time zone that skipped a calendar day.
    """
    edge_case_session = spark.newSession()
    for name, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }.items():
        edge_case_session.conf.set(name, value)
    return {
        "sample": (spark, f"{data_root}/sf0.01"),
        "large sample": (spark, f"{data_root}/sf0.1"),
        "odd": (edge_case_session, odd_dir),
        "empty": (
            spark,
            write_data_folder(tmp_path_factory.mktemp("empty"), empty=True),
        ),
    }


class Run(NamedTuple):
    result: DataFrame
    data_dir: str
    output_dir: str
    # Physical plans for the result and for every write the job performed.
    plans: list[str]


@pytest.fixture(scope="session")
def all_runs(request, datasets, tmp_path_factory):
    """Run the jobs required by the selected tests and return futures keyed by (job, dataset).

    Jobs run concurrently because they spend most of their time waiting on small datasets.
    """

    def run_job(job, dataset, output_dir):
        session, data_dir = datasets[dataset]
        options = {"output_dir": output_dir} if takes_output_dir(job) else {}
        session.sparkContext.setLocalProperty(
            PLANS_OF, output_dir if dataset == "odd" else None
        )
        result = job(session, data_dir, **options)
        job_plans = [*plans[output_dir], get_physical_plan(result)]
        return Run(checkpoint(result.select("*")), data_dir, output_dir, job_plans)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "run" in item.fixturenames
    ]
    run_keys = dict.fromkeys((case["job"], case["dataset"]) for case in cases)
    output_dirs = {key: str(tmp_path_factory.mktemp("job")) for key in run_keys}
    with stored_plans() as plans, ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(run_job, *key, path) for key, path in output_dirs.items()
        }


@pytest.fixture
def run(all_runs, job, dataset):
    """Return the completed run for the job and dataset selected by ``parametrize_runs``."""
    return all_runs[job, dataset].result()
