"""Tests for the physical plan properties that determine job scalability."""

import re

from gridmart.jobs import discover_jobs, takes_output_dir
from gridmart.plans.reports.consumption import monthly_consumption, top_consumers
from gridmart.plans.reports.customers import reading_gaps
from tests.support import get_physical_plan, parametrize_runs

UNSCALABLE_OPERATORS_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


@parametrize_runs(discover_jobs().values(), ["odd"])
def test_job_plans_avoid_cross_joins_python_udfs_and_global_windows(job, run):
    assert len(run.plans) > 1 or not takes_output_dir(job)
    for plan in run.plans:
        assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plan)
        assert not re.search(
            r"windowspecdefinition\((specifiedwindowframe|\S+ (A|DE)SC)", plan
        )


def test_reports_prune_unused_columns(spark, odd_dir):
    plan = get_physical_plan(reading_gaps(spark, odd_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "posicao",
        "id_medicao",
        "id_cliente",
        "data_medicao",
    ]


def test_readings_are_parsed_once_and_partially_aggregated_before_first_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(monthly_consumption(spark, odd_dir))

    assert plan.count("RLIKE(data_medicao") == 1
    assert re.search(
        r"HashAggregate\n.*\nKeys \[1\]: \[id_medicao.*\n.*partial_max_by", plan
    )


def test_top_consumers_uses_partial_window_group_limit(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_consumers(spark, odd_dir)
    )
