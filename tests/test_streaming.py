"""Tests for streaming jobs under mid-batch failures and out-of-order input.

The truncated file is synthetic test data.
"""

import os
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from gridmart.equivalent_sql import sql_of
from gridmart.plans.locations.dimension import parse_legacy_dimension
from gridmart.schema import CUSTOMERS, DELIVERY_DATE, INCIDENTS, POSITION, READINGS
from gridmart.sources.committed import _CommittedTable
from gridmart.sources.tables import read_feed, read_legacy_locations
from gridmart.streaming import consumption, files, incidents, reading_intake
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    make_raw_feed_df,
    settings,
    stop_at_call,
)

# Streaming job class -> (input feed, job whose SQL it must match, tables written per batch).
STREAMS = {
    reading_intake.ReadingCleaningJob: (
        READINGS,
        reading_intake.stream_clean_readings,
        1,
    ),
    reading_intake.ReadingValidationJob: (
        READINGS,
        reading_intake.stream_validate_readings,
        2,
    ),
    consumption.MonthlyConsumptionJob: (
        READINGS,
        consumption.stream_monthly_consumption,
        2,
    ),
    consumption.LatestReadingsJob: (READINGS, consumption.stream_latest_reading, 1),
    incidents.IncidentKeyingJob: (INCIDENTS, incidents.stream_incident_keys, 2),
    incidents.IncidentWindowsJob: (INCIDENTS, incidents.stream_incident_windows, 1),
}
JOBS_REQUIRING_CUSTOMERS = (
    reading_intake.ReadingValidationJob,
    consumption.MonthlyConsumptionJob,
)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_output_is_exactly_once_despite_failure_after_each_write(
    spark, odd_dir, folder, stream
):
    feed, job, n_tables = STREAMS[stream]
    customers_or_spark = (
        read_feed(spark, odd_dir, CUSTOMERS)
        if stream in JOBS_REQUIRING_CUSTOMERS
        else spark
    )
    feed_df = read_feed(spark, odd_dir, feed)
    in_first_batch = col(DELIVERY_DATE) > "2024-01-01"
    if stream is incidents.IncidentKeyingJob:
        stream(customers_or_spark, folder).store.adopt(
            parse_legacy_dimension(read_legacy_locations(spark, odd_dir))
        )
        in_first_batch = col(POSITION) < 2**34

    def run_stream():
        stream_df = spark.readStream.schema(feed.schema).parquet(f"{folder}/in")
        stream(customers_or_spark, folder).start(stream_df).awaitTermination()

    feed_df.filter(in_first_batch).write.parquet(f"{folder}/in")
    run_stream()
    feed_df.filter(~in_first_batch).write.parquet(f"{folder}/in", "append")
    for _ in range(n_tables):
        with stop_at_call(_CommittedTable, "_save", 1, after=True):
            run_stream()
    run_stream()
    feed_df.limit(0).write.parquet(f"{folder}/in", "append")
    run_stream()

    assert_matches_sql(
        stream(customers_or_spark, folder).result(), odd_dir, sql_of(job)
    )


def test_backfill_resumes_after_failure(spark, odd_dir, folder):
    incidents_df = read_feed(spark, odd_dir, INCIDENTS)
    with stop_at_call(incidents.IncidentWindowsJob, "write_batch", 2):
        incidents.IncidentWindowsJob(spark, folder).backfill(incidents_df)

    job = incidents.IncidentWindowsJob(spark, folder)
    assert_matches_sql(
        job.backfill(incidents_df), odd_dir, sql_of(incidents.stream_incident_windows)
    )
    assert list(job.windows.committed()) == [0, 1, 2]


def test_streaming_job_resumes_from_existing_output_dir(spark, odd_dir, folder):
    job = incidents.stream_incident_keys
    with stop_at_call(incidents.IncidentKeyingJob, "write_batch", 3):
        job(spark, odd_dir, folder)

    assert_matches_sql(job(spark, odd_dir, folder), odd_dir, sql_of(job))
    assert list(incidents.IncidentKeyingJob(spark, folder).keyed.committed()) == [
        0,
        1,
        2,
    ]


def run_micro_batch(job, batch_df):
    """Append the rows to the job's input directory and process them as the next micro-batch."""
    batch_df.write.parquet(f"{job.folder}/in", "append")
    stream_df = job.spark.readStream.schema(batch_df.schema).parquet(f"{job.folder}/in")
    job.start(stream_df).awaitTermination()


def test_latest_readings_job_uses_streaming_state_without_reading_table(spark, folder):
    customer_dates = [(1, "2024-01-05"), (2, "2024-01-05"), (3, "2024-01-05")]
    customer_dates += [(1, "2024-01-06"), (2, "2024-01-04"), (4, None)]
    readings_df = make_raw_feed_df(
        spark,
        READINGS,
        [(None, customer_id, day, "1", None) for customer_id, day in customer_dates],
    )
    job = consumption.LatestReadingsJob(spark, folder)
    with patch.object(job.latest, "read", wraps=job.latest.read) as read_spy:
        run_micro_batch(job, readings_df.filter("posicao <= 3"))
        run_micro_batch(job, readings_df.filter("posicao >= 3"))

    assert read_spy.call_count == 0
    assert_rows(job.latest.read(only=[1]).select("id_cliente"), [(1,)])
    assert_rows(job.result().select("id_cliente", "posicao"), [(1, 4), (2, 2), (3, 3)])


def test_micro_batch_reads_and_writes_only_affected_keys_until_compaction(
    spark, folder
):
    readings = [(n, n, "2024-01-05", "1", None) for n in range(500)]
    readings = make_raw_feed_df(
        spark, READINGS, readings + [(n, n, "2024-02-05", "2", None) for n in (7, 8)]
    )
    latest_job = consumption.LatestReadingsJob(spark, f"{folder}-latest")
    monthly_job = consumption.MonthlyConsumptionJob(
        make_raw_feed_df(spark, CUSTOMERS, []), folder
    )
    for job, table in (
        (latest_job, latest_job.latest),
        (monthly_job, monthly_job.ledger),
    ):
        table.compact_every = 2
        with settings(spark, LARGE_DATA_CONF):
            run_micro_batch(job, readings.filter("posicao <= 500"))
            run_micro_batch(job, readings.filter("posicao IN (1, 501)"))
            assert table.read(only=[1]).count() == 1
            assert (
                table.current(matching=readings.filter("posicao IN (1, 500)")).count()
                == 2
            )
            for _ in range(2):
                job.write_batch(job.transform(readings.filter("posicao = 502")), 2)
        assert list(table.batches()) == [2] and table.read().count() == 500

    assert_rows(
        monthly_job.result(), [(None, "2024-01", 498, 498), (None, "2024-02", 2, 4)]
    )
    assert_rows(
        latest_job.result().filter("consumo_kwh = 2").select("id_cliente"), [(7,), (8,)]
    )
