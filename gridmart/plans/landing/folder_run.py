"""The landing pipeline: clean each CSV file, add location keys, write it, and log the outcome."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    size,
    struct,
    timestamp_seconds,
    when,
)

from gridmart.concurrency import run_concurrently
from gridmart.functions.numbers import parse_integer
from gridmart.functions.text import null_to_empty
from gridmart.operators.joins import lookup_join, union_all
from gridmart.plans.landing.file_cleaning import (
    STEPS,
    CleanedFiles,
    outputs_root,
    step_for_feed,
)
from gridmart.plans.locations.dimension import LocationStore
from gridmart.schema import (
    CUSTOMERS,
    FILE_ID,
    INCIDENTS,
    LOCATION_KEYS,
    LOSSES,
    LOCATION_COLUMNS,
    WHOLE_FILE_ID,
    Feed,
)
from gridmart.sources.committed import BatchedTable
from gridmart.sources.csv_format import CLEANED_FORMAT
from gridmart.sources.csv_outputs import read_csv_outputs
from gridmart.sources.csv_scan import (
    CsvScan,
    filter_csv_files,
    feed_name,
    field_value,
    read_landed_csv_files,
)
from gridmart.sources.folders import read_folders
from gridmart.workspace import resolve_job_folder

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "id_arquivo bigint, feed string, status string, rows_read bigint, rows_written bigint, "
    "dates_blanked bigint, places_added bigint, error string, "
    "pasta string, nome string, output string, keyed boolean, dimension_version int, "
    "run_id string, started_at timestamp, seconds double"
)
RUN_OUTCOME_COLUMNS = (
    FILE_ID,
    "feed",
    "status",
    "rows_read",
    "rows_written",
    "dates_blanked",
    "places_added",
    "error",
)


def _open_run_log(spark: SparkSession, output_dir: str) -> BatchedTable:
    return BatchedTable(spark, f"{output_dir}/run_log", RUN_LOG_SCHEMA)


def _has_columns(*names: str) -> Column:
    return size(array_intersect("names", lit(list(names)))) == len(names)


def _attach_location_keys(
    batch: CleanedFiles, feed: Feed, keys: DataFrame, on: Sequence[str]
) -> CleanedFiles:
    """Join ``keys`` to the feed's files that have the ``on`` columns, replacing existing keys."""
    needs_keys = (col("feed") == feed.name) & _has_columns(*on)
    key_columns = [name for name in keys.columns if name not in on]
    records = batch.records.withColumns({name: field_value(name) for name in on})
    records = lookup_join(records, keys, on, spread_by=[FILE_ID, "record_no"])
    non_key_values = F.filter(
        "values", lambda _, index: ~get("names", index).isin(key_columns)
    )
    values = concat(non_key_values, array(*key_columns).cast("array<string>"))
    names = concat(array_except("names", lit(key_columns)), lit(key_columns))
    return CleanedFiles(
        batch.files.withColumns(
            {
                "keyed": needs_keys,
                "names": when(needs_keys, names).otherwise(col("names")),
            }
        ),
        records.withColumn("values", when(needs_keys, values).otherwise(col("values"))),
    )


class FolderRun:
    """A pipeline run over a DataFrame of files, resumable by ``run_id``.

    Customer files build the location dimension, incident files extend it, and loss files and all
    others come last. All files are processed in the same Spark jobs. The run commits the dimension,
    then the outputs, then the run log entries, so a logged file is complete and any other file can
    safely be reprocessed.

    Args:
        keep_keys: Extend an existing dimension with customer files too, so old outputs stay valid.
        legacy_keys: Passed to ``LocationStore``.
        date_order: One of the ``DATE_ORDERS``.
    """

    def __init__(
        self,
        files: DataFrame,
        output_dir: str,
        run_id: str | None = None,
        *,
        keep_keys: bool = False,
        legacy_keys: bool = False,
        date_order: str = "day_first",
    ):
        self.spark = files.sparkSession
        self.files = filter_csv_files(files)
        self.output_dir = output_dir
        self.run_id = run_id or uuid.uuid4().hex
        self.keep_keys = keep_keys
        self.date_order = date_order
        self.store = LocationStore(self.spark, output_dir, legacy_keys=legacy_keys)
        self.run_log = _open_run_log(self.spark, output_dir)

    def run(self, through: str = STEPS[-1]) -> DataFrame:
        """Process pending files up to and including step ``through``, and return the ``report``."""
        started_at = time.time()
        log.info("Starting folder run %s", self.run_id)
        steps = STEPS[: STEPS.index(through) + 1]
        selected_files = self.files.filter(step_for_feed(feed_name()).isin(*steps))
        scan = CsvScan(
            selected_files.join(self.report(), ["pasta", "nome"], "left_anti")
        )
        has_location_columns = _has_columns(*LOCATION_COLUMNS)
        scan.fail_where(
            (feed_name() == INCIDENTS.name) & ~has_location_columns,
            "no cidade or no estado column",
        )
        cleaned = CleanedFiles.of(scan, self.date_order)
        any_has_locations = bool_or(col("error").isNull() & has_location_columns)
        has_locations_by_step = dict(
            cleaned.files.groupBy("step").agg(any_has_locations).collect()
        )
        if not (has_locations_by_step or self.report().isEmpty()):
            return self.report()
        for step in filter(has_locations_by_step.get, STEPS[:-1]):
            self._merge_places(
                step, cleaned.of_step(step).records.filter(has_location_columns)
            )
        batches = [self._keyed(step, cleaned.of_step(step)) for step in steps]
        files = union_all(batch.files for batch in batches)
        enriched = CleanedFiles(files, union_all(batch.records for batch in batches))
        export_tasks = [self.store.export] if self.store.exists() else []
        run_concurrently(
            self.spark, [partial(enriched.write, self.output_dir), *export_tasks]
        )
        self._log_outcomes(files, started_at)
        return self.report()

    def report(self) -> DataFrame:
        """Return this run's log entries, one per processed file."""
        return self.run_log.read().filter(col("run_id") == self.run_id)

    def _merge_places(self, step: str, records: DataFrame) -> None:
        first_seen = F.min(struct(FILE_ID, "record_no"))
        locations = records.groupBy(
            *(field_value(name).alias(name) for name in LOCATION_COLUMNS)
        ).agg(first_seen.alias("first_seen"), self._source(first_seen[FILE_ID]))
        if step == CUSTOMERS.name and self._may_renumber():
            self.store.rebuild(locations)
        elif self.store.exists():
            self.store.extend(locations)

    def _may_renumber(self) -> bool:
        """Return whether the dimension's surrogate keys may be reassigned.

        False if ``keep_keys`` applies or this run has already written keys, as when a new customer
        file arrives before a restart.
        """
        if self.keep_keys and self.store.exists():
            return False
        return self.report().filter("keyed").isEmpty()

    def _keyed(self, step: str, batch: CleanedFiles) -> CleanedFiles:
        if not self.store.exists():
            log.warning(
                "There is no location dimension: %s files are written without keys",
                step,
            )
            return CleanedFiles(
                batch.files.withColumn("keyed", lit(False)), batch.records
            )
        if step == CUSTOMERS.name:
            padded_keys = self.store.with_padded_keys(self.store.place_keys())
            return _attach_location_keys(
                batch, CUSTOMERS, padded_keys, LOCATION_COLUMNS
            )
        if step == INCIDENTS.name:
            return _attach_location_keys(
                batch, INCIDENTS, self.store.place_keys(), LOCATION_COLUMNS
            )
        return _attach_location_keys(batch, LOSSES, self.store.state_keys(), ["estado"])

    def _source(self, file_id: Column) -> Column:
        return concat_ws("/", lit(self.run_id), file_id).alias("source")

    def _log_outcomes(self, files: DataFrame, started_at: float) -> None:
        added_counts = (
            self.store.members().groupBy("source").agg(count("*").alias("places_added"))
        )
        succeeded = col("error").isNull()
        count_columns = ("rows_read", "rows_written", "dates_blanked", "places_added")
        outcome_columns = {
            **{name: when(succeeded, coalesce(name, lit(0))) for name in count_columns},
            "status": when(succeeded, "ok").otherwise("failed"),
            "keyed": succeeded & col("keyed"),
            "dimension_version": lit(self.store.version()).cast("int"),
            "run_id": lit(self.run_id),
            "started_at": timestamp_seconds(lit(started_at)),
            "seconds": lit(time.time() - started_at),
        }
        self.run_log.append(
            files.withColumnRenamed("n_records", "rows_read")
            .select("*", self._source(col(FILE_ID)))
            .join(added_counts, "source", "left")
            .withColumns(outcome_columns)
        )


class FinishedRun:
    """The report and committed outputs of the latest run in an output folder.

    The folder may still contain stale outputs from earlier runs, with keys that a rebuild has since
    reassigned. Raises an error if there is no finished run or the dimension changed after the run.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        run_log = _open_run_log(spark, output_dir)
        if not (batches := run_log.batches()):
            raise FileNotFoundError(f"There is no finished run in {output_dir}")
        latest_entry = (
            run_log.read(only=[max(batches)])
            .select("run_id", "dimension_version")
            .first()
        )
        run_id, version = latest_entry or (None, None)
        if latest_entry and version != LocationStore(spark, output_dir).version():
            raise RuntimeError(
                f"The dimension in {output_dir} has changed since run {run_id}"
            )
        self.output_dir = output_dir
        self.has_dimension = version is not None
        self.report = run_log.read().filter(col("run_id") == run_id)

    def outputs(self) -> DataFrame:
        """Read the output parts of successful files, with each source file's id and ``feed``."""
        successful_files = self.report.filter(col("status") == "ok").select(
            col(FILE_ID).alias(WHOLE_FILE_ID),
            "pasta",
            col("nome").alias("landed_as"),
            col("output").alias("nome"),
            "feed",
        )
        return read_csv_outputs(successful_files, outputs_root(self.output_dir))


def count_written_rows_by_location(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the customer and incident output rows for each location in the dimension."""
    outputs = FinishedRun(spark, output_dir).outputs()
    outputs = outputs.filter(col("feed").isin(CUSTOMERS.name, INCIDENTS.name))
    # Null and empty states are indistinguishable in CSV, but their surrogate keys differ.
    join_key = struct(
        *(null_to_empty(col(n)).alias(n) for n in LOCATION_COLUMNS), *LOCATION_KEYS
    )
    counts = (
        CsvScan(outputs, CLEANED_FORMAT)
        .records()
        .withColumns({name: field_value(name) for name in LOCATION_COLUMNS})
        .withColumns({name: parse_integer(field_value(name)) for name in LOCATION_KEYS})
        .groupBy(join_key.alias("written"))
        .agg(
            count_if(col("feed") == CUSTOMERS.name).alias("customer_rows"),
            count_if(col("feed") == INCIDENTS.name).alias("incident_rows"),
        )
    )
    members = (
        LocationStore(spark, output_dir).place_keys().withColumn("written", join_key)
    )
    member_counts = members.join(counts, "written", "left").drop("written")
    return member_counts.fillna(0, ["customer_rows", "incident_rows"])


def transform_folders(
    spark: SparkSession, input_dirs: Sequence[str], output_dir: str, **options
) -> DataFrame:
    """Execute a ``FolderRun`` with ``options`` on filesystem directories and return its report."""
    return FolderRun(read_folders(spark, input_dirs), output_dir, **options).run()


def transform_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each landed CSV file, add location keys, write it, and report the outcome."""
    run = FolderRun(
        read_landed_csv_files(spark, data_dir), resolve_job_folder(spark, output_dir)
    )
    return run.run().select(*RUN_OUTCOME_COLUMNS)


def resume_folder_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: stop a run after the customer step, resume it, and reconcile its outputs."""
    files = read_landed_csv_files(spark, data_dir)
    job_dir = resolve_job_folder(spark, output_dir)
    partial_run = FolderRun(files, job_dir)
    partial_run.run(through=CUSTOMERS.name)
    FolderRun(files, job_dir, partial_run.run_id).run()
    return count_written_rows_by_location(spark, job_dir)
