"""Slowly changing dimension (SCD Type 2) history and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from gridmart.functions.dates import to_month_index
from gridmart.operators.dedup import last_per_key
from gridmart.operators.joins import lookup_join, sparse_lookup_join
from gridmart.workspace import materialize

POSITIONS_PER_BLOCK = 20_000
RECENT_VERSIONS = 31


def build_change_history(
    df: DataFrame,
    key: str,
    order: str,
    tracked_cols: Sequence[str],
    date_col: str,
    block_size: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Build SCD Type 2 history: one ``version`` per run of a key's unchanged ``tracked_cols``.

    A version is valid from the ``date_col`` of its first row until that of the next version. To
    avoid a window over all rows of a key, runs are detected within blocks of the unique integer
    ``order`` and then merged using one summary row per block. ``date_col`` must not be null.
    """
    block_cols = [key, "block"]
    block_window = Window.partitionBy(*block_cols).orderBy(order)
    state = col("state")
    runs = (
        df.select(
            key,
            order,
            floor(col(order) / block_size).alias("block"),
            struct(*tracked_cols).alias("state"),
            col(date_col).alias("valid_from"),
        )
        .withColumn("starts", ~state.eqNullSafe(lag(state).over(block_window)))
        .filter("starts")
        .withColumns(
            {
                "run": row_number().over(block_window),
                "until": lead("valid_from").over(block_window),
            }
        )
    )
    is_continuation = col("continues") & (col("run") == 1)
    valid_to = coalesce("until", "next_change")
    return (
        runs.join(_resolve_block_boundaries(runs, key), block_cols)
        .filter(~is_continuation)
        .select(
            key,
            (col("run") + col("shift")).cast("int").alias("version"),
            "state.*",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _resolve_block_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute each block's run continuation flag, version offset and next change date."""
    asc_window = Window.partitionBy(key).orderBy("block")
    desc_window = Window.partitionBy(key).orderBy(desc("block"))
    continues_run = col("continues")
    first_change = when(continues_run, col("first.until")).otherwise(
        col("first.valid_from")
    )
    cumulative_versions = F.sum(col("n_runs") - continues_run.cast("int")).over(
        asc_window
    )
    return (
        runs.groupBy(key, "block")
        .agg(
            min_by(struct("state", "valid_from", "until"), "run").alias("first"),
            max_by("state", "run").alias("last_state"),
            count("*").alias("n_runs"),
        )
        .withColumn(
            "continues",
            col("first.state").eqNullSafe(lag("last_state").over(asc_window)),
        )
        .select(
            key,
            "block",
            continues_run,
            (cumulative_versions - col("n_runs")).alias("shift"),
            last(first_change, ignorenulls=True)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_change"),
        )
    )


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    *,
    fact_day: str,
    known_from: str,
    order: str,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to the version of its key with the highest ``order`` as of ``fact_day``.

    Joining facts to all versions of their key would be quadratic for hot keys. Instead, only the
    latest ``RECENT_VERSIONS`` are joined by key, in one shuffle of the facts. Older versions are
    joined by key and month, which matches at most 31 versions.
    """
    value_cols = [name for name in versions.columns if name not in (key, known_from)]
    date_window = Window.partitionBy(key).orderBy(known_from)
    periods = materialize(
        last_per_key(versions.dropna(subset=key), [key, known_from], order)
        .withColumn("_highest", F.max(order).over(date_window))
        .filter(col(order) == col("_highest"))
        .select(
            key,
            struct(*value_cols).alias("_version"),
            col(known_from).alias("_first"),
            (lead(known_from).over(date_window) - 1).alias("_last"),
            lead(known_from, RECENT_VERSIONS)
            .over(date_window)
            .isNull()
            .alias("_is_recent"),
        )
    )
    as_of_date = col(fact_day)
    start_date = col("_first")
    end_date = col("_last")
    is_effective = as_of_date.between(start_date, coalesce(end_date, as_of_date))
    recent_periods = periods.filter("_is_recent")
    older_periods = periods.filter("NOT _is_recent")

    joined, version = facts, col("_version")
    if not older_periods.isEmpty():
        months = explode(sequence(to_month_index(start_date), to_month_index(end_date)))
        joined = sparse_lookup_join(
            facts.withColumn("_month", to_month_index(as_of_date)),
            materialize(older_periods.withColumn("_month", months)),
            [key, "_month"],
            spread_by=spread_by,
            where=is_effective,
        ).select(*facts.columns, version.alias("_earlier"))
        version = coalesce(version, "_earlier")
    source = facts if key_source is None else key_source
    joined = lookup_join(
        joined,
        recent_periods,
        [key],
        spread_by=spread_by,
        key_source=source,
        where=is_effective,
    )
    return joined.select(
        *facts.columns, *(version[name].alias(name) for name in value_cols)
    )
