"""Monthly loss forecasts per state, using a multiplicative trend and seasonality model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    median,
    percentile_approx,
    pmod,
    sequence,
    try_divide,
    var_pop,
)

from gridmart.functions.dates import format_month_index, to_month_index
from gridmart.plans.reports.losses import state_month_losses
from gridmart.schema import LOSSES
from gridmart.sources.tables import read_feed
from gridmart.workspace import checkpoint

FIRST_FORECAST_MONTH = date(2024, 7, 1)
TRAINING_MONTHS = 30
MIN_REPORTED_MONTHS = 24
HORIZON_MONTHS = 6

# Prior scale of a state's annual growth; estimates noisier than this are shrunk towards 0.
PRIOR_GROWTH = 0.03


def _detrend(history: DataFrame) -> DataFrame:
    """Add monthly ``growth`` and detrended log losses (``size``) for states with enough history.

    Monthly totals are scaled to the state's median report count, so a missing report is not
    mistaken for a decline. Growth is estimated from year-over-year changes, which are unaffected
    by seasonality.
    """
    state_window = Window.partitionBy("estado")
    step = col("step")
    log_loss = col("size")
    adjusted_kwh = (
        col("total_kwh") / col("n_reports") * median("n_reports").over(state_window)
    )
    prior_year_log_loss = F.max(log_loss).over(
        state_window.orderBy(step).rangeBetween(-12, -12)
    )
    sampling_variance = try_divide(
        var_pop("change").over(state_window), count("change").over(state_window)
    )
    annual_growth = (
        median("change").over(state_window)
        * PRIOR_GROWTH**2
        / (PRIOR_GROWTH**2 + sampling_variance)
    )
    return (
        history.withColumn("n_months", count("*").over(state_window))
        .filter(col("n_months") >= MIN_REPORTED_MONTHS)
        .withColumn("size", log1p(greatest(adjusted_kwh, lit(0.0))))
        .withColumn("change", log_loss - prior_year_log_loss)
        .withColumn("growth", coalesce(annual_growth / 12, lit(0.0)))
        .withColumn("size", log_loss - col("growth") * step)
    )


def compute_loss_forecasts(
    losses: DataFrame, first_month: date = FIRST_FORECAST_MONTH
) -> DataFrame:
    """Forecast monthly losses from ``first_month`` for states with enough prior history.

    Level and growth are estimated per state. Seasonal effects are pooled across states, since each
    state has only two or three observations per calendar month.
    """
    origin = to_month_index(lit(first_month.isoformat()).cast("date"))
    step = col("step")
    season = pmod(step, lit(12)).alias("season")
    totals = checkpoint(
        state_month_losses(losses).withColumn("step", col("month") - origin)
    )
    deviation = col("size") - median("size").over(Window.partitionBy("estado"))
    history = _detrend(totals.filter(step.between(-TRAINING_MONTHS, -1)))
    history = checkpoint(history.select("*", season, deviation.alias("deviation")))
    seasonal_effects = history.groupBy("season").agg(
        percentile_approx("deviation", 0.5).alias("effect")
    )
    forecast = expm1(col("level") + col("growth") * step + coalesce("effect", lit(0.0)))
    return (
        history.join(broadcast(seasonal_effects), "season")
        .groupBy("estado", "growth")
        .agg(median(col("size") - col("effect")).alias("level"))
        .withColumn("step", explode(sequence(lit(0), lit(HORIZON_MONTHS - 1))))
        .select("*", season)
        .join(broadcast(seasonal_effects), "season", "left")
        .join(totals, ["estado", "step"], "left")
        .select(
            "estado",
            format_month_index(origin + step).alias("ano_mes"),
            col("total_kwh").alias("actual_kwh"),
            greatest(forecast, lit(0.0)).alias("forecast_kwh"),
        )
    )


def forecast_state_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's losses six months ahead, with actuals for comparison."""
    return compute_loss_forecasts(read_feed(spark, data_dir, LOSSES))
