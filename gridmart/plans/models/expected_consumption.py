"""Expected consumption model for imputing missing amounts and detecting energy shortfalls.

Log consumption is modeled as a customer level plus a seasonal baseline for the customer's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    trunc,
    try_divide,
    when,
)

from gridmart.functions.dates import to_month_index
from gridmart.functions.numbers import safe_divide
from gridmart.operators.joins import lookup_join
from gridmart.operators.numbering import with_row_number
from gridmart.plans.feeds import get_latest_records, get_customer_attributes
from gridmart.plans.reports.consumption import aggregate_customer_months
from gridmart.plans.reports.losses import state_month_losses
from gridmart.schema import CUSTOMERS, LOSSES, READINGS
from gridmart.sources.tables import read_feeds
from gridmart.workspace import checkpoint, materialize

HOLDOUT_MONTH = "2024-12-01"
NEARBY_MONTHS = 6

# A month is flagged as low when consumption is below this fraction of the expected value.
LOW_CONSUMPTION_RATIO = 0.6

# A score supported by this many months of evidence gets half weight.
SMOOTHING_MONTHS = 3


def _log_amount(amount: Column) -> Column:
    return when(amount > 0, log(amount))


def _with_seasonal_baseline(monthly_df: DataFrame) -> DataFrame:
    """Add ``typical``, the mean log consumption (``size``) per customer type and calendar month."""
    monthly_df = checkpoint(monthly_df.withColumn("season", col("month") % 12))
    join_keys = ["tipo_cliente", "season"]
    baselines = materialize(
        monthly_df.groupBy(*join_keys).agg(avg("size").alias("typical"))
    )
    return lookup_join(monthly_df, baselines, join_keys, spread_by=[CUSTOMERS.id])


def impute_amounts(
    readings: DataFrame, customers: DataFrame, holdout_month: str = HOLDOUT_MONTH
) -> DataFrame:
    """Impute missing amounts and, for evaluation, all amounts in ``holdout_month``.

    Amounts from that month onward are excluded from training. A customer's level is estimated from
    nearby months, falling back to their full history and then to the baseline for their type.
    """
    reading_date = col(READINGS.date)
    amount = col("consumo_kwh")
    needs_estimate = amount.isNull() | (trunc(reading_date, "month") == holdout_month)
    facts = checkpoint(
        get_latest_records(readings, READINGS)
        .dropna(subset=[CUSTOMERS.id, READINGS.date])
        .select(
            READINGS.id,
            CUSTOMERS.id,
            reading_date,
            amount,
            to_month_index(reading_date).alias("month"),
        )
    )
    monthly_df = (
        facts.groupBy(CUSTOMERS.id, "month")
        .agg(
            avg(when(reading_date < holdout_month, _log_amount(amount))).alias("size"),
            bool_or(needs_estimate).alias("wanted"),
        )
        .join(get_customer_attributes(customers, "tipo_cliente"), CUSTOMERS.id, "left")
    )
    customer_window = Window.partitionBy(CUSTOMERS.id)
    rolling_window = customer_window.orderBy("month").rangeBetween(
        -NEARBY_MONTHS, NEARBY_MONTHS
    )
    offset = avg(col("size") - col("typical"))
    level = coalesce(
        offset.over(rolling_window), offset.over(customer_window), lit(0.0)
    )
    log_estimate = coalesce(col("typical") + level, avg("size").over(customer_window))
    estimates = (
        _with_seasonal_baseline(monthly_df)
        .select(
            CUSTOMERS.id, "month", "wanted", exp(log_estimate).alias("estimated_kwh")
        )
        .filter("wanted")
    )
    return (
        lookup_join(
            facts.filter(needs_estimate),
            estimates,
            [CUSTOMERS.id, "month"],
            spread_by=[READINGS.id],
        )
        .select(READINGS.id, CUSTOMERS.id, amount.alias("actual_kwh"), "estimated_kwh")
        .fillna(0.0, "estimated_kwh")
    )


def _estimate_energy_shortfall(readings: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate ``missing_kwh`` per customer and month: the shortfall in low months, otherwise 0.

    The baseline is the upper quartile of the customer's months, which is robust to long periods of
    tampering. Seasonality can only lower it, since not all customers follow their type's pattern.
    """
    log_kwh = col("size")
    type_baseline = col("typical")
    actual = col("total_kwh")
    attributes = get_customer_attributes(customers, "estado", "tipo_cliente").dropna(
        subset="estado"
    )
    monthly_df = (
        aggregate_customer_months(readings)
        .filter(actual >= 0)
        .join(attributes, CUSTOMERS.id)
    )
    monthly_df = monthly_df.withColumn(
        "size", _log_amount(safe_divide(actual, col("n_amounts")))
    )
    customer_window = Window.partitionBy(CUSTOMERS.id)
    seasonal_baseline = type_baseline + percentile(log_kwh - type_baseline, 0.75).over(
        customer_window
    )
    baseline = least(seasonal_baseline, percentile(log_kwh, 0.75).over(customer_window))
    expected = col("expected_kwh")
    shortfall = when(
        actual < expected * LOW_CONSUMPTION_RATIO, expected - actual
    ).otherwise(0.0)
    return (
        _with_seasonal_baseline(monthly_df)
        .withColumn("expected_kwh", exp(baseline) * col("n_amounts"))
        .select(CUSTOMERS.id, "estado", "month", shortfall.alias("missing_kwh"))
    )


def rank_customers_for_inspection(
    readings: DataFrame, customers: DataFrame, losses: DataFrame
) -> DataFrame:
    """Rank customers with a non-null state by the non-technical losses they could explain.

    ``loss_share`` is the fraction of the state's non-technical losses covered by the customer's
    shortfall, matched by month. ``score`` (0 to 1) discounts that share when few months support
    it, as with a holiday, or when the shortfall correlates poorly with the state's monthly loss
    severity.
    """
    state_losses = state_month_losses(losses).select(
        "estado",
        "month",
        greatest("non_technical_kwh", lit(0.0)).alias("lost_kwh"),
        safe_divide(col("non_technical_kwh"), col("total_kwh")).alias("severity"),
    )
    state_losses = state_losses.withColumn(
        "state_kwh", F.sum("lost_kwh").over(Window.partitionBy("estado"))
    )
    shortfall = col("missing_kwh")
    severity = col("severity")
    explained_kwh = least(shortfall, coalesce("lost_kwh", lit(0.0)))
    loss_share = coalesce(
        safe_divide(F.sum(explained_kwh), F.max("state_kwh")), lit(0.0)
    )
    denominator = sqrt(regr_sxx(severity, shortfall) * regr_syy(severity, shortfall))
    correlation = coalesce(
        try_divide(regr_sxy(severity, shortfall), denominator), lit(0.0)
    )
    evidence_months = count_if(explained_kwh > 0)
    monthly_df = _estimate_energy_shortfall(readings, customers)
    scored = (
        lookup_join(
            monthly_df, state_losses, ["estado", "month"], spread_by=[CUSTOMERS.id]
        )
        .groupBy(CUSTOMERS.id, "estado")
        .agg(
            count("*").alias("n_months"),
            count_if(shortfall > 0).alias("low_months"),
            F.sum(shortfall).alias("missing_kwh"),
            loss_share.alias("loss_share"),
            correlation.alias("loss_correlation"),
            (
                loss_share
                * evidence_months
                / (evidence_months + SMOOTHING_MONTHS)
                * (1 + correlation)
                / 2
            ).alias("score"),
        )
    )
    return with_row_number(
        scored, [desc("score"), desc("missing_kwh"), CUSTOMERS.id], "rank"
    )


def estimate_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and unparseable amounts, plus those of a holdout month for evaluation."""
    return impute_amounts(*read_feeds(spark, data_dir, READINGS, CUSTOMERS))


def score_irregular_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers for inspection by how well their pattern explains non-technical losses."""
    return rank_customers_for_inspection(
        *read_feeds(spark, data_dir, READINGS, CUSTOMERS, LOSSES)
    )
