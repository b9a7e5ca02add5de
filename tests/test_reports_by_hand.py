"""Edge-case tests for reports and quality checks, with hand-computed expected results."""

from datetime import date

from gridmart.plans.quality import constraints, profiles
from gridmart.plans.reports import consumption, customers, incidents
from gridmart.schema import CUSTOMERS, INCIDENTS, READINGS
from tests.support import assert_rows, make_raw_feed_df


def readings(spark, *rows):
    """Build a readings DataFrame from (customer, date, amount) tuples, with IDs starting at 1."""
    return make_raw_feed_df(
        spark, READINGS, [(n, *row, None) for n, row in enumerate(rows, 1)]
    )


def make_customers_df(spark, *rows):
    """Build a customers DataFrame from (id, state, type, sign-up date) tuples."""
    return make_raw_feed_df(
        spark, CUSTOMERS, [(key, None, None, *rest) for key, *rest in rows]
    )


def make_incidents_df(spark, *rows):
    """Build an incidents DataFrame from (date, city, state, hours) tuples, with IDs starting at 1."""
    return make_raw_feed_df(
        spark, INCIDENTS, [(n, *row[:3], None, row[3]) for n, row in enumerate(rows, 1)]
    )


def test_monthly_consumption_groups_unknown_customers_and_counts_null_amounts(spark):
    rows = [
        (1, "2024-01-31", "1.005"),
        (1, "1/1/2024", "-3"),
        (1, "2024-01-02", "x"),
        (1, None, "9"),
    ]
    rows += [(None, "2024-01-05", None), (7, "2024-01-05", None)]
    customers_df = make_customers_df(
        spark, (1, "BA", "old", None), (1, " sp", "casa ", None)
    )

    assert_rows(
        consumption.aggregate_consumption_by_month(
            readings(spark, *rows), customers_df
        ).selectExpr("* EXCEPT (total_kwh)", "string(total_kwh)"),
        [
            ("2024-01", "SP", "CASA", 3, 1, -0.995, "-1.99"),
            ("2024-01", None, None, 2, 1, None, None),
        ],
    )


def test_top_consumers_breaks_ties_by_id_and_returns_null_share_for_zero_total(spark):
    customers_df = make_customers_df(
        spark, *((n, "SP" if n < 4 else "BA", None, None) for n in range(1, 6))
    )
    amounts = {3: "4", 2: "4", 1: "2", 4: "5", 5: "-5"}
    readings_df = readings(
        spark, *((n, "2024-01-01", amount) for n, amount in amounts.items())
    )

    assert_rows(
        consumption.rank_top_consumers(readings_df, customers_df, top=2).select(
            "estado", "rank", "id_cliente", "share"
        ),
        [("SP", 1, 2, 0.4), ("SP", 2, 3, 0.4), ("BA", 1, 4, None), ("BA", 2, 5, None)],
    )


def test_sudden_drop_is_strictly_below_half_of_baseline_and_requires_three_of_last_six_months(
    spark,
):
    latest_readings = {
        1: ("2024-07-01", "5"),
        2: ("2024-07-01", "4"),
        3: ("2024-08-01", "1"),
    }
    rows = [
        (n, f"2024-0{month}-15", "10") for n in latest_readings for month in (1, 2, 3)
    ]
    rows += [(n, *reading) for n, reading in latest_readings.items()]

    assert_rows(
        customers.detect_sudden_drops(readings(spark, *rows)),
        [(2, "2024-07", 4, 10.0, 3)],
    )


def test_gap_detection_ignores_readings_outside_calendar_range(spark):
    days = ["2019-10-31", "2020-01-01", "2020-02-29", "2030-12-31", "2031-03-01"]
    gaps_df = customers.find_missing_month_ranges(
        readings(spark, *((1, day, None) for day in days))
    )

    assert_rows(gaps_df, [(1, "2020-03", "2030-11", 129)])


def test_cumulative_sign_ups_include_null_groups(spark):
    days = ["2020-01-31", "2020-01-01", "2021-03-01", "never"]
    sign_ups_df = customers.count_sign_ups(
        make_customers_df(spark, *((n, None, None, day) for n, day in enumerate(days)))
    )

    assert_rows(
        sign_ups_df, [(None, None, "2020-01", 2, 2), (None, None, "2021-03", 1, 3)]
    )


def test_incident_session_spans_leap_day_and_ends_on_day_without_incidents(spark):
    days = ["2024-02-28", "2024-02-29", "2024-02-29", "2024-03-01"]
    rows = [(day, "Itú", "SP", "2") for day in days] + [
        ("2024-03-03", "itu", "SP", None)
    ]
    rows += [("2024-03-02", " ", "SP", "1"), ("2024-03-02", "Itu", None, "1")]

    assert_rows(
        incidents.sessionize_incidents(make_incidents_df(spark, *rows)).drop(
            "cidade", "estado"
        ),
        [
            (date(2024, 2, 28), date(2024, 3, 1), 4, 8),
            (date(2024, 3, 3), date(2024, 3, 3), 1, 0),
        ],
    )


def test_rolling_total_spans_seven_days_and_stops_at_calendar_end(spark):
    rows = [
        (day, None, "SP", None) for day in ("2030-12-24", "2030-12-31", "2031-01-01")
    ]
    series_df = incidents.build_daily_series(make_incidents_df(spark, *rows)).select(
        "data", "n_incidents", "incidents_7d"
    )

    assert_rows(
        series_df, [(date(2030, 12, day), day in (24, 31), 1) for day in range(24, 32)]
    )


def test_primary_key_check_allows_exact_duplicates_but_flags_conflicting_versions(
    spark,
):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "A"), (2, "a"), (None, "a"), (None, "a")]
    readings_df = make_raw_feed_df(
        spark,
        READINGS,
        [(key, None, None, None, reading_type) for key, reading_type in rows],
    )

    assert_rows(
        constraints.primary_key_violations(readings_df, READINGS),
        [(2, "repeated", 2, 3, 4), (None, "null", 1, 6, 6)],
    )
    first_versions_df = constraints.get_first_versions(readings_df, READINGS).select(
        "posicao", "n_rows", "n_versions"
    )
    assert_rows(first_versions_df, [(1, 2, 1), (3, 3, 2)])


def test_orphan_check_ignores_null_foreign_keys_and_null_parent_keys(spark):
    readings_df = readings(spark, *((key, None, None) for key in (None, 1, 9, 9)))
    customers_df = make_customers_df(
        spark, (1, None, None, None), (1, "SP", None, None), (None,) * 4
    )

    orphans_df = constraints.find_orphan_readings(readings_df, customers_df).select(
        "posicao", "customer_orphans"
    )
    assert_rows(orphans_df, [(3, 2), (4, 2)])


def test_type_violations_at_boundary_values(spark):
    valid_row = ("2024-02-29", "é" * 100, None, "-99999999.994")
    incidents_df = make_incidents_df(
        spark,
        valid_row,
        ("2023-02-29", "é" * 101, None, "99999999.995"),
        (None,) * 3 + ("1,5",),
    )

    assert_rows(
        constraints.type_violations(incidents_df, INCIDENTS).select(
            "posicao", "problem"
        ),
        [(2, "not_a_date"), (2, "too_long"), (2, "overflow"), (3, "not_a_number")],
    )


def test_delivery_delay_counts_calendar_months_and_can_be_negative(spark):
    readings_df = readings(
        spark, *((1, day, None) for day in ("2024-05-31", "2024-06-30", "2024-07-01"))
    )

    delays_df = profiles.delivery_delays(readings_df, READINGS).select(
        "ano_mes", "months_late"
    )
    assert_rows(delays_df, [("2024-05", 1), ("2024-06", 0), ("2024-07", -1)])
