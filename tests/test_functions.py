"""Edge-case tests for column expressions. The names and locations are synthetic."""

import sys
import unicodedata
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from gridmart.functions import dates, keys, numbers, text
from gridmart.plans.warehouse.calendar_table import build_calendar_days
from gridmart.schema import HOURS
from tests import sequential
from tests.support import evaluate, settings


def assert_maps(spark, function, cases, input_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, input_type))) == cases


def test_clean_person_name(spark):
    cases = {
        None: "",
        "Sr. João": "Joao",
        "DRA.Inês": "Ines",
        "Profª Lúcia": "Lucia",
        "Profa. Lúcia": "Profa Lucia",
        "Drão": "Drao",
        "dr_x sr2": "Drx Sr2",
        "Ana Dr Silva": "Ana  Silva",
        "Ana-Clara D'Ávila": "Anaclara Davila",
        "ana2b\tda\N{NO-BREAK SPACE}luz": "Ana2B\tDa\N{NO-BREAK SPACE}Luz",
    }
    assert_maps(spark, text.clean_person_name, cases)


def test_clean_person_name_matches_python_reference_on_random_input(spark):
    rng = Random(5)
    tokens = [*"aZ9_.-'ªßİçÉ \t\n\x01\x1c\x85\N{COMBINING TILDE}\N{EM SPACE}\U0001f4a1"]
    tokens += ["sr", "DRA", "Prof", "srta"]
    names = {"".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)}
    assert_maps(
        spark,
        text.clean_person_name,
        {n: sequential.clean_person_name(n) for n in names},
    )


def test_strip_accents_matches_canonical_decomposition(spark):
    characters = map(chr, [*range(0x20, 0x530), *range(0x1E00, 0x2200)])
    assigned_chars = [char for char in characters if unicodedata.category(char) != "Cn"]
    all_chars = map(chr, range(sys.maxunicode + 1))
    texts = assigned_chars + [
        f"é{c}x" for c in all_chars if not unicodedata.is_normalized("NFD", c)
    ]
    assert_maps(
        spark, text.strip_accents, {t: sequential.strip_accents(t) for t in texts}
    )


def test_normalize_city_and_label(spark):
    city_cases = {
        None: "",
        "\tSão João d'Aliança\N{NO-BREAK SPACE}": "SAO JOAO D'ALIANCA",
        "Sa\N{COMBINING TILDE}o  Zé": "SAO  ZE",
        "2ª Łøß": "2ª ŁØSS",
        text.WHITE_SPACE: "",
    }
    assert_maps(spark, text.normalize_city, city_cases)
    assert_maps(
        spark,
        text.normalize_label,
        {None: None, " ": "", "\n sp": "SP", "Pará": "PARÁ"},
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia"])
def test_standardize_date(spark, zone):
    cases = {
        "2024-02-29": "29/02/2024",
        "2011-12-30": "30/12/2011",
        "1582-10-10": "10/10/1582",
        "\N{NO-BREAK SPACE}2024-1-2\t": "02/01/2024",
        "2024-01-02T23:59:59": "02/01/2024",
        "2024/1/02": "02/01/2024",
        "02/12/2024": "02/12/2024",
        "1/1/0001": "01/01/0001",
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "11/27/2023",
        "15/03/24",
        "20240115",
        "0000-01-01",
        "2024",
    ]
    invalid += [
        "2024-01-02 24:00:00",
        "2024-01-02 10:00",
        "2024/01/02 10:00:00",
        "2024-01-1T",
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(spark, dates.standardize_date, cases | dict.fromkeys(invalid))


def test_parse_date_supports_month_first_format(spark):
    cases = {"02/12/2024": date(2024, 2, 12), "27/11/2023": None, "2024-01-02": None}
    assert_maps(
        spark, lambda value: dates.parse_date(value, [dates.MONTH_FIRST]), cases
    )


def test_parse_amount(spark):
    valid = {
        " 1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.5",
        "7.": "7",
        "0." + "4" * 60: "0.44",
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1,5",
        "1e3",
        "NaN",
        "12..5",
        "١",
        "99999999.995",
        "9" * 60,
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, lambda value: numbers.parse_amount(value, HOURS), cases)


def test_parse_integer_and_whole_number(spark):
    common_cases = {
        "007": 7,
        " -3 ": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "12.5": None,
    }
    assert_maps(spark, numbers.parse_integer, common_cases | {"7.0": None})
    assert_maps(
        spark, numbers.parse_whole_number, common_cases | {"7.0": 7, ".0": 0, "?": None}
    )


def test_zero_pad_does_not_truncate_keys(spark):
    cases = {7: "007", 1000: "1000", -5: "-5", None: None}
    assert_maps(spark, lambda key: keys.zero_pad(key, 3), cases, "bigint")


def test_composite_keys_cannot_collide(spark):
    cases = {57: 5701, 570: 57001}
    assert_maps(spark, lambda city: keys.composite_key(city, lit(1)), cases, "int")
    cases = {99: 5799, 100: None, -1: None, None: None}
    assert_maps(
        spark, lambda state: keys.try_composite_key(lit(57), state), cases, "int"
    )
    with pytest.raises(PySparkException, match="state key"):
        evaluate(spark, lambda state: keys.composite_key(lit(57), state), [100], "int")


def test_build_calendar_days(spark):
    calendar_df = build_calendar_days(spark)
    (sunday,) = calendar_df.filter("data = '2024-03-31'").drop("data").collect()

    assert (calendar_df.count(), calendar_df.filter("eh_final_de_semana").count()) == (
        4018,
        1148,
    )
    assert sunday == (
        2024,
        3,
        31,
        "Março",
        "Mar",
        1,
        1,
        "Domingo",
        "Dom",
        7,
        True,
        "2024-03",
    )
    assert build_calendar_days(spark, date(2024, 5, 9), date(2024, 5, 1)).isEmpty()
