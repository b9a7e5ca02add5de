"""Calendar dimension attributes as column expressions, so fact tables need no join to get them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    element_at,
    lit,
    month,
    quarter,
    sequence,
    transform,
    unix_date,
    when,
    year,
)

from gridmart.functions.dates import year_month

CALENDAR_START_DATE = date(2020, 1, 1)
CALENDAR_END_DATE = date(2030, 12, 31)

# Brazilian Portuguese month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = (
    "Segunda-Feira",
    "Terça-Feira",
    "Quarta-Feira",
    "Quinta-Feira",
    "Sexta-Feira",
    "Sábado",
    "Domingo",
)


def _lookup_name(position: Column, names: Sequence[str]) -> Column:
    return element_at(lit(list(names)), position)


def is_in_calendar(date_col: Column) -> Column:
    """Check whether a date is in the calendar's range; placeholders such as 1900-01-01 are not."""
    return date_col.between(
        CALENDAR_START_DATE.isoformat(), CALENDAR_END_DATE.isoformat()
    )


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from ``start`` to ``end`` inclusive, or null for an empty range."""
    epoch_days = when(start <= end, sequence(unix_date(start), unix_date(end)))
    return transform(epoch_days, lambda epoch_day: date_from_unix_date(epoch_day))


def semester(date_col: Column) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return (month(date_col) > 6).cast("int") + 1


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday number (Monday is 1, Sunday is 7)."""
    return F.weekday(date_col) + 1


def weekday_name(weekday: Column) -> Column:
    """Return the Portuguese name for an ISO weekday number."""
    return _lookup_name(weekday, WEEKDAY_NAMES)


def is_weekend(weekday: Column) -> Column:
    """Check whether an ISO weekday number is Saturday or Sunday."""
    return weekday >= 6


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the twelve calendar dimension attributes for a date, keyed by column name."""
    weekday = iso_weekday(date_col)
    month_name = _lookup_name(month(date_col), MONTH_NAMES)
    day_name = weekday_name(weekday)
    return {
        "ano": year(date_col),
        "mes": month(date_col),
        "dia": dayofmonth(date_col),
        "nome_mes": month_name,
        "nome_mes_abrev": month_name.substr(1, 3),
        "trimestre": quarter(date_col),
        "semestre": semester(date_col),
        "nome_dia_semana": day_name,
        "nome_dia_semana_abrev": day_name.substr(1, 3),
        "numero_dia_semana": weekday,
        "eh_final_de_semana": is_weekend(weekday),
        "ano_mes": year_month(date_col),
    }
