"""Literal columns built from Python lists and dictionaries."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed, possibly empty array or map, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
