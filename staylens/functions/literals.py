"""Array and map literals, and default values for nulls."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string that Spark constant-folds during query planning."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def null_to_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
