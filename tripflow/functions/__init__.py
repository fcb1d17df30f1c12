"""Column expressions. All use built-in Spark functions and run inside the JVM."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a list or dict.

    The value is sent to the JVM as JSON in a single call, and changing it requires no new code generation.
    """
    return from_json(lit(json.dumps(value)), data_type)
