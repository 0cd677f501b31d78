"""SQL literals and identifier quoting.

Expressions over dozens of columns are built as SQL strings, which takes one JVM call instead of hundreds.
"""

import json
import math
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def sql_name(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain spaces and punctuation."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a value as a SQL double literal without loss of precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dicts. The optimiser parses it only once."""
    return from_json(lit(json.dumps(value)), data_type)
