"""Inline small lookup tables into the query plan as literals to avoid a join."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def array_literal(values: list, data_type: ArrayType | str) -> Column:
    """Build an array literal in one JVM call, whereas `lit` makes one call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
