"""Embed model parameters as literals in a query plan."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: Any, data_type: str = "array<double>") -> Column:
    """Convert a possibly nested list, dict or NumPy array to a single literal of ``data_type``.

    ``F.lit`` needs a JVM call and a plan node per element. A JSON string takes one call, and the
    optimiser constant-folds it into a single literal.
    """
    return F.from_json(
        F.lit(json.dumps(value, default=lambda array: array.tolist())), data_type
    )
