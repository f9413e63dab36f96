"""Literal columns for nested types."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[Any], element_type: str = "string") -> Column:
    """Build an array column that Catalyst constant-folds into a single literal. Dict values become structs."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
