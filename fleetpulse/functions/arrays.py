"""Binary search over small sorted arrays embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def literal_array(values: Sequence[int | str], element_type: str = "BIGINT") -> Column:
    """Build an array literal, sending it to Spark in a single call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def count_less_than(
    sorted_values: Sequence[int | str], value: Column, element_type: str = "BIGINT"
) -> Column:
    """Count the elements of ``sorted_values`` less than ``value`` using binary search."""
    bounds = literal_array(sorted_values, element_type)
    steps = literal_array(
        [2**bit for bit in range(len(sorted_values).bit_length(), -1, -1)], "INT"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds, acc + step - 1) < value, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)
