"""Joins in which null keys match each other."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys``, null equal to null; the result has the left side's keys.

    A click whose timestamp lies beyond the calendar has no day, and still
    belongs to a total.
    """
    other = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    matches = reduce(and_, (left[k].eqNullSafe(other[f"_right_{k}"]) for k in keys))
    return left.join(other, matches, how).drop(*(f"_right_{k}" for k in keys))
