"""Joins in which a missing key equals a missing key."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys``, null equal to null; the result has the keys of ``left`` once."""
    named = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    return left.join(named, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]), how).drop(*[f"_right_{k}" for k in keys])
