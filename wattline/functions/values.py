"""Numeric clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; Spark orders NaN above every number."""
    return F.when(~F.isnan(c), c)


def to_double(c: Column) -> Column:
    """Text or number to double: blank, non-numeric and NaN give null."""
    return nan_to_null(F.trim(c.cast("string")).try_cast("double"))
