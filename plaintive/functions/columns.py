"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the column ``name``, computed once for each row; a later filter on it doesn't compute it again."""
    return df.withColumn(name, F.explode(F.array(value)))
