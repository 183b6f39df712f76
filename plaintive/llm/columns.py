"""Python functions over one or more text columns, as Arrow column functions."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from ..session import ship_package


def per_value(spark: SparkSession, function: Callable, returns: str, *columns: Column) -> Column:
    """``function`` of each row's values, as a column of SQL type ``returns``.

    Only the named columns travel to Python, as Arrow batches; values are
    decoded one row at a time, so a batch with very long texts is never held
    twice. The column counts as non-deterministic, which keeps the optimiser
    from evaluating it a second time for a filter.
    """
    ship_package(spark)
    kind = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    if len(columns) == 1:
        def run(values: pa.Array) -> pa.Array:
            return pa.array([function(x.as_py()) for x in values], arrow)
    else:
        def run(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array([function(x.as_py(), y.as_py()) for x, y in zip(left, right)], arrow)

    return F.arrow_udf(run, kind).asNondeterministic()(*columns)


def per_few(spark: SparkSession, function: Callable[[list], list], returns: str, column: Column, length: int = 1 << 20) -> Column:
    """Like ``per_value`` for a function of several texts at once: as many rows as have ``length`` characters together."""
    ship_package(spark)
    kind = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)

    def run(values: pa.Array) -> pa.Array:
        found, few, size = [], [], 0
        for x in values:
            few.append(x.as_py())
            size += len(few[-1] or "")
            if size >= length:
                found += function(few)
                few, size = [], 0
        return pa.array(found + function(few), arrow)

    return F.arrow_udf(run, kind).asNondeterministic()(column)
