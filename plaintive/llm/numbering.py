"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(rows: DataFrame, groups: list[str], order: list[str], out: str, parts: int = 256) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each combination of ``groups``, nulls being a value like others.

    A hash of ``order`` splits each group into ``parts`` parts. Rows are
    numbered within a part, and a part starts where the parts before it
    end, so a group that holds a third of all rows is still numbered by many
    tasks. Groups must be few enough that ``parts`` counts for each fit in a broadcast. ``rows`` is read twice; pass a stored table. ``order`` should
    identify a row; rows equal in it get numbers in any order.
    """
    rows = rows.drop(out)
    keyed = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    keys = [*groups, "_part"]
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_first"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return (keyed.withColumn("_at", within).join(F.broadcast(starts), same)
            .withColumn(out, (F.col("_first") + F.col("_at") - 1).cast("bigint"))
            .select(*rows.columns, out))
