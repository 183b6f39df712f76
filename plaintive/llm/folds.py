"""A fixed split of rows into a learning part and a held-out part, by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT = 2
FOLDS = 4


def held_out(id_col: Column) -> Column:
    """True for the quarter of ids that models never learn labels from; false for a null id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def share(*columns: str, salt: int = 0) -> Column:
    """A number from 0 to 1 that depends on the row's own values alone, for repeatable sampling."""
    return F.pmod(F.xxhash64(*columns, F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)


def sample_of(rows: DataFrame, size: int, *columns: str, salt: int = 0) -> DataFrame:
    """About ``size`` of the rows (all, if fewer), chosen by the hash of ``columns``."""
    total = rows.count()
    return rows if total <= size else rows.filter(share(*columns, salt=salt) < size / total)
