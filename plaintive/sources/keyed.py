"""Tables of changes with one current row per key, kept up to date by streaming jobs.

Each batch appends its changed rows as plain Parquet files. Readers take all rows and keep one per key, so
they may read at any moment, and a batch that is repeated after a failure changes nothing. Compact a table now and
then, while no job writes to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .tables import replace_table, standing_path


def add_changes(rows: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``, in a new folder."""
    rows.write.parquet(f"{path.rstrip('/')}/changes-{uuid.uuid4().hex}")


def read_keyed(spark: SparkSession, path: str, ddl: str, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table as of now, empty before its first batch; ``pick`` keeps one row per key, whatever their order and repetition."""
    found = standing_path(spark, path)
    if found is None:
        return spark.createDataFrame([], ddl)
    return pick(spark.read.schema(ddl).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(found))


def compact_keyed(spark: SparkSession, path: str, ddl: str, pick: Callable[[DataFrame], DataFrame]) -> str | None:
    """Replace the table's files by new ones that hold only current rows; returns where the old ones now lie, for removal."""
    return replace_table(spark, read_keyed(spark, path, ddl, pick), path)
