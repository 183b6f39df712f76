"""One best record per complaint, maintained while messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.links import brand_from_link
from ..functions.times import parse_collected_utc
from ..operators.complaints import first_per_key
from ..operators.pages import has_real_text
from ..sources.keyed import add_changes, compact_keyed, read_keyed
from .ingest import BACKLOG, decoded

RECORD_DDL = "link string, title string, body string, collected_at string"


def best_per_link(records: DataFrame) -> DataFrame:
    """One whole record per link: one with a real body if there is any, then the earliest collected.

    Times that don't parse come last; ties go to the smallest title, body and time text, NULLs last.
    """
    order = [has_real_text("body").desc(), parse_collected_utc("collected_at").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("body").asc_nulls_last(), F.col("collected_at").asc_nulls_last()]
    return first_per_key(records, ["link"], order)


def read_best_records(spark: SparkSession, path: str) -> DataFrame:
    """The maintained table as of now: link, brand, title, body and collected_at, one row per link."""
    rows = read_keyed(spark, path, RECORD_DDL, best_per_link)
    return rows.select("link", brand_from_link("link").alias("brand"), "title", "body", "collected_at")


def compact_best_records(spark: SparkSession, path: str) -> str | None:
    """Drop all but the best records from the table's files, while its job stands still."""
    return compact_keyed(spark, path, RECORD_DDL, best_per_link)


def maintain_best_records(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at ``path`` up to date with a topic stream; messages without a link are left out.

    Each batch adds its own best records. The best of several doesn't depend on order or repetition, so a replayed batch changes nothing.
    """
    rows = decoded(stream).filter(F.col("link").isNotNull()).select("link", "title", "body", "collected_at")
    return (rows.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG))
            .foreachBatch(lambda batch, _: add_changes(best_per_link(batch), path)).start())
