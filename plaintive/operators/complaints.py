"""Raw complaints: deduplication by link, brand derivation and text cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.links import brand_from_link
from ..functions.text import clean_text
from ..functions.times import parse_collected_utc
from ..schemas import SENTINEL_BODIES


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key group under a total order.

    Planned as a window ``row_number() = 1``; Spark applies the limit on the
    map side too (a partial ``WindowGroupLimit``), so a hot key ships at most
    one row per map task to the reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_by_link(raw: DataFrame) -> DataFrame:
    """One whole raw row per link, compared exactly; all NULL-link rows form one group.

    Survivor: earliest collection time among texts that parse as
    ``yyyy-MM-dd HH:mm:ss`` (unparsable and NULL last), then smallest title,
    body and collection-time text, strings by code point with NULLs last.
    """
    order = [parse_collected_utc("collected_at").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("body").asc_nulls_last(), F.col("collected_at").asc_nulls_last()]
    return first_per_key(raw.select("title", "body", "link", "collected_at"), ["link"], order)


def with_brand(df: DataFrame) -> DataFrame:
    """Add ``brand``: the first path segment of ``link``."""
    return df.withColumn("brand", brand_from_link("link"))


def enrich(raw: DataFrame) -> DataFrame:
    """Deduplicated raw complaints with their brand."""
    return with_brand(dedup_by_link(raw))


def clean(raw: DataFrame) -> DataFrame:
    """The cleaned complaint table: enriched records plus ``clean_text``."""
    return enrich(raw).withColumn("clean_text", clean_text("body"))


def cleaned_texts(raw: DataFrame) -> DataFrame:
    """Cleaned complaints with a non-NULL ``clean_text``.

    The test is stated on the body (present and not a sentinel), which is
    equivalent and keeps the cleaning regexes out of the filter.
    """
    has_text = F.col("body").isNotNull() & ~F.col("body").isin(*SENTINEL_BODIES)
    return clean(raw).filter(has_text)


def dedup_by_text(cleaned: DataFrame) -> DataFrame:
    """One ``(clean_text, link, brand)`` per distinct non-NULL text: the smallest link wins (NULL last)."""
    rows = cleaned.filter(F.col("clean_text").isNotNull()).select("clean_text", "link", "brand")
    return first_per_key(rows, ["clean_text"], [F.col("link").asc_nulls_last(), F.col("brand").asc_nulls_last()])
