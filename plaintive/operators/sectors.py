"""Brand to industry sector, and per-sector reports.

Reports that only need per-brand totals aggregate by raw brand first (with
map-side partial aggregation, so a brand holding a third of all complaints
costs no skew), classify the distinct brands, and roll the totals up by
sector. Classification then runs once per brand, not once per complaint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keywords import RuleSet, classify
from ..functions.text import normalize_brand
from ..schemas import FALLBACK_SECTOR


def add_sector(df: DataFrame, sector_rules: RuleSet, brand_col: str = "brand", whole_tokens: bool = False) -> DataFrame:
    """Add ``brand_norm`` and ``sector``.

    ``brand_norm`` is the brand trimmed of spaces and lower-cased (Unicode
    default rules). ``sector`` is the label of the smallest-priority sector
    rule with a keyword that is a plain substring of ``brand_norm``; NULL,
    empty and unmatched brands get the fallback sector. ``whole_tokens``
    requires keywords to stand alone in the brand (``net`` no longer
    matches ``netflix``); the default is plain substring matching.
    """
    out = df.withColumn("brand_norm", normalize_brand(brand_col))
    out = classify(out, "brand_norm", sector_rules, "_sector", whole_tokens)
    blank = F.col("brand_norm").isNull() | (F.col("brand_norm") == "")
    return out.withColumn("sector", F.when(blank, F.lit(FALLBACK_SECTOR))
                          .otherwise(F.coalesce("_sector", F.lit(FALLBACK_SECTOR)))).drop("_sector")


def brand_sectors(labeled: DataFrame, sector_rules: RuleSet) -> DataFrame:
    """One row per distinct brand (NULL once): ``brand, brand_norm, sector``."""
    return add_sector(labeled.select("brand").distinct(), sector_rules).select("brand", "brand_norm", "sector")


def sector_totals(df: DataFrame, sector_rules: RuleSet, limit: int | None = 50) -> DataFrame:
    """Distinct non-NULL raw brands and rows per sector, largest first.

    Brands count case-sensitively, as stored; a NULL brand adds to
    ``n_complaints`` only.
    """
    per_brand = df.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    per_sector = (add_sector(per_brand, sector_rules).groupBy("sector")
                  .agg(F.count("brand").alias("n_brands"), F.sum("_n").cast("long").alias("n_complaints")))
    out = per_sector.orderBy(F.desc("n_complaints"), F.asc("sector"))
    return out.limit(limit) if limit is not None else out


def sector_breakdown(df: DataFrame, sector_rules: RuleSet, by: str) -> DataFrame:
    """Rows per ``(sector, by)`` with each cell's share of its sector."""
    per_brand = df.groupBy("brand", by).agg(F.count(F.lit(1)).alias("_n"))
    cells = add_sector(per_brand, sector_rules).groupBy("sector", by).agg(F.sum("_n").cast("long").alias("n_complaints"))
    total = F.sum("n_complaints").over(Window.partitionBy("sector"))
    return cells.withColumn("share", F.col("n_complaints") / total)


def ranked_brands(df: DataFrame, sector_rules: RuleSet, top: int) -> DataFrame:
    """Per sector, non-NULL raw brands ranked by complaints (ties by brand), ranks 1..top.

    The per-sector window keeps only ``top`` rows per group, and Spark
    applies that limit before the shuffle as well.
    """
    per_brand = (df.filter(F.col("brand").isNotNull()).groupBy("brand")
                 .agg(F.count(F.lit(1)).alias("n_complaints")))
    with_sector = add_sector(per_brand, sector_rules)
    w = Window.partitionBy("sector").orderBy(F.desc("n_complaints"), F.asc("brand"))
    return (with_sector.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("sector", F.col("rank").cast("int").alias("rank"), "brand", F.col("n_complaints").cast("long")))


def brand_concentration(df: DataFrame, sector_rules: RuleSet, top: int = 10) -> DataFrame:
    """Per sector: rows, leading brand, its share and the share of the ``top`` leading brands."""
    per_brand = df.groupBy("brand").agg(F.count(F.lit(1)).alias("_n"))
    with_sector = add_sector(per_brand, sector_rules)
    totals = with_sector.groupBy("sector").agg(F.sum("_n").cast("long").alias("n_complaints"))
    w = Window.partitionBy("sector").orderBy(F.desc("_n"), F.asc("brand"))
    leaders = (with_sector.filter(F.col("brand").isNotNull()).withColumn("_rank", F.row_number().over(w))
               .filter(F.col("_rank") <= top)
               .groupBy("sector").agg(
                   F.max(F.when(F.col("_rank") == 1, F.col("brand"))).alias("top_brand"),
                   F.max(F.when(F.col("_rank") == 1, F.col("_n"))).alias("_top_n"),
                   F.sum("_n").alias("_top10_n")))
    out = totals.join(leaders, "sector", "left")
    return out.select("sector", "n_complaints", "top_brand",
                      (F.coalesce("_top_n", F.lit(0)) / F.col("n_complaints")).alias("top_share"),
                      (F.coalesce("_top10_n", F.lit(0)) / F.col("n_complaints")).alias("top10_share"))


def text_length_by_sector(df: DataFrame, sector_rules: RuleSet) -> DataFrame:
    """Per sector: rows, min, max and mean code-point length of ``clean_text``, empty texts.

    Lengths are summarised per brand first and the summaries rolled up by
    sector, so each complaint is classified only through its brand.
    """
    n = F.char_length("clean_text")
    per_brand = df.groupBy("brand").agg(
        F.count(F.lit(1)).alias("_n"), F.min(n).alias("_min"), F.max(n).alias("_max"),
        F.sum(n).alias("_sum"), F.sum(F.when(F.col("clean_text") == "", 1).otherwise(0)).alias("_empty"))
    g = add_sector(per_brand, sector_rules).groupBy("sector").agg(
        F.sum("_n").cast("long").alias("n_complaints"), F.min("_min").cast("long").alias("min_chars"),
        F.max("_max").cast("long").alias("max_chars"), F.sum("_sum").alias("_sum"),
        F.sum("_empty").cast("long").alias("n_empty"))
    return g.select("sector", "n_complaints", "min_chars", "max_chars",
                    (F.col("_sum") / F.col("n_complaints")).alias("avg_chars"), "n_empty")
