"""Reports over the labelled complaint table: counts, rankings, chart series, matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalize_brand
from ..schemas import CORE_DIMENSIONS, LABELED_COLUMNS, SEVERITY_LABELS
from .dimension import outcome_family


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per stored value of ``col`` (NULL is one group)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("n_complaints"))


def label_audit(df: DataFrame) -> DataFrame:
    """Every stored dimension value with its rows and the table's total.

    The total is the table's row count, fetched once as a single number
    (for a Parquet table Spark answers it from file footers) and attached as
    a literal, so no join or global window is needed.
    """
    total = df.count()
    return value_counts(df, "servqual_dimension").withColumn("n_total", F.lit(total).cast("long"))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``col`` (ties by value, NULL last) with ranks 1..k.

    Sort plus limit plans as a single top-k (``TakeOrderedAndProject``); the
    rank is numbered over those k rows only.
    """
    top = (value_counts(df, col).orderBy(F.desc("n_complaints"), F.asc_nulls_last(col)).limit(k))
    # A window over the k rows left after the limit.
    w = Window.orderBy(F.desc("n_complaints"), F.asc_nulls_last(col))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, "n_complaints")


def keep_core_dimensions(df: DataFrame) -> DataFrame:
    """Rows labelled with one of the five real dimensions, whole and unchanged."""
    return df.filter(F.col("servqual_dimension").isin(*CORE_DIMENSIONS))


def _thousands(n) -> F.Column:
    return F.format_number(n, 0)


def core_dimension_series(df: DataFrame) -> DataFrame:
    """Chart data: the five dimensions by descending count with thousands-separated labels."""
    counts = value_counts(keep_core_dimensions(df), "servqual_dimension")
    w = Window.orderBy(F.desc("n_complaints"), F.asc("servqual_dimension"))
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "servqual_dimension",
                         "n_complaints", _thousands(F.col("n_complaints")).alias("count_label"))


def severity_series(df: DataFrame) -> DataFrame:
    """Chart data: high, medium and low severity in that fixed order; other labels left out."""
    order = F.array(*[F.lit(s) for s in SEVERITY_LABELS])
    counts = value_counts(df.filter(F.col("severity").isin(*SEVERITY_LABELS)), "severity")
    return counts.select(F.array_position(order, F.col("severity")).cast("int").alias("position"), "severity",
                         "n_complaints", _thousands(F.col("n_complaints")).alias("count_label"))


def preview(df: DataFrame, n: int = 5, width: int = 40) -> DataFrame:
    """The first ``n`` rows by all five columns (NULL first), cells cut to ``width`` characters."""
    order = [F.asc_nulls_first(c) for c in LABELED_COLUMNS]
    top = df.select(*LABELED_COLUMNS).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      *[F.substring(c, 1, width).alias(c) for c in LABELED_COLUMNS])


def model_failure_audit(df: DataFrame) -> DataFrame:
    """Rows, distinct values and share per outcome family of the dimension model."""
    fam = df.select(outcome_family(F.col("servqual_dimension")).alias("family"), "servqual_dimension")
    g = fam.groupBy("family").agg(F.count(F.lit(1)).alias("n_complaints"),
                                  F.countDistinct("servqual_dimension").alias("n_values"))
    total = df.count()
    return g.select("family", F.col("n_complaints").cast("long"), F.col("n_values").cast("long"),
                    (F.col("n_complaints") / F.lit(total)).alias("share"))


def severity_dimension_matrix(df: DataFrame) -> DataFrame:
    valid = df.filter(F.col("severity").isin(*SEVERITY_LABELS) & F.col("servqual_dimension").isin(*CORE_DIMENSIONS))
    return valid.groupBy("severity", "servqual_dimension").agg(F.count(F.lit(1)).cast("long").alias("n_complaints"))


def brand_severity_profile(df: DataFrame) -> DataFrame:
    """Per non-NULL raw brand: rows, high/medium/low/other counts and the high share."""
    sev = F.col("severity")

    def n_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    g = df.filter(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("n_complaints"),
        n_if(sev == SEVERITY_LABELS[0]).alias("n_high"), n_if(sev == SEVERITY_LABELS[1]).alias("n_medium"),
        n_if(sev == SEVERITY_LABELS[2]).alias("n_low"),
        n_if(sev.isNull() | ~sev.isin(*SEVERITY_LABELS)).alias("n_other"))
    return g.withColumn("high_share", F.col("n_high") / F.col("n_complaints"))


def brand_case_variants(df: DataFrame) -> DataFrame:
    """Normalised brands written in two or more raw spellings."""
    per_raw = (df.filter(F.col("brand").isNotNull()).groupBy("brand")
               .agg(F.count(F.lit(1)).alias("_n")).withColumn("brand_norm", normalize_brand("brand")))
    g = per_raw.groupBy("brand_norm").agg(
        F.count(F.lit(1)).cast("long").alias("n_variants"),
        F.sort_array(F.collect_list("brand")).alias("variants"),
        F.sum("_n").cast("long").alias("n_complaints"))
    return g.filter(F.col("n_variants") >= 2).select("brand_norm", "n_variants", "variants", "n_complaints")
