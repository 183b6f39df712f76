"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_nominal_entries: int = 14):
    """Theta-sketch estimate of distinct non-NULL values.

    The sketch keeps up to ``2**lg_nominal_entries`` hashes, so counts below
    that are exact and larger ones have a relative standard error of about
    ``1/sqrt(2**lg_nominal_entries)`` (0.8% at the default). Sketches merge
    across partitions, so a hot group costs no skew. The sketch library
    skips empty strings, so values are fed with a fixed prefix, which keeps
    them distinct and counts the empty string as a value.
    """
    value = F.concat(F.lit("v:"), F.col(col).cast("string"))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nominal_entries))


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, max_error: float = 0.0005) -> DataFrame:
    """Values with at least ``support`` of all rows, with estimated counts, in one pass.

    Spark's frequent-items sketch keeps a few times ``1 / max_error`` counters whatever the
    number of values. NULL values count towards all rows but are never reported.
    """
    most = math.ceil(1 / (support - max_error)) + 1
    value = F.col(col)
    top = F.call_function("approx_top_k", value, F.lit(most), F.lit(math.ceil(4 / max_error)))
    found = df.agg(top.alias("_top"), F.count(F.lit(1)).alias("_rows")).select("_rows", F.explode("_top").alias("_t"))
    return (found.filter(F.col("_t.item").isNotNull() & (F.col("_t.count") >= (support - max_error) * F.col("_rows")))
            .select(F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias("est_count")))


def quantiles(values: str, qs: tuple[float, ...], accuracy: int = 10_000):
    """Approximate quantiles (Greenwald-Khanna) with rank error at most ``n / accuracy``."""
    return F.percentile_approx(F.col(values), list(qs), accuracy)


def stratified_sample(df: DataFrame, col: str, strata: tuple[str, ...], fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample with the same probability for every row of the listed strata.

    ``df`` must be read from files: a row is taken by the hash of its file's name, its place in
    the file and the seed, so the sample doesn't depend on how Spark splits the files.
    """
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    chance = F.pmod(F.xxhash64(name, F.col("_metadata.row_index"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return df.filter(F.col(col).isin(*strata) & (chance < fraction))
