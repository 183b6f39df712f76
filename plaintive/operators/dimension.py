"""Service-quality dimension labels from recorded model calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keywords import RuleSet, classify
from ..functions.text import fold_case, strip_white
from ..schemas import (API_ERROR_PREFIX, CONNECTION_ERROR_PREFIX, CORE_DIMENSIONS,
                       UNCLASSIFIED, UNPARSED_PREFIX)


def label_from_call(df: DataFrame, dims: RuleSet, out_col: str) -> DataFrame:
    """Label one call from its ``error``, ``http_status`` and ``reply`` columns.

    An exception gives ``Baglanti_Hatasi_<class>``; a missing status or one other
    than 200 gives ``API_Hata_Kodu_<status>``, a missing one adding nothing; otherwise the reply, stripped of white
    space and lower-cased, is mapped to the first dimension rule (by
    priority, not by position in the reply) with an alias inside it, or to
    ``Anlasilmayan_Cevap_`` plus its first 20 characters.
    """
    out = df.withColumn("_r", fold_case(strip_white(F.coalesce(F.col("reply"), F.lit("")))))
    out = classify(out, "_r", dims, "_dim")
    label = (F.when(F.col("error").isNotNull(), F.concat(F.lit(CONNECTION_ERROR_PREFIX), F.col("error")))
             .when(~F.col("http_status").eqNullSafe(200), F.concat(F.lit(API_ERROR_PREFIX), F.coalesce(F.col("http_status").cast("string"), F.lit(""))))
             .otherwise(F.coalesce(F.col("_dim"), F.concat(F.lit(UNPARSED_PREFIX), F.substring("_r", 1, 20)))))
    return out.withColumn(out_col, label).drop("_r", "_dim")


def normalize_replies(calls: DataFrame, dims: RuleSet) -> DataFrame:
    """One dimension value per recorded call: ``call_id, request_id, link, servqual_dimension``."""
    labeled = label_from_call(calls.select("call_id", "request_id", "link", "http_status", "reply", "error"),
                              dims, "servqual_dimension")
    return labeled.select("call_id", "request_id", "link", "servqual_dimension")


def resolve_requests(calls: DataFrame, dims: RuleSet, **also: Column) -> DataFrame:
    """Final label per request from its attempts.

    The deciding call is the latest attempt (ties: largest call id); a blank
    text sent gives ``Unclassified`` as no call would have been made. Picking
    the deciding call is one aggregation with ``max_by``, so a request with
    many attempts never has its calls gathered in one place. ``also`` names
    further aggregates over a request's calls.
    """
    order = F.struct("attempt", "call_id")
    decided = calls.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max_by(F.struct("link", "text_sent", "http_status", "reply", "error"), order).alias("_d"),
        *[value.alias(name) for name, value in also.items()])
    flat = decided.select("request_id", "n_attempts", "_d.*", *also)
    labeled = label_from_call(flat, dims, "_label")
    blank = F.coalesce(strip_white(F.col("text_sent")) == "", F.lit(True))
    return labeled.select("request_id", "link", F.col("n_attempts").cast("long"),
                          F.when(blank, F.lit(UNCLASSIFIED)).otherwise(F.col("_label")).alias("servqual_dimension"), *also)


def outcome_family(dimension: Column) -> Column:
    """Outcome family of a stored dimension value."""
    return (F.when(dimension.isNull(), F.lit("null"))
            .when(dimension.isin(*CORE_DIMENSIONS), F.lit("core"))
            .when(dimension == UNCLASSIFIED, F.lit("unclassified"))
            .when(dimension.startswith(API_ERROR_PREFIX), F.lit("api_error"))
            .when(dimension.startswith(CONNECTION_ERROR_PREFIX), F.lit("connection_error"))
            .when(dimension.startswith(UNPARSED_PREFIX), F.lit("unparsed_reply"))
            .otherwise(F.lit("other")))
