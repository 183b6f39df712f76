"""Messages of the complaint topic: decoding and audits of what arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_collected_utc, seconds_between, utc_date
from ..functions.wire import decode_value, is_json_object, message_text
from ..schemas import RECORD_COLUMNS, SENTINEL_BODIES


def decode(messages: DataFrame, keep: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Each message with its four decoded fields; malformed values give NULLs."""
    return messages.select(*keep, decode_value("value").alias("_r")).select(*keep, *[f"_r.{c}" for c in RECORD_COLUMNS])


def with_quality_flags(messages: DataFrame) -> DataFrame:
    """Add ``_empty``, ``_object`` and the decoded fields."""
    empty = F.col("value").isNull() | (F.length("value") == 0)
    decoded = decode_value("value")
    return messages.select("*", empty.alias("_empty"), is_json_object(message_text("value")).alias("_object"), decoded.alias("_r"))


def first_copies(messages: DataFrame) -> DataFrame:
    """Per distinct non-empty payload: copies, first position, first/last broker time and its link.

    Payloads are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per message instead of the whole payload, and the link is decoded
    before the shuffle. One aggregation with map-side partial aggregation:
    a payload republished very many times costs no skew.
    """
    nonempty = messages.filter(F.col("value").isNotNull() & (F.length("value") > 0))
    keyed = nonempty.select(F.sha2(F.col("value"), 256).alias("_digest"), "broker_ts", "topic_partition",
                            "msg_offset", decode_value("value")["link"].alias("link"))
    return keyed.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min(F.struct("broker_ts", "topic_partition", "msg_offset", "link")).alias("_first"),
        F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"))


def decode_quality(messages: DataFrame) -> DataFrame:
    """Per partition: messages, empty, undecodable, missing link, sentinel body and republished copies."""
    flagged = with_quality_flags(messages)
    obj = F.col("_object")

    def n_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    per_part = flagged.groupBy("topic_partition").agg(
        F.count(F.lit(1)).cast("long").alias("n_messages"),
        n_if(F.col("_empty")).alias("n_empty"),
        n_if(~F.col("_empty") & ~obj).alias("n_undecodable"),
        n_if(obj & F.col("_r.link").isNull()).alias("n_missing_link"),
        n_if(obj & F.col("_r.body").isin(*SENTINEL_BODIES)).alias("n_sentinel_body"),
        n_if(~F.col("_empty")).alias("_nonempty"))
    firsts = (first_copies(messages).groupBy(F.col("_first.topic_partition").alias("topic_partition"))
              .agg(F.count(F.lit(1)).alias("_firsts")))
    out = per_part.join(firsts, "topic_partition", "left")
    return out.select("topic_partition", "n_messages", "n_empty", "n_undecodable", "n_missing_link", "n_sentinel_body",
                      (F.col("_nonempty") - F.coalesce("_firsts", F.lit(0))).cast("long").alias("n_republished"))


def with_lag(messages: DataFrame) -> DataFrame:
    """Decoded objects with a parseable collection time, plus ``lag_seconds`` and broker ``day``."""
    decoded = messages.select("broker_ts", decode_value("value").alias("_r"))
    collected = parse_collected_utc(F.col("_r.collected_at"))
    return (decoded.withColumn("_c", collected).filter(F.col("_c").isNotNull())
            .select(utc_date("broker_ts").alias("day"), seconds_between("broker_ts", "_c").alias("lag_seconds")))


def late_arrivals(messages: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per broker day: decoded messages, late ones (lag above a day), early ones and the largest lag."""
    lag = F.col("lag_seconds")
    return with_lag(messages).groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("n_messages"),
        F.sum(F.when(lag > late_after_seconds, 1).otherwise(0)).cast("long").alias("n_late"),
        F.sum(F.when(lag < 0, 1).otherwise(0)).cast("long").alias("n_ahead"),
        F.max(lag).cast("long").alias("max_lag_seconds"))


def republished(messages: DataFrame) -> DataFrame:
    """Payloads appearing more than once, with their first position and copies."""
    groups = first_copies(messages).filter(F.col("n_copies") > 1)
    return groups.select(
        F.col("_first.topic_partition").alias("first_partition"), F.col("_first.msg_offset").alias("first_offset"),
        F.col("_first.link").alias("link"), F.col("n_copies").cast("long"), "first_ts", "last_ts")
