"""Queries over the complaint topic as stored (``complaint_messages``), and the record sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import topic as T
from ..session import run_folder
from ..sources import sinks
from ..sources.tables import read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "complaint_messages")


def decode_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """A bounded read of the topic decoded into the four complaint fields."""
    return T.decode(_messages(spark, base))


def topic_decode_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: empty, undecodable, link-less, sentinel and republished messages."""
    return T.decode_quality(_messages(spark, base))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per broker day: messages that arrived more than a day after collection, or before it."""
    return T.late_arrivals(_messages(spark, base))


def republished_messages(spark: SparkSession, base: str) -> DataFrame:
    """Payloads that appear more than once on the topic."""
    return T.republished(_messages(spark, base))


def publish_records_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Send one wire-JSON message per stored raw record; returns the messages as text.

    Without a broker the messages go to a topic folder in the shared work area.
    """
    raw = read_table(spark, base, "raw_complaints")
    folder = run_folder(spark, "topic")
    sinks.publish(raw, sinks.TopicSink(folder=folder))
    return spark.read.parquet(folder).selectExpr("CAST(value AS STRING) AS value")


def archive_records_jsonl(spark: SparkSession, base: str) -> DataFrame:
    """Append every stored raw record to a JSON Lines archive; returns the lines this run added."""
    raw = read_table(spark, base, "raw_complaints")
    added = sinks.archive_jsonl(raw, run_folder(spark, "archive"))
    return spark.read.text(added).withColumnRenamed("value", "line")


def _field(key: str, name: str) -> str:
    path = f"'$.{key}'"
    return (f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN j->>{path} WHEN json_type(j, {path}) = 'NULL' THEN NULL "
            f"ELSE CAST(j->{path} AS VARCHAR) END AS {name}")


_DECODED = (
    "SELECT topic_partition, msg_offset, broker_ts, "
    + ", ".join(_field(k, n) for k, n in (("baslik", "title"), ("metin", "body"), ("link", "link"), ("timestamp", "collected_at")))
    + " FROM (SELECT *, CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j "
    "FROM complaint_messages)")
DECODE_TOPIC_RECORDS_SQL = f"SELECT topic_partition, msg_offset, title, body, link, collected_at FROM ({_DECODED})"
LATE_ARRIVAL_REPORT_SQL = (
    "SELECT CAST(broker_ts AS DATE) AS day, count(*) AS n_messages, count(*) FILTER (WHERE lag > 86400) AS n_late, "
    "count(*) FILTER (WHERE lag < 0) AS n_ahead, max(lag) AS max_lag_seconds FROM ("
    "SELECT broker_ts, CAST(trunc((epoch_us(broker_ts) - epoch_us(CAST(try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))) / 1000000) AS BIGINT) AS lag "
    f"FROM ({_DECODED}) "
    "WHERE try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY 1")
REPUBLISHED_MESSAGES_SQL = (
    "SELECT arg_min(topic_partition, (broker_ts, topic_partition, msg_offset)) AS first_partition, "
    "arg_min(msg_offset, (broker_ts, topic_partition, msg_offset)) AS first_offset, "
    "CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value)->>'$.link' END AS link, "
    "count(*) AS n_copies, min(broker_ts) AS first_ts, max(broker_ts) AS last_ts "
    "FROM complaint_messages WHERE value IS NOT NULL AND octet_length(value) > 0 GROUP BY value HAVING count(*) > 1")
TOPIC_DECODE_QUALITY_SQL = (
    "WITH m AS (SELECT topic_partition, msg_offset, broker_ts, value, "
    "(value IS NULL OR octet_length(value) = 0) AS empty, "
    "coalesce(try(json_type(try(decode(value)))) = 'OBJECT', false) AS obj FROM complaint_messages), "
    "f AS (SELECT *, CASE WHEN obj THEN json_type(decode(value), '$.link') END AS lt, "
    "CASE WHEN obj AND json_type(decode(value), '$.metin') = 'VARCHAR' THEN decode(value)->>'$.metin' END AS metin FROM m), "
    "r AS (SELECT topic_partition, count(*) FILTER (WHERE rn > 1) AS n_rep FROM (SELECT topic_partition, row_number() "
    "OVER (PARTITION BY value ORDER BY broker_ts, topic_partition, msg_offset) AS rn FROM m WHERE NOT empty) GROUP BY 1), "
    "p AS (SELECT topic_partition, count(*) AS n_messages, count(*) FILTER (WHERE empty) AS n_empty, "
    "count(*) FILTER (WHERE NOT empty AND NOT obj) AS n_undecodable, "
    "count(*) FILTER (WHERE obj AND (lt IS NULL OR lt = 'NULL')) AS n_missing_link, "
    "count(*) FILTER (WHERE obj AND metin IN ('Metin bulunamadı', 'Bağlantı Hatası')) AS n_sentinel_body "
    "FROM f GROUP BY 1) "
    "SELECT p.*, coalesce(r.n_rep, 0) AS n_republished FROM p LEFT JOIN r USING (topic_partition)")
