"""Streaming queries over the stored topic.

Each query streams the ``complaint_messages`` table of a folder as a file
source, runs until every message available is processed (``availableNow``),
and returns the contents of its sink. The same job functions accept a Kafka
stream from :func:`plaintive.sources.topic.read_topic_kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import load_rule_set
from ..session import run_folder, use_rocksdb_state
from ..sources.tables import read_table
from ..sources.topic import read_topic_folder, read_topic_table
from ..streaming import ingest as S
from ..streaming.best_records import maintain_best_records, read_best_records
from ..streaming.recent_links import PASSED_DDL, drop_recent_repeats
from ..streaming.settle import SETTLED_DDL, settle_severity
from . import labels as _labels
from . import topic as _topic
from ._sql import brand_of, clean_of, sector_of

REPLIES_DDL = "batch_id bigint, links array<string>, texts array<string>, reply string, replied_at timestamp"


def _stream(spark: SparkSession, base: str) -> DataFrame:
    return read_topic_table(spark, base, "complaint_messages")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_topic_append(spark: SparkSession, base: str) -> DataFrame:
    """Append every topic message, decoded, to a Parquet raw table; return the table."""
    root = run_folder(spark, "ingest-append")
    _run(S.ingest_append(_stream(spark, base), f"{root}/raw", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/raw", S.RAW_DDL)


def ingest_topic_batched(spark: SparkSession, base: str, every: str = "60 seconds") -> DataFrame:
    """Ingest on a 60-second trigger, one folder per batch; return the union of the batch folders."""
    root = run_folder(spark, "ingest-batched")
    query = S.ingest_batched(_stream(spark, base), f"{root}/raw", f"{root}/checkpoint", every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return S.read_sink(spark, f"{root}/raw", S.RAW_DDL + ", batch_id int").drop("batch_id")


def stream_dedup_links(spark: SparkSession, base: str) -> DataFrame:
    """Each link of the topic stream exactly once."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "dedup-links")
    _run(S.dedup_links(_stream(spark, base), f"{root}/links", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/links", "link string, title string, body string, collected_at string")


def stream_dedup_recent_links(spark: SparkSession, base: str) -> DataFrame:
    """The messages of the topic stream without those that repeat a link within a week."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "recent-links")
    _run(drop_recent_repeats(_stream(spark, base), f"{root}/messages", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/messages", PASSED_DDL)


def stream_new_links_vs_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Each link of the topic stream once, unless the seen-link ledger already holds it."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "new-links")
    ledger = read_table(spark, base, "seen_links")
    _run(S.new_links_vs_ledger(_stream(spark, base), ledger, f"{root}/links", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/links", "link string, title string, body string")


def stream_severity_triage(spark: SparkSession, base: str) -> DataFrame:
    """Arriving complaints cleaned and rule-labelled, undecided ones marked for the model."""
    root = run_folder(spark, "triage")
    rules = read_table(spark, base, "keyword_rules")
    _run(S.severity_triage(_stream(spark, base), load_rule_set(rules, "severity_high"),
                           load_rule_set(rules, "severity_low"), f"{root}/triage", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/triage", "topic_partition int, msg_offset bigint, link string, "
                                                 "clean_text string, rule_decision string")


def stream_settle_severity(spark: SparkSession, base: str) -> DataFrame:
    """Every arriving complaint with its severity, from rules or from the first model reply within 30 days.

    Once both stored streams are worked off, a mark says that nothing more will come, and the job
    goes on from its checkpoint to settle the complaints that still wait.
    """
    use_rocksdb_state(spark)
    root = run_folder(spark, "settle-severity")
    rules = read_table(spark, base, "keyword_rules")
    high, low = load_rule_set(rules, "severity_high"), load_rule_set(rules, "severity_low")
    for ended in ("false", "true"):
        spark.range(1).filter(ended).select(F.lit("2200-01-01").cast("timestamp").alias("at")).write.mode("append").parquet(f"{root}/marks")
        replies = read_topic_table(spark, base, "severity_replies", schema=REPLIES_DDL)
        marks = read_topic_folder(spark, f"{root}/marks", schema="at timestamp")
        _run(settle_severity(_stream(spark, base), replies, marks, high, low, f"{root}/settled", f"{root}/checkpoint"))
    return S.read_sink(spark, f"{root}/settled", SETTLED_DDL)


def maintain_complaint_table(spark: SparkSession, base: str) -> DataFrame:
    """One best record per complaint link, maintained over the topic stream."""
    root = run_folder(spark, "best-records")
    _run(maintain_best_records(_stream(spark, base), f"{root}/table", f"{root}/checkpoint"))
    return read_best_records(spark, f"{root}/table")


def stream_brand_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Messages per brand and hour of broker time, as a continuously updated aggregate."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "brand-hourly")
    _run(S.brand_hourly_counts(_stream(spark, base), f"{root}/totals", f"{root}/checkpoint"))
    return S.hourly_counts(spark, f"{root}/totals")


def stream_sector_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running message and distinct-link totals per sector over the topic stream."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "sector-totals")
    rules = load_rule_set(read_table(spark, base, "keyword_rules"), "sector")
    _run(S.sector_link_counts(_stream(spark, base), rules, f"{root}/totals", f"{root}/checkpoint"))
    return S.sector_running_totals(spark, f"{root}/totals")


def stream_sentinel_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Hours of broker time with at least 5 complaints and over 20% sentinel bodies."""
    use_rocksdb_state(spark)
    root = run_folder(spark, "sentinel-hours")
    _run(S.sentinel_hours(_stream(spark, base), f"{root}/totals", f"{root}/checkpoint"))
    return S.sentinel_alerts(spark, f"{root}/totals")


def stream_quarantine_bad_records(spark: SparkSession, base: str) -> DataFrame:
    """Every message routed to the raw table (``ok``) or the quarantine with its reason; both returned."""
    root = run_folder(spark, "quarantine")
    _run(S.route_records(_stream(spark, base), f"{root}/raw", f"{root}/quarantine", f"{root}/checkpoint"))
    cols = ["topic_partition", "msg_offset", "status", "title", "body", "link", "collected_at"]
    ok = S.read_sink(spark, f"{root}/raw", S.RAW_DDL + ", batch_id int").withColumn("status", F.lit("ok"))
    bad = S.read_sink(spark, f"{root}/quarantine", S.RAW_DDL + ", status string, batch_id int")
    return ok.select(*cols).unionByName(bad.select(*cols))

# Reference SQL (DuckDB) for the streams whose final result is fully determined.
_D = f"({_topic._DECODED})"
INGEST_TOPIC_APPEND_SQL = _topic.DECODE_TOPIC_RECORDS_SQL
INGEST_TOPIC_BATCHED_SQL = _topic.DECODE_TOPIC_RECORDS_SQL
MAINTAIN_COMPLAINT_TABLE_SQL = (
    f"SELECT link, {brand_of('link')} AS brand, title, body, collected_at FROM (SELECT *, row_number() OVER (PARTITION BY link ORDER BY "
    "(body IS NOT NULL AND trim(regexp_replace(body, '[\\s\\p{Z}]', ' ', 'g')) <> '' AND body NOT IN ('Metin bulunamadı', 'Bağlantı Hatası')) DESC, "
    "try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') ASC NULLS LAST, title ASC NULLS LAST, body ASC NULLS LAST, "
    f"collected_at ASC NULLS LAST) AS rn FROM {_D} WHERE link IS NOT NULL) WHERE rn = 1")
STREAM_DEDUP_RECENT_LINKS_SQL = (
    "WITH RECURSIVE m AS (SELECT *, row_number() OVER (PARTITION BY link ORDER BY broker_ts, topic_partition, msg_offset) AS nth "
    f"FROM {_D} WHERE link IS NOT NULL), "
    "passed AS (SELECT link, 1::BIGINT AS nth, broker_ts FROM m WHERE nth = 1 UNION ALL "
    "SELECT p.link, min(m.nth), min(m.broker_ts) FROM passed p JOIN m ON m.link = p.link AND m.broker_ts > p.broker_ts + INTERVAL 7 DAY GROUP BY p.link) "
    "SELECT topic_partition, msg_offset, broker_ts, title, body, link, collected_at FROM m SEMI JOIN passed USING (link, nth)")
STREAM_SEVERITY_TRIAGE_SQL = (
    f"SELECT topic_partition, msg_offset, link, clean_text, {_labels._decision('clean_text')} AS rule_decision "
    f"FROM (SELECT *, {clean_of('body')} AS clean_text FROM {_D}) WHERE clean_text IS NOT NULL")
STREAM_SETTLE_SEVERITY_SQL = (
    f"WITH m AS (SELECT *, {_labels._decision('clean_text')} AS rule FROM (SELECT *, {clean_of('body')} AS clean_text FROM {_D}) WHERE clean_text IS NOT NULL), "
    f"l AS (SELECT u.*, r.replied_at FROM ({_labels.UNPACK_SEVERITY_REPLIES_SQL}) u JOIN severity_replies r USING (batch_id) WHERE severity_source = 'model'), "
    "f AS (SELECT topic_partition, msg_offset, min({'replied_at': l.replied_at, 'batch_id': l.batch_id, 'position': l.position, 'severity': l.severity}) AS x "
    "FROM m JOIN l ON m.link = l.link AND l.replied_at BETWEEN m.broker_ts AND m.broker_ts + INTERVAL 30 DAY WHERE rule = 'llm' GROUP BY 1, 2) "
    "SELECT topic_partition, msg_offset, link, clean_text, CASE WHEN rule <> 'llm' THEN rule ELSE coalesce(x.severity, 'orta') END AS severity, "
    "CASE WHEN rule <> 'llm' THEN 'rule' WHEN x IS NULL THEN 'fallback' ELSE 'model' END AS severity_source, x.replied_at AS replied_at "
    "FROM m LEFT JOIN f USING (topic_partition, msg_offset)")
STREAM_BRAND_HOURLY_COUNTS_SQL = (
    f"SELECT date_trunc('hour', broker_ts) AS window_start, {brand_of('link')} AS brand, count(*) AS n_messages "
    f"FROM {_D} WHERE {brand_of('link')} IS NOT NULL GROUP BY 1, 2")
STREAM_SECTOR_RUNNING_TOTALS_SQL = (
    f"SELECT {sector_of('b')} AS sector, count(*) AS n_messages, count(DISTINCT link) AS n_links FROM "
    f"(SELECT link, {brand_of('link')} AS b FROM {_D} WHERE link IS NOT NULL) GROUP BY 1")
STREAM_SENTINEL_ALERTS_SQL = (
    "SELECT date_trunc('hour', broker_ts) AS window_start, count(*) AS n_messages, "
    "count(*) FILTER (WHERE body IN ('Metin bulunamadı', 'Bağlantı Hatası')) AS n_sentinel, "
    "count(*) FILTER (WHERE body IN ('Metin bulunamadı', 'Bağlantı Hatası')) / count(*) AS share "
    "FROM (SELECT broker_ts, CASE WHEN json_type(decode(value), '$.metin') = 'VARCHAR' THEN decode(value)->>'$.metin' END AS body "
    "FROM complaint_messages WHERE coalesce(try(json_type(decode(value))) = 'OBJECT', false)) GROUP BY 1 "
    "HAVING count(*) >= 5 AND count(*) FILTER (WHERE body IN ('Metin bulunamadı', 'Bağlantı Hatası')) / count(*) > 0.2")
STREAM_QUARANTINE_BAD_RECORDS_SQL = (
    "SELECT topic_partition, msg_offset, CASE "
    "WHEN NOT coalesce(try(json_type(try(decode(value)))) = 'OBJECT', false) THEN 'undecodable' "
    "WHEN link IS NULL THEN 'no_link' "
    "WHEN try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_timestamp' "
    "WHEN epoch_us(broker_ts) - epoch_us(CAST(try_strptime(collected_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) > 86400000000 "
    "THEN 'late' ELSE 'ok' END AS status, title, body, link, collected_at "
    f"FROM (SELECT d.*, m.value FROM {_D} d JOIN complaint_messages m USING (topic_partition, msg_offset))")
