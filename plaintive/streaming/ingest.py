"""Streaming jobs over the complaint topic.

Sinks are chosen for exactly-once results under restarts:

* stateless appends use the file sink, whose log commits each micro-batch
  once;
* ``foreachBatch`` jobs write one folder per batch id and replace it when a
  batch is replayed, so a restart in the middle of a batch adds nothing twice;
* stateful aggregations run in update mode without a watermark (every
  message counts however late it arrives) and append the updated groups of
  each batch to a table; its latest rows are the current totals (:mod:`plaintive.sources.keyed`).

State lives in the checkpoint; :func:`plaintive.session.use_rocksdb_state`
selects the RocksDB state store for large state.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import with_computed
from ..functions.keywords import RuleSet, first_label
from ..functions.links import brand_from_link
from ..functions.text import clean_text, normalize_brand
from ..functions.times import parse_collected_utc
from ..functions.wire import decode_value, is_json_object, message_text
from ..operators.complaints import first_per_key
from ..operators.severity import rule_decision
from ..schemas import FALLBACK_SECTOR, RECORD_COLUMNS, SENTINEL_BODIES
from ..sources.keyed import add_changes, read_keyed

log = logging.getLogger(__name__)

#: Jobs stop once they have worked off what is there; pass another trigger, such as
#: ``{"processingTime": "60 seconds"}``, to keep them running.
BACKLOG = {"availableNow": True}

POSITION = ("topic_partition", "msg_offset")


RAW_DDL = ("topic_partition int, msg_offset bigint, title string, body string, link string, "
           "collected_at string")


def read_sink(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A sink's rows read with a known schema; empty when nothing was written yet.

    A stream that saw no messages leaves a file sink without data files, and
    ``foreachBatch`` jobs create no folder at all; both read as empty.
    """
    from ..sources.tables import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(path)


def decoded(stream: DataFrame) -> DataFrame:
    """Messages with position, broker time and the four decoded fields."""
    return with_computed(stream.select(*POSITION, "broker_ts", "value"), "_r", decode_value("value")).select(
        *POSITION, "broker_ts", *[f"_r.{c}" for c in RECORD_COLUMNS])


def _writer(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or BACKLOG)).start()


def replace_batch_folder(path: str):
    """A ``foreachBatch`` function writing each non-empty batch to ``path/batch_id=<id>``, replacing it on replay.

    The batch is persisted and counted once, so the source is read once, an
    empty batch writes nothing, and metrics observed on the stream count
    every row exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n = batch.count()
            if n == 0:
                return
            batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
            log.info("batch %d: %d rows written", batch_id, n)
        finally:
            batch.unpersist()
    return write


def ingest_append(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every decoded message to a Parquet raw table (file sink, exactly once)."""
    rows = decoded(stream).select(*POSITION, *RECORD_COLUMNS)
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path)
    return _writer(writer, checkpoint, trigger)


def ingest_batched(stream: DataFrame, path: str, checkpoint: str, every: str = "60 seconds") -> StreamingQuery:
    """Ingest on a processing-time trigger, one output folder per batch id; empty batches write nothing.

    Each batch's row count is observed as the metric ``rows`` of the query
    progress, and can be recomputed any time with :func:`batch_counts`.
    """
    rows = decoded(stream).select(*POSITION, *RECORD_COLUMNS).observe("rows", F.count(F.lit(1)).alias("n_rows"))
    return (rows.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime=every)
            .foreachBatch(replace_batch_folder(path)).start())


def observed_counts(query: StreamingQuery, metric: str = "rows") -> list[tuple[int, int]]:
    """``(batch_id, n_rows)`` of the recent micro-batches, from the query's observed metrics."""
    out = []
    for progress in query.recentProgress:
        observed = (progress.get("observedMetrics") or {}).get(metric)
        if observed is not None:
            out.append((int(progress["batchId"]), int(observed["n_rows"])))
    return out


def batch_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows written per batch id by :func:`ingest_batched`."""
    return read_sink(spark, path, RAW_DDL + ", batch_id int").groupBy("batch_id").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def dedup_links(stream: DataFrame, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Emit each non-NULL link once, across micro-batches and restarts (state in the checkpoint)."""
    rows = decoded(stream).filter(F.col("link").isNotNull()).select("link", "title", "body", "collected_at")
    out = rows.dropDuplicates(["link"])
    return out.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG)).start()


def new_links_vs_ledger(stream: DataFrame, ledger: DataFrame, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Emit each link once if it is not in the static seen-link ledger."""
    rows = decoded(stream).filter(F.col("link").isNotNull()).select("link", "title", "body")
    unseen = rows.join(ledger.select("link").distinct(), "link", "left_anti")
    return unseen.dropDuplicates(["link"]).writeStream.format("parquet").outputMode("append") \
        .option("path", path).option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG)).start()


def severity_triage(stream: DataFrame, high: RuleSet, low: RuleSet, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Clean and rule-label arriving complaints; undecided ones carry ``llm`` for the model."""
    rows = decoded(stream).withColumn("clean_text", clean_text("body")).filter(F.col("clean_text").isNotNull())
    labeled = rule_decision(rows.select(*POSITION, "link", "clean_text"), "clean_text", high, low)
    return labeled.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG)).start()


def _keep_totals(agg: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append each batch's updated groups to a table, with the number of the batch."""
    return (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG))
            .foreachBatch(lambda batch, batch_id: add_changes(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)).start())


def _totals(spark: SparkSession, path: str, ddl: str, *keys: str) -> DataFrame:
    """Each group as its latest batch left it."""
    return read_keyed(spark, path, ddl, lambda rows: first_per_key(rows, list(keys), [F.col("batch_id").desc()])).drop("batch_id")


HOURLY_DDL = "window_start timestamp, brand string, n_messages bigint, batch_id bigint"
SECTOR_DDL = "sector string, link string, n_messages bigint, batch_id bigint"
SENTINEL_DDL = "window_start timestamp, n_messages bigint, n_sentinel bigint, batch_id bigint"


def brand_hourly_counts(stream: DataFrame, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Messages per (hour of broker time, brand), updated every micro-batch; :func:`hourly_counts` reads them."""
    rows = decoded(stream).withColumn("brand", brand_from_link("link")).filter(F.col("brand").isNotNull())
    agg = rows.groupBy(F.window("broker_ts", "1 hour").start.alias("window_start"), "brand") \
        .agg(F.count(F.lit(1)).alias("n_messages"))
    return _keep_totals(agg, path, checkpoint, trigger)


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    return _totals(spark, path, HOURLY_DDL, "window_start", "brand")


def sector_link_counts(stream: DataFrame, sector_rules: RuleSet, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Messages per (sector, link), updated every micro-batch; rolled up by :func:`sector_running_totals`.

    The sector comes from the static sector rules, applied to each message's
    normalised brand.
    """
    rows = decoded(stream).filter(F.col("link").isNotNull())
    norm = normalize_brand(brand_from_link("link"))
    label = first_label(norm, sector_rules)
    sector = F.when(norm.isNull() | (norm == ""), F.lit(FALLBACK_SECTOR)).otherwise(F.coalesce(label, F.lit(FALLBACK_SECTOR)))
    agg = rows.groupBy(sector.alias("sector"), "link").agg(F.count(F.lit(1)).alias("n_messages"))
    return _keep_totals(agg, path, checkpoint, trigger)


def sector_running_totals(spark: SparkSession, path: str) -> DataFrame:
    per_link = _totals(spark, path, SECTOR_DDL, "sector", "link")
    return per_link.groupBy("sector").agg(F.sum("n_messages").cast("long").alias("n_messages"),
                                          F.count(F.lit(1)).cast("long").alias("n_links"))


def sentinel_hours(stream: DataFrame, path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Per hour of broker time: decodable messages and those with a sentinel body, updated every batch."""
    rows = stream.filter(is_json_object(message_text("value"))).select(
        "broker_ts", decode_value("value")["body"].alias("body"))
    agg = rows.groupBy(F.window("broker_ts", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.sum(F.coalesce(F.col("body").isin(*SENTINEL_BODIES), F.lit(False)).cast("long")).alias("n_sentinel"))
    return _keep_totals(agg, path, checkpoint, trigger)


def sentinel_alerts(spark: SparkSession, path: str, min_messages: int = 5, min_share: float = 0.2) -> DataFrame:
    hours = _totals(spark, path, SENTINEL_DDL, "window_start")
    hours = hours.withColumn("share", F.col("n_sentinel") / F.col("n_messages"))
    return hours.filter((F.col("n_messages") >= min_messages) & (F.col("share") > min_share)).select(
        "window_start", F.col("n_messages").cast("long"), F.col("n_sentinel").cast("long"), "share")


def quarantine_status(late_after_seconds: int = 86_400):
    """Status of a message: undecodable, no_link, bad_timestamp, late or ok (first that applies)."""
    obj = is_json_object(message_text("value"))
    collected = parse_collected_utc("collected_at")
    late = (F.unix_micros("broker_ts") - F.unix_micros(collected)) > F.lit(late_after_seconds * 1_000_000)
    return (F.when(~obj, F.lit("undecodable")).when(F.col("link").isNull(), F.lit("no_link"))
            .when(collected.isNull(), F.lit("bad_timestamp")).when(late, F.lit("late")).otherwise(F.lit("ok")))


def route_records(stream: DataFrame, raw_path: str, quarantine_path: str, checkpoint: str,
        trigger: dict | None = None) -> StreamingQuery:
    """Write ``ok`` messages to the raw table and the rest, with a reason, to a quarantine table."""
    rows = stream.select(*POSITION, "broker_ts", "value", decode_value("value").alias("_r")) \
        .select(*POSITION, "broker_ts", "value", *[f"_r.{c}" for c in RECORD_COLUMNS])
    routed = rows.withColumn("status", quarantine_status()).drop("value", "broker_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ok = batch.filter(F.col("status") == "ok").drop("status")
            bad = batch.filter(F.col("status") != "ok")
            if not ok.isEmpty():
                ok.write.mode("overwrite").parquet(f"{raw_path}/batch_id={batch_id}")
            if not bad.isEmpty():
                bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return (routed.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or BACKLOG))
            .foreachBatch(write).start())
