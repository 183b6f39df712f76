"""Sinks for complaint records: the message topic and the JSON Lines archive."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.wire import encode_record


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: a Kafka topic, or a folder of message files with the same columns.

    The folder form stores ``value`` as binary Parquet, exactly what the
    topic's stream source hands over, and is readable by
    :func:`plaintive.sources.topic.read_topic_folder`.
    """

    servers: str | None = None
    topic: str | None = None
    folder: str | None = None


def encode_records(df: DataFrame) -> DataFrame:
    """One ``value`` string per record: compact wire JSON with NULL fields kept."""
    return df.select(encode_record().alias("value"))


def publish(df: DataFrame, sink: TopicSink) -> None:
    """Send one message per record."""
    values = encode_records(df)
    if sink.servers:
        (values.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", sink.servers).option("topic", sink.topic).save())
    else:
        values.select(F.col("value").cast("binary").alias("value")).write.mode("append").parquet(sink.folder)


def archive_jsonl(df: DataFrame, folder: str) -> str:
    """Append records to a JSON Lines archive folder; returns the folder this run added.

    Each run writes a new sub-folder, so existing lines always stay and a
    second run doubles the lines. Lines are UTF-8, hold one compact object
    with the wire keys in order, keep NULL fields and never contain a raw
    line break.
    """
    run = f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    encode_records(df).write.text(run)
    return run


def read_archive(spark, folder: str) -> DataFrame:
    """All lines of a JSON Lines archive folder, every run included (column ``value``)."""
    return spark.read.option("recursiveFileLookup", "true").text(folder)
