"""The complaint topic as a stream (Kafka or a folder of message files) or as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import MESSAGE_SCHEMA


def read_topic_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a Kafka topic; columns ``topic_partition, msg_offset, broker_ts, value``.

    Needs the Spark Kafka connector on the classpath. ``max_offsets_per_trigger``
    limits the messages of one micro-batch, so that a backlog is worked off in steps.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                        F.col("timestamp").alias("broker_ts"), "value")


def read_topic_folder(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, schema=MESSAGE_SCHEMA) -> DataFrame:
    """Stream message files (Parquet, by default with the topic's columns) as they appear in a folder.

    New files are picked up once each, tracked in the query's checkpoint, so a
    restart neither loses nor repeats a file.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_topic_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None, schema=MESSAGE_SCHEMA) -> DataFrame:
    """Stream a stored topic table, whether it is one Parquet file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}.parquet")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return read_topic_folder(spark, path.toString(), max_files_per_trigger=max_files_per_trigger, schema=schema)
    return read_topic_folder(spark, base, f"{name}.parquet", max_files_per_trigger, schema)
