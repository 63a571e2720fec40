"""Readers for message topics in the Kafka record layout.

Every topic has the columns a Kafka reader gets: ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestampType``.
Topics are read either from a broker (Spark's Kafka source, when its
package is on the classpath) or from Parquet files holding captured records
in the same layout, which is how topics are archived, replayed and tested.
A folder of such files read as a stream behaves like a topic: each new file
is new records, and ``max_files_per_trigger`` bounds a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

RAW_TOPIC = "user_activity"
ENRICHED_TOPIC = "enriched_activity"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All captured records of a topic, as a batch DataFrame."""
    return spark.read.schema(TOPIC_DDL).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Captured records of a topic as an unbounded stream.

    ``path`` is a folder; files that appear in it later become later
    micro-batches. ``glob`` picks files by name within the folder.
    """
    reader = spark.readStream.schema(TOPIC_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = RAW_TOPIC,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic as a stream (needs Spark's Kafka package).

    A first run starts at ``starting_offsets``; later runs resume from the
    query's checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Every record of a Kafka topic from the earliest offsets, as a batch."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
