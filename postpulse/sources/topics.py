"""Topics: the Kafka transport and a folder transport with the same shape.

Jobs see a topic as rows of landed records ``topic, part_no, msg_offset,
log_ts, value``. On a cluster the transport is Kafka (it needs the
``spark-sql-kafka-0-10`` package on the classpath). Where no broker exists,
a *topic folder* stands in: each micro-batch's messages are written as Parquet
under ``batch=<id>``, overwriting on replay, so a re-run batch never adds a
message twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings for publishing: idempotent, all acknowledgements, retries,
# 5 requests in flight, snappy compression, 20 ms linger, 32 KiB batches.
PRODUCER_SETTINGS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": str(32 * 1024),
}


def kafka_source_options(servers: str, topic: str, max_records_per_trigger: int | None = None,
                         starting_offsets: str = "earliest", min_partitions: int | None = None,
                         group_id_prefix: str | None = None) -> dict[str, str]:
    """Source options: from the earliest offset, at most N records per micro-batch if given,
    topic partitions split into at least ``min_partitions`` tasks (no shuffle), and a
    consumer-group name prefix. Offsets are kept in the query's checkpoint, not the group."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting_offsets}
    if group_id_prefix:
        opts["groupIdPrefix"] = group_id_prefix
    if max_records_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_records_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic, **PRODUCER_SETTINGS}


def normalise_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka's columns renamed to the landed-record names the jobs use."""
    return df.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                     F.col("timestamp").alias("log_ts"), "value")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_records_per_trigger: int | None = None, min_partitions: int | None = None,
                      group_id_prefix: str | None = None) -> DataFrame:
    """A topic as a stream from the earliest offset, at most N records per micro-batch if given."""
    raw = (spark.readStream.format("kafka")
           .options(**kafka_source_options(servers, topic, max_records_per_trigger,
                                           min_partitions=min_partitions, group_id_prefix=group_id_prefix)).load())
    return normalise_kafka_columns(raw)


class KafkaTopic:
    """Publish to a Kafka topic without key. Spark's Kafka sink is at-least-once across
    a micro-batch replay; the idempotent producer removes retry duplicates within one."""

    keeps_offsets = False

    def __init__(self, servers: str, topic: str):
        self.servers, self.topic = servers, topic

    def publish(self, messages: DataFrame, batch_id: int | None = None) -> None:
        cols = [c for c in ("partition", "value") if c in messages.columns]
        (messages.select(*cols)
         .write.format("kafka").options(**kafka_sink_options(self.servers, self.topic)).save())


class TopicFolder:
    """A folder standing in for a topic; publishing a batch id twice replaces it."""

    keeps_offsets = True

    def __init__(self, path: str):
        self.path = path

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        target = os.path.join(self.path, f"batch={batch_id:012d}")
        messages.write.mode("overwrite").parquet(target)

    def read(self, spark: SparkSession) -> DataFrame:
        """All published messages, with the ``batch`` number they were published in."""
        return spark.read.parquet(self.path)
