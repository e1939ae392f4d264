"""Topics for keyed control messages, backed by a file system or a Kafka cluster.

Messages are sent as rows of ``topic``, ``msg_key`` and ``msg_value``. Received messages also have
an ``event_id`` and a ``received_at`` timestamp.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.sources import files

_FOLDER_SCHEMA = "event_id bigint, msg_key string, msg_value string, received_at timestamp_ntz, topic string"


class Topics(Protocol):
    """The interface for producing and consuming messages."""

    def send(self, messages: DataFrame) -> None:
        """Deliver each message to its topic at least once, or raise."""

    def stream(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""


class FolderTopics:
    """File-backed topics, with one folder of JSON Lines files per topic."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        # The stream's source folder must exist even if a listener starts before the first message.
        file_system, path = files.resolve_hadoop_path(spark, root)
        file_system.mkdirs(path)

    def send(self, messages: DataFrame) -> None:
        metadata = {"event_id": F.xxhash64(F.uuid()), "received_at": F.localtimestamp()}
        messages.withColumns(metadata).write.partitionBy("topic").json(
            self.root, "append"
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.json(self.root, _FOLDER_SCHEMA)

    def read(self) -> DataFrame:
        """Return all messages sent so far as a batch DataFrame."""
        return self.spark.read.json(self.root, _FOLDER_SCHEMA)


class KafkaTopics:
    """Kafka-backed topics. The Spark session requires the ``spark-sql-kafka`` package.

    ``start`` sets the starting offsets for a new stream: ``earliest`` or ``latest``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topics: Sequence[str],
        start: str = "earliest",
    ):
        self.spark = spark
        self.topics = topics
        self.start = start
        self.options = {"kafka.bootstrap.servers": servers}

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.save(format="kafka", **self.options)

    def stream(self) -> DataFrame:
        records = self.spark.readStream.options(**self.options).load(
            format="kafka", subscribe=",".join(self.topics), startingOffsets=self.start
        )
        return parse_kafka_records(records)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, encoding keys and values as UTF-8."""
    return messages.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the received-message schema."""
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("event_id"),
        "topic",
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
    )
