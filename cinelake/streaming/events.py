"""Consume, validate and route control messages."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cinelake.plans.events import decode_events, is_valid_message
from cinelake.schemas import TABLES
from cinelake.streaming.job import StreamJob, TableJob

DECODED_SCHEMA = (
    f"{TABLES['control_events']}, status string, source string, event_time timestamp_ntz, "
    "route string"
)


class EventRouter(StreamJob):
    """Writes each message exactly once to ``events/outcome=<outcome>/route=<route>``.

    The outcome is ``accepted`` or ``rejected``. The raw value is preserved so that rejected
    messages can be fixed and replayed.
    """

    def prepare(self, events: DataFrame) -> DataFrame:
        outcome = F.when(is_valid_message(), "accepted").otherwise("rejected")
        return decode_events(events).withColumn("outcome", outcome)

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        writer = writer.format("parquet").partitionBy("outcome", "route")
        return writer.option("path", f"{self.folder}/events")

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(f"{DECODED_SCHEMA}, outcome string")
        return reader.parquet(f"{self.folder}/events")


class TopicListener(TableJob):
    """Consumes one ``topic``, dead-lettering invalid messages to ``<folder>/unreadable_events``."""

    topic: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.unreadable = self.by_batch("unreadable_events", DECODED_SCHEMA)

    @abstractmethod
    def answer(self, messages: DataFrame, batch_id: int) -> None:
        """Handle a micro-batch's valid messages, which may be redelivered after a restart."""

    def prepare(self, events: DataFrame) -> DataFrame:
        return decode_events(events.filter(F.col("topic") == self.topic))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.unreadable.replace(
            batch.filter(~is_valid_message()).withColumn("batch_id", F.lit(batch_id))
        )
        self.answer(batch.filter(is_valid_message()), batch_id)
