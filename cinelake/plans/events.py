"""Control messages that signal landed data and completed loads. They contain no movie data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import (
    to_calendar_date,
    format_timestamp,
    parse_time,
    format_timestamped_name,
)
from cinelake.functions.json_text import parse_object
from cinelake.plans.runs import LANDING_TASK
from cinelake.sources.topics import Topics

NEW_DATA = "new_data"
UPDATE_WAREHOUSE = "update_warehouse"
# Maps each topic to the "source" field of its messages.
SOURCES = {NEW_DATA: "etl_process", UPDATE_WAREHOUSE: "update_process"}


def to_messages(
    df: DataFrame, topic: str, event_time: Column | str, sent_at: str | None = None
) -> DataFrame:
    """Build one JSON message per row for ``topic``, keyed by ``sent_at`` or else ``event_time``."""
    payload = F.struct(
        F.lit(topic).alias("status"),
        format_timestamp(event_time).alias("timestamp"),
        F.lit(SOURCES[topic]).alias("source"),
    )
    return df.select(
        F.lit(topic).alias("topic"),
        format_timestamped_name(topic, sent_at or event_time).alias("msg_key"),
        F.to_json(payload).alias("msg_value"),
    )


def send_message(
    spark: SparkSession, topics: Topics, topic: str, event_time: datetime
) -> None:
    """Publish one message to ``topic`` with the local ``event_time``, raising on failure."""
    timestamp = F.lit(event_time.isoformat()).cast("timestamp_ntz")
    topics.send(to_messages(spark.range(1, numPartitions=1), topic, timestamp))


def build_trigger_messages(task_events: DataFrame, etl_log: DataFrame) -> DataFrame:
    """Build ``new_data`` per run that landed data, and ``update_warehouse`` per successful load."""
    landed_runs = (
        task_events.filter(
            (F.col("task_id") == LANDING_TASK) & (F.col("status") == "success")
        )
        .groupBy("run_id")
        .agg(F.min("ts").alias("ts"))
    )
    successful_loads = etl_log.filter(F.col("status") == "SUCCESS")
    return to_messages(landed_runs, NEW_DATA, "ts").unionByName(
        to_messages(
            successful_loads,
            UPDATE_WAREHOUSE,
            F.col("execution_date").cast("timestamp_ntz"),
        )
    )


def decode_events(events: DataFrame) -> DataFrame:
    """Decode batch or streaming messages from the known topics and assign each a ``route``.

    The route is the topic for a valid message, and ``undecodable`` or ``bad_timestamp`` for an
    invalid one.
    """
    route = (
        F.when(F.col("value").isNull(), "undecodable")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .otherwise(F.col("topic"))
    )
    return (
        events.filter(F.col("topic").isin(*SOURCES))
        .withColumn(
            "value", parse_object("msg_value", ["status", "timestamp", "source"])
        )
        .withColumn("event_time", parse_time("value.timestamp"))
        .select(
            *events.columns,
            "value.status",
            "value.source",
            "event_time",
            route.alias("route")
        )
    )


def is_valid_message() -> Column:
    """Return a predicate that is true for decoded messages routed to a known topic."""
    return F.col("route").isin(*SOURCES)


def announcements(decoded: DataFrame) -> DataFrame:
    """Return the ``load_date`` of each valid ``new_data`` message."""
    return decoded.filter(F.col("route") == NEW_DATA).select(
        to_calendar_date("event_time").alias("load_date")
    )
