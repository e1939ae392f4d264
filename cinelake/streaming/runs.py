"""Streaming job that tracks the live status of ingest runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import SECONDS_PER_HOUR, seconds_between
from cinelake.operators.ranking import latest_per_key
from cinelake.plans.runs import run_status
from cinelake.schemas import TASK_ORDER
from cinelake.streaming.job import TableJob
from cinelake.streaming.tables import KeyedTable


class RunBoard(TableJob):
    """Maintain one row per run with its status and latest event.

    A running run is ``stalled`` when its latest event lags the stream's latest event by more than
    ``silence_s`` seconds. This can change without a new event for the run, so it is computed at
    read time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, silence_s: int = SECONDS_PER_HOUR
    ):
        super().__init__(spark, folder)
        self.silence_s = silence_s
        self.tasks = KeyedTable(
            self.store,
            "tasks",
            "run_id bigint, task_id string, state string, ts timestamp_ntz, event_id bigint",
            ["run_id", "task_id"],
            TASK_ORDER,
        )
        self.runs = KeyedTable(
            self.store,
            "runs",
            "run_id bigint, status string, tasks bigint, last_task string, last_ts timestamp_ntz",
            ["run_id"],
        )

    def prepare(self, task_events: DataFrame) -> DataFrame:
        return task_events.select(
            "run_id", "task_id", F.col("status").alias("state"), *TASK_ORDER
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        task_events = batch.unionByName(self.tasks.before(batch_id, batch, "run_id"))
        by_run = latest_per_key(task_events, self.tasks.keys, TASK_ORDER).groupBy(
            "run_id"
        )
        runs = by_run.agg(
            run_status().alias("status"),
            F.count("*").alias("tasks"),
            F.max_by("task_id", F.struct(*TASK_ORDER)).alias("last_task"),
            F.max("ts").alias("last_ts"),
        )
        self.runs.put(batch_id, runs)
        self.tasks.put(batch_id, latest_per_key(batch, self.tasks.keys, TASK_ORDER))

    def result(self) -> DataFrame:
        runs = self.runs.read()
        is_idle = (
            seconds_between("last_ts", runs.agg(F.max("last_ts")).scalar())
            > self.silence_s
        )
        return runs.withColumn("stalled", (F.col("status") == "running") & is_idle)
