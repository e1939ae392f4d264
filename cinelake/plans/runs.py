"""Ingest run reports built from task status events.

Events are aggregated with ``min``, ``max`` and ``max_by``, so duplicate and out-of-order events
do not affect the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clock import to_calendar_date, seconds_between
from cinelake.operators.quantiles import exact_quantiles
from cinelake.schemas import TASK_ORDER

# Task ids reported by an ingest run, in execution order.
CRAWL_TASK = "craw_data"
CONVERT_TASK = "convert_to_json"
LANDING_TASK = "load_to_datalake"
ANNOUNCE_TASK = "trigger_kafka_etl"


def run_status() -> Column:
    """Aggregate task ``state`` into a run status: running until all end, then failed or success."""
    return (
        F.when(F.bool_or(~_has_ended()), "running")
        .when(F.bool_or(_in_state("failed")), "failed")
        .otherwise("success")
    )


def task_status_report(task_events: DataFrame) -> DataFrame:
    """Return the status, latest attempt timing and error for each task in each run."""
    end_time = F.when(_has_ended(), F.col("last_ts"))
    return _aggregate_task_executions(task_events).select(
        "run_id",
        "task_id",
        F.when(_has_ended(), F.col("state")).otherwise("running").alias("status"),
        F.col("last_start").alias("start_time"),
        end_time.alias("end_time"),
        seconds_between("last_start", end_time).alias("duration_s"),
        F.when(_in_state("failed"), F.col("error")).alias("error"),
    )


def run_status_rollup(task_events: DataFrame) -> DataFrame:
    """Return each run's status, task counts and, if it has ended, its duration."""
    tasks_by_run = _aggregate_task_executions(task_events).groupBy("run_id")
    return tasks_by_run.agg(
        run_status().alias("status"),
        F.count("*").alias("tasks"),
        F.count_if(_in_state("success")).alias("succeeded"),
        F.count_if(_in_state("failed")).alias("failed"),
        F.min("first_ts").alias("start_time"),
        F.when(F.bool_and(_has_ended()), F.max("last_ts")).alias("end_time"),
    ).withColumn("duration_s", seconds_between("start_time", "end_time"))


def task_reliability(task_events: DataFrame) -> DataFrame:
    """Return outcome counts and duration percentiles of successful executions per day and task."""
    group_keys = ["run_date", "task_id"]
    executions = _aggregate_task_executions(task_events).withColumns(
        {
            "run_date": to_calendar_date("first_ts"),
            "duration": F.when(
                _in_state("success"), seconds_between("first_start", "last_ts")
            ),
        }
    )
    outcome_counts = executions.groupBy(*group_keys).agg(
        F.count("*").alias("executions"),
        F.count_if(_in_state("success")).alias("succeeded"),
        F.count_if(_in_state("failed")).alias("failed"),
        F.count_if(~_has_ended()).alias("unfinished"),
        F.count_if(_in_state("success") & F.col("ever_failed")).alias("recovered"),
    )
    durations = exact_quantiles(
        executions, group_keys, "duration", {"median_s": 0.5, "p95_s": 0.95}
    )
    return outcome_counts.join(durations, group_keys, "left")


def _aggregate_task_executions(task_events: DataFrame) -> DataFrame:
    """Aggregate events to one row per run and task. Spark prunes columns a report does not use."""
    sort_key = F.struct(*TASK_ORDER)
    start_ts = F.when(F.col("status") == "running", F.col("ts"))
    return task_events.groupBy("run_id", "task_id").agg(
        F.max_by("status", sort_key).alias("state"),
        F.max_by("error", sort_key).alias("error"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(start_ts).alias("first_start"),
        F.max(start_ts).alias("last_start"),
        F.bool_or(F.col("status") == "failed").alias("ever_failed"),
    )


def _in_state(state: str) -> Column:
    return F.col("state") == state


def _has_ended() -> Column:
    return F.col("state").isin("success", "failed")
