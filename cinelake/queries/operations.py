"""Ingest run monitoring and reconciliation between pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import reconciliation, runs
from cinelake.queries.tables import read_lake, read_table


def task_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, timing and error of each task in each ingest run."""
    return runs.task_status_report(read_table(spark, data_dir, "task_events"))


def run_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingest run's status (running, failed or successful), task counts and duration."""
    return runs.run_status_rollup(read_table(spark, data_dir, "task_events"))


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, recoveries, hangs and typical durations per day and task."""
    return runs.task_reliability(read_table(spark, data_dir, "task_events"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed movies whose detail page a crawl failed to fetch, so they can be retried."""
    pages = (
        read_table(spark, data_dir, table)
        for table in ("listing_pages", "detail_pages")
    )
    return reconciliation.crawl_coverage(*pages)


def reconcile_lake_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's movies per load date as loaded into the warehouse or still pending."""
    movie_info = read_table(spark, data_dir, "movie_info")
    return reconciliation.lake_against_warehouse(
        read_lake(spark, data_dir).files(), movie_info
    )


def reconcile_events_with_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day has landed files, a published event and a warehouse load."""
    tables = ("control_events", "etl_log", "lake_files")
    return reconciliation.events_against_loads(
        *(read_table(spark, data_dir, t) for t in tables)
    )
