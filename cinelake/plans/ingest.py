"""Daily ingestion: convert stored pages to lake documents, archive them and publish events."""

import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_calendar_date,
    snapshot_name,
    format_timestamped_name,
)
from cinelake.plans.documents import to_documents
from cinelake.plans.events import NEW_DATA, to_messages
from cinelake.plans.landing import archive_snapshot
from cinelake.plans.pages import build_crawl_records, filter_by_crawl_dates
from cinelake.plans.runs import ANNOUNCE_TASK, CONVERT_TASK, CRAWL_TASK, LANDING_TASK
from cinelake.scratch import materialize
from cinelake.sources.lakes import DocumentLake
from cinelake.sources.stores import TableStore
from cinelake.sources.topics import Topics


class RunLog:
    """Logs the stages of one run to the ``task_events`` table, which feeds the run reports."""

    def __init__(self, store: TableStore):
        self.store = store
        self.run_id = time.time_ns()
        self._event_ids = count(self.run_id)

    @contextmanager
    def stage(self, task_id: str) -> Iterator[None]:
        """Log the start of the wrapped block, then its success or failure."""
        self._report(task_id, "running")
        try:
            yield
        except Exception as error:
            self._report(task_id, "failed", str(error))
            raise
        self._report(task_id, "success")

    def _report(self, task_id: str, status: str, error: str | None = None) -> None:
        event = self.store.spark.range(1, numPartitions=1).select(
            F.lit(next(self._event_ids)).alias("event_id"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(task_id).alias("task_id"),
            F.lit(status).alias("status"),
            F.localtimestamp().alias("ts"),
            F.lit(error).cast("string").alias("error"),
        )
        self.store.append("task_events", event)


def get_run_times(crawl_rows: DataFrame) -> DataFrame:
    """Return each crawl's ``load_date`` and ``run_time``, the time of its last movie fetch."""
    crawls = crawl_rows.groupBy(F.col("crawl_date").alias("load_date"))
    return crawls.agg(F.max("time_craw").alias("run_time"))


def ingest_pages(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    lake: DocumentLake,
    archive_path: str,
    topics: Topics,
    log: RunLog,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Land, archive and publish events for the crawls of ``days`` (all crawls by default).

    A day's event is published only after its documents have landed. A rerun overwrites the days it
    covers and republishes their events; consumers ignore the duplicates. Returns each landed day
    with its ``snapshot`` name and ``event_key``.
    """
    listing_pages = filter_by_crawl_dates(listing_pages, days)
    detail_pages = filter_by_crawl_dates(detail_pages, days)
    with log.stage(CRAWL_TASK):
        records = materialize(build_crawl_records(listing_pages, detail_pages))
    with log.stage(CONVERT_TASK):
        documents = to_documents(records)
    with log.stage(LANDING_TASK):
        runs = materialize(get_run_times(records))
        lake.write(documents, days or ())
        archive_snapshot(documents, runs, archive_path, "json")
    with log.stage(ANNOUNCE_TASK):
        # Consumers derive the load date from the message timestamp, so cap it for runs past midnight.
        end_of_day = add_seconds(
            F.col("load_date").cast("timestamp_ntz"), 24 * SECONDS_PER_HOUR - 1
        )
        same_day_ts = F.when(
            to_calendar_date("run_time") == F.col("load_date"), F.col("run_time")
        )
        topics.send(
            to_messages(
                runs, NEW_DATA, F.coalesce(same_day_ts, end_of_day), sent_at="run_time"
            )
        )
    return runs.select(
        "load_date",
        snapshot_name("run_time").alias("snapshot"),
        format_timestamped_name(NEW_DATA, "run_time").alias("event_key"),
    )
