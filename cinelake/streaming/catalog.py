"""Refresh the serving catalog in response to ``update_warehouse`` messages sent by loads."""

from collections.abc import Iterator
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from cinelake.plans.events import UPDATE_WAREHOUSE, send_message
from cinelake.plans.loading import WarehouseLoader
from cinelake.plans.search import Catalog, publish_additions, read_additions
from cinelake.sources import files
from cinelake.sources.stores import TableStore
from cinelake.sources.topics import Topics
from cinelake.streaming.events import TopicListener


def backfill_and_publish(loader: WarehouseLoader, topics: Topics) -> Iterator[date]:
    """Load each due day, publish its message on success, and then yield the day.

    Each day is recorded in ``<folder>/outbox`` before loading and again after publishing. If an
    interruption or a failed send leaves a day loaded but unpublished, the next run publishes it.
    """
    spark = loader.spark
    outbox = f"{loader.folder}/outbox"
    due_days = loader.due_days()
    enqueued, sent = (
        {
            date.fromisoformat(day)
            for day in files.find(spark, f"{outbox}/{state}", "[0-9]*")
        }
        for state in ("owed", "sent")
    )

    def publish_update(day: date) -> date:
        send_message(spark, topics, UPDATE_WAREHOUSE, datetime.combine(day, time()))
        files.write_marker(spark, f"{outbox}/sent", str(day))
        return day

    for day in set(due_days) - enqueued:
        files.write_marker(spark, f"{outbox}/owed", str(day))
    yield from map(publish_update, sorted(enqueued - sent - set(due_days)))
    for result in loader.load_each(due_days):
        yield publish_update(result.load_date)


class CatalogListener(TopicListener):
    """Adds new warehouse movies to the catalog published at ``path``."""

    topic = UPDATE_WAREHOUSE

    def __init__(self, warehouse: TableStore, path: str, folder: str):
        super().__init__(warehouse.spark, folder)
        self.warehouse, self.path = warehouse, path

    def answer(self, messages: DataFrame, batch_id: int) -> None:
        # One refresh picks up all new movies, so only the earliest message needs handling.
        if first := messages.orderBy("event_time", "msg_key").first():
            publish_additions(
                Catalog.read(self.warehouse), self.path, batch_id + 1, first.msg_key
            )

    def result(self) -> DataFrame:
        """Return the rows added to the catalog, each with the ``msg_key`` that triggered it."""
        return read_additions(self.spark, self.path)
