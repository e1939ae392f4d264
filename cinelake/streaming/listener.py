"""Load each day's lake partition into the warehouse when its ``new_data`` message arrives."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.calendar import collect_distinct_dates
from cinelake.plans.events import NEW_DATA, announcements
from cinelake.plans.loading import (
    LoadResult,
    WarehouseLoader,
    append_audit_log,
    is_missing_from,
)
from cinelake.schemas import WAREHOUSE_TABLES
from cinelake.scratch import materialize, materialize_with_count
from cinelake.sources.lakes import Lake
from cinelake.sources.partitions import PartitionedFolder
from cinelake.sources.stores import TableStore
from cinelake.streaming.events import TopicListener

CORRECTED = "CORRECTED"


class OldestFirstLoader(WarehouseLoader):
    """A loader whose result is independent of the order in which days arrive.

    Lineage in ``<folder>/claims`` records which day inserts each movie into each table. When an
    older day arrives late, the rows that newer days inserted for its movies are rolled back and
    replaced with its own. Each affected newer day gets a ``CORRECTED`` audit row with a negative
    count, so a day's counts sum to the number of movies sourced from it. Rows that this loader did
    not insert are never modified.
    """

    def __init__(self, lake: Lake, warehouse: TableStore, folder: str, user: str):
        super().__init__(lake, warehouse, folder, user)
        schema = "id bigint, lacking array<string>, load_date date"
        self.claims = PartitionedFolder(
            self.spark, f"{folder}/claims", schema, ["load_date"]
        )

    def origins(self, table: str) -> DataFrame:
        """Return the source ``load_date`` for each ``movie_id`` this loader added to ``table``."""
        claims = (
            self.claims.read()
            .filter(is_missing_from(table))
            .withColumnRenamed("id", "movie_id")
        )
        return claims.groupBy("movie_id").agg(F.min("load_date").alias("load_date"))

    def _plan(
        self, movies: DataFrame, days: list[date], path: str
    ) -> tuple[PartitionedFolder, list[LoadResult]]:
        is_late_or_resumed = any(
            day >= str(days[0]) for day in self.claims.partitions()
        )
        if is_late_or_resumed:
            incoming = movies.select("id", "load_date").toDF("movie_id", "offered_on")
            self._take_back_newer(materialize(incoming))
        staged, results = super()._plan(movies, days, path)
        # Use append mode: lineage recorded by an interrupted attempt is still valid.
        claims = staged.read().select("id", "lacking", "load_date")
        claims.write.parquet(self.claims.path, "append", "load_date")
        if is_late_or_resumed:
            self._log_corrections(results)
        return staged, results

    def _take_back_newer(self, incoming: DataFrame) -> None:
        for table in reversed(WAREHOUSE_TABLES):
            conflicts = self.origins(table).join(incoming, "movie_id")
            stale_ids = conflicts.filter(
                F.col("offered_on") < F.col("load_date")
            ).select("movie_id")
            stale_ids, stale_count = materialize_with_count(stale_ids)
            if stale_count:
                self.warehouse.take_back(table, stale_ids)

    def _log_corrections(self, pending: list[LoadResult]) -> None:
        """Reconcile daily audit counts with lineage, allowing for unlogged ``pending`` loads."""
        deltas = Counter(
            dict(self.origins("movie_info").groupBy("load_date").count().collect())
        )
        deltas.subtract({result.load_date: result.movies for result in pending})
        status = F.col("status")
        count = F.col("num_records_processed")
        # Count only a day's first success. Later ones are external reloads with their own movies.
        first_load = F.min_by(count, F.when(status == "SUCCESS", F.col("log_id")))
        logged = F.zeroifnull(first_load) + F.sum(
            F.when(status == CORRECTED, count).otherwise(0)
        )
        audit_by_day = self.warehouse.read("etl_log").groupBy("execution_date")
        deltas.subtract(dict(audit_by_day.agg(logged).collect()))
        for day in map(date.fromisoformat, self.claims.partitions()):
            if deltas[day]:
                append_audit_log(self.warehouse, day, deltas[day], CORRECTED, self.user)


class LoadListener(TopicListener):
    """Loads every announced day that has files and no successful load yet, one day at a time."""

    topic = NEW_DATA

    def __init__(self, lake: Lake, warehouse: TableStore, folder: str, user: str):
        super().__init__(warehouse.spark, folder)
        self.loader = OldestFirstLoader(lake, warehouse, folder, user)

    def answer(self, messages: DataFrame, batch_id: int) -> None:
        if load_dates := collect_distinct_dates(announcements(messages), "load_date"):
            self.loader.load(self.loader.due_days(load_dates))

    def result(self) -> DataFrame:
        """Return the movies this listener inserted, each with its source ``load_date``."""
        return self.loader.origins("movie_info")
