"""Track which listing-page links the crawler fetched within a time limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import add_seconds, to_calendar_date, seconds_between
from cinelake.operators.calendar import collect_distinct_dates
from cinelake.operators.joins import lookup_join
from cinelake.operators.sequences import with_next_within
from cinelake.plans.pages import extract_linked_movie_ids, succeeded
from cinelake.streaming.job import TableJob
from cinelake.streaming.tables import DailyTable

_FETCH_SCHEMA = "fetch_id bigint, movie_id bigint, fetched_at timestamp_ntz, day date"


class FetchMatches(TableJob):
    """Matches each link to its movie's first successful fetch in the next ``within_s`` seconds.

    A stream-stream join would pair every link to a promoted movie with every fetch of it in the
    window, and would have to drop late rows before reporting a link as unmatched. Instead, both
    sides are stored in daily partitions, and each batch recomputes the matches for its movies and
    days. A fetch just after midnight is also stored under the previous day, so each partition is
    self-contained.
    """

    def __init__(self, spark: SparkSession, folder: str, within_s: int = 600):
        super().__init__(spark, folder)
        self.within_s = within_s
        keys = ["fetch_id", "movie_id"]
        link_schema = f"{_FETCH_SCHEMA}, partner struct<fetched_at: timestamp_ntz, fetch_id: bigint>"
        self.fetches = DailyTable(
            spark, f"{folder}/fetches", _FETCH_SCHEMA, "day", keys
        )
        self.links = DailyTable(spark, f"{folder}/links", link_schema, "day", keys)

    def prepare(self, listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
        day = to_calendar_date("fetched_at")
        links = listing_pages.filter(succeeded()).select(
            "fetch_id",
            F.explode(extract_linked_movie_ids("html")).alias("movie_id"),
            "fetched_at",
            day.alias("day"),
            F.lit(True).alias("is_link"),
        )
        window_days = F.sequence(
            to_calendar_date(add_seconds("fetched_at", -self.within_s)), day
        )
        fetches = detail_pages.filter(succeeded()).select(
            "fetch_id", "movie_id", "fetched_at", F.explode(window_days), F.lit(False)
        )
        return links.union(fetches)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        days = collect_distinct_dates(batch, "day")
        new_links = batch.filter("is_link").drop("is_link")
        new_fetches = batch.filter(~F.col("is_link")).drop("is_link")
        stored = self.links.before(batch_id, days, batch, "movie_id")
        links = new_links.unionByName(stored.drop("partner"))
        fetches = new_fetches.unionByName(
            self.fetches.before(batch_id, days, batch, "movie_id")
        )
        candidates = fetches.drop("day")
        links = with_next_within(
            links, candidates, "movie_id", "fetched_at", self.within_s
        )
        self.links.put(
            batch_id, lookup_join(links, stored, stored.columns, "left_anti")
        )
        self.fetches.put(batch_id, new_fetches)

    def result(self) -> DataFrame:
        return self.links.read().select(
            F.col("fetch_id").alias("listing_fetch_id"),
            "movie_id",
            F.col("partner.fetch_id").alias("detail_fetch_id"),
            seconds_between("fetched_at", "partner.fetched_at").alias("delay_s"),
        )
