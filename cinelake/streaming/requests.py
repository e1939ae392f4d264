"""Streaming jobs over search requests: trending genres and visitor sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import add_seconds, to_calendar_date
from cinelake.functions.fields import NOT_AVAILABLE
from cinelake.operators.joins import lookup_join
from cinelake.operators.ranking import latest_per_key, top_per_group
from cinelake.operators.sequences import with_session_start
from cinelake.streaming.job import TableJob
from cinelake.streaming.tables import DailyTable, KeyedTable


class TrendingGenres(TableJob):
    """Track the top ``count`` genres by movie opens in 24-hour windows sliding every six hours.

    Each batch is pre-aggregated by movie before the genre join, so a popular movie contributes only
    one row per window to that join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, movie_genres: DataFrame, count: int = 3
    ):
        super().__init__(spark, folder)
        self.genres = movie_genres.filter(F.col("genre") != NOT_AVAILABLE).distinct()
        self.count = count
        schema = "window_start timestamp_ntz, genre string, openings bigint"
        self.openings = KeyedTable(
            self.store, "openings", schema, ["window_start", "genre"]
        )
        seen_schema = (
            "request_id bigint, requested_at timestamp_ntz, movie_id bigint, day date"
        )
        self.seen = DailyTable(
            spark, f"{folder}/seen", seen_schema, "day", ["request_id"]
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.filter(F.col("opened_movie_id").isNotNull()).select(
            "request_id",
            "requested_at",
            F.col("opened_movie_id").alias("movie_id"),
            to_calendar_date("requested_at").alias("day"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        open_counts = (
            self.seen.put_unseen(batch_id, batch)
            .groupBy(F.window("requested_at", "24 hours", "6 hours"), "movie_id")
            .agg(F.count("*").alias("openings"))
            .join(self.genres, "movie_id")
            .select(F.col("window.start").alias("window_start"), "genre", "openings")
        )
        self.openings.accumulate(batch_id, open_counts, openings=F.sum("openings"))

    def result(self) -> DataFrame:
        order_by = [F.desc("openings"), "genre"]
        top_genres = top_per_group(
            self.openings.read(), ["window_start"], order_by, self.count
        )
        return top_genres.select("window_start", "place", "genre", "openings")


class SearchSessions(TableJob):
    """Sessionize each visitor's requests, allowing gaps of at most ``gap_s`` seconds.

    Spark's session windows require a watermark, which would drop late requests. Instead, requests
    are partitioned by day and sessions by end date. Each batch reopens only the sessions that its
    requests could affect and rebuilds them from the stored requests. A session that has been merged
    into another is deleted with a tombstone row (``requests = 0``).
    """

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = 1800):
        super().__init__(spark, folder)
        self.gap_s = gap_s
        self.requests = DailyTable(
            spark,
            f"{folder}/requests",
            "request_id bigint, visitor_id bigint, requested_at timestamp_ntz, "
            "opened_movie_id bigint, day date",
            "day",
            ["request_id"],
        )
        self.sessions = DailyTable(
            spark,
            f"{folder}/sessions",
            "visitor_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "requests bigint, movies_opened bigint, day date",
            "day",
            ["visitor_id", "session_start"],
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        identified = requests.filter(F.col("visitor_id").isNotNull())
        day = to_calendar_date("requested_at").alias("day")
        return identified.select(
            "request_id", "visitor_id", "requested_at", "opened_movie_id", day
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lookback = batch.groupBy("visitor_id").agg(
            add_seconds(F.min("requested_at"), -self.gap_s).alias("since")
        )
        (first_day,) = lookback.agg(F.min(to_calendar_date("since"))).first()
        if first_day is None:
            return
        days = self.sessions.days_from(first_day)
        stored = self.sessions.before(batch_id, days, batch, "visitor_id").filter(
            "requests > 0"
        )
        reopened = (
            stored.join(lookback, "visitor_id")
            .filter("session_end >= since")
            .drop("since")
        )
        cutoffs = lookback.union(reopened.select("visitor_id", "session_start"))
        cutoffs = cutoffs.groupBy("visitor_id").agg(F.min("since").alias("since"))
        tombstones = reopened.withColumn("requests", F.lit(0))
        changes = self._rebuild(batch, batch_id, cutoffs).unionByName(tombstones)
        changes = latest_per_key(changes, self.sessions.keys, ["requests"])
        self.sessions.put(
            batch_id, changes.join(reopened, reopened.columns, "left_anti")
        )
        self.requests.put(batch_id, batch.distinct())

    def result(self) -> DataFrame:
        return self.sessions.read().filter("requests > 0").drop("day")

    def _rebuild(
        self, batch: DataFrame, batch_id: int, cutoffs: DataFrame
    ) -> DataFrame:
        """Recompute sessions for the batch's visitors, starting at ``since`` in ``cutoffs``."""
        (first_day,) = cutoffs.agg(F.min(to_calendar_date("since"))).first()
        days = self.requests.days_from(first_day)
        recent = batch.unionByName(
            self.requests.before(batch_id, days, batch, "visitor_id")
        )
        requests = lookup_join(recent.distinct(), cutoffs, ["visitor_id"]).filter(
            "requested_at >= since"
        )
        return (
            with_session_start(requests, "visitor_id", "requested_at", self.gap_s)
            .groupBy("visitor_id", "session_start")
            .agg(
                F.max("requested_at").alias("session_end"),
                F.count("*").alias("requests"),
                F.count_distinct("opened_movie_id").alias("movies_opened"),
                F.max("day").alias("day"),
            )
        )
