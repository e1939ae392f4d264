"""Streaming jobs over crawl rows: latest values, new movies, throughput and score changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import to_calendar_date, truncate_to_hour
from cinelake.functions.fields import is_missing, parse_number
from cinelake.operators.joins import lookup_join
from cinelake.operators.ranking import earliest_per_key, latest_per_key
from cinelake.operators.sequences import with_previous_row
from cinelake.schemas import CRAWL_KEY, CRAWL_ORDER, TABLES
from cinelake.streaming.job import TableJob
from cinelake.streaming.tables import DailyTable, KeyedTable

_COUNT_COLUMNS = ("row_count", "movies", "page_count", "incomplete")
_OBSERVATION_COLUMNS = (*CRAWL_KEY, "id", "time_craw", "score")
_CRAWL_POSITION_SCHEMA = (
    "crawl_date date, page int, page_index int, id bigint, time_craw timestamp_ntz"
)


class LatestMovies(TableJob):
    """Maintains the latest crawl row per movie. Late-arriving rows never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.movies = KeyedTable(
            self.store, "movies", TABLES["crawl_rows"], ["id"], CRAWL_ORDER
        )

    def prepare(self, crawl_rows: DataFrame) -> DataFrame:
        return crawl_rows

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.movies.put(batch_id, _get_latest_per_movie(batch))

    def result(self) -> DataFrame:
        return self.movies.read()


class NewMovies(TableJob):
    """Tracks the earliest row and observation count of each crawled movie not in ``movie_info``."""

    def __init__(self, spark: SparkSession, folder: str, movie_info: DataFrame):
        super().__init__(spark, folder)
        self.known = movie_info.select(F.col("movie_id").alias("id"))
        self.movies = KeyedTable(
            self.store,
            "movies",
            "id bigint, first struct<first_seen: timestamp_ntz, crawl_date: date, page: int, "
            "page_index: int, name: string>, sightings bigint",
            ["id"],
        )
        seen_schema = f"{_CRAWL_POSITION_SCHEMA}, name string"
        self.seen = DailyTable(
            spark, f"{folder}/seen", seen_schema, "crawl_date", CRAWL_KEY
        )

    def prepare(self, crawl_rows: DataFrame) -> DataFrame:
        return crawl_rows.select("id", "name", *CRAWL_ORDER)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        unmatched = lookup_join(batch, self.known, ["id"], "left_anti")
        increments = self.seen.put_unseen(batch_id, unmatched).select(
            "id",
            F.struct(F.col("time_craw").alias("first_seen"), *CRAWL_KEY, "name").alias(
                "first"
            ),
            F.lit(1).alias("sightings"),
        )
        aggregations = {"first": F.min("first"), "sightings": F.sum("sightings")}
        self.movies.accumulate(batch_id, increments, **aggregations)

    def result(self) -> DataFrame:
        return (
            self.movies.read().select("id", "first.*", "sightings").drop("page_index")
        )


class CrawlThroughput(TableJob):
    """Computes exact hourly counts of crawled rows, movies, pages and incomplete rows.

    Distinct counts are not additive across batches. Each row is therefore unpivoted into one key
    per applicable metric, and the keys are deduplicated across batches to count once per hour.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        counts_ddl = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        hour_ddl = "hour_start timestamp_ntz"
        keys = ["hour_start", "kind", "thing"]
        self.hours = KeyedTable(
            self.store, "hours", f"{hour_ddl}, {counts_ddl}", ["hour_start"]
        )
        seen_schema = f"day date, {hour_ddl}, kind string, thing string"
        self.seen = DailyTable(spark, f"{folder}/seen", seen_schema, "day", keys)

    def prepare(self, crawl_rows: DataFrame) -> DataFrame:
        row_key = F.concat_ws("/", *CRAWL_KEY)
        return crawl_rows.select(
            to_calendar_date("time_craw").alias("day"),
            truncate_to_hour("time_craw").alias("hour_start"),
            row_key.alias("row_count"),
            F.col("id").cast("string").alias("movies"),
            F.concat_ws("/", "crawl_date", "page").alias("page_count"),
            F.when(is_missing("runtime") | is_missing("score"), row_key).alias(
                "incomplete"
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metric_keys = batch.unpivot(
            ["day", "hour_start"], list(_COUNT_COLUMNS), "kind", "thing"
        ).dropna()
        increments = self.seen.put_unseen(batch_id, metric_keys).select(
            "hour_start",
            *(
                (F.col("kind") == name).cast("bigint").alias(name)
                for name in _COUNT_COLUMNS
            ),
        )
        aggregations = {name: F.sum(name) for name in _COUNT_COLUMNS}
        self.hours.accumulate(batch_id, increments, **aggregations)

    def result(self) -> DataFrame:
        return self.hours.read()


class ScoreChanges(TableJob):
    """Alerts when a movie's score differs from its previous observation by at least ``min_change``.

    Observations are partitioned by day, each linked to its predecessor. A batch recomputes the
    links for its movies from its earliest day onward and upserts those that changed, so a
    late-arriving row can raise or retract an alert. Older partitions are not read: the observation
    before the recomputed range comes from the movie's first stored link in that range, falling
    back to ``latest``.
    """

    def __init__(self, spark: SparkSession, folder: str, min_change: float = 5):
        super().__init__(spark, folder)
        self.min_change = min_change
        schema = f"{_CRAWL_POSITION_SCHEMA}, score double"
        linked_schema = f"{schema}, day date, previous struct<score: double, time_craw: timestamp_ntz>"
        self.sightings = DailyTable(
            spark, f"{folder}/sightings", linked_schema, "day", CRAWL_KEY
        )
        self.latest = KeyedTable(self.store, "latest", schema, ["id"], CRAWL_ORDER)

    def prepare(self, crawl_rows: DataFrame) -> DataFrame:
        scored = crawl_rows.withColumn("score", parse_number("score")).dropna(
            subset="score"
        )
        return scored.select(
            *_OBSERVATION_COLUMNS, to_calendar_date("time_craw").alias("day")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        (first_day,) = batch.agg(F.min("day")).first()
        if first_day is None:
            return
        stored = self.sightings.before(
            batch_id, self.sightings.days_from(first_day), batch, "id"
        )
        linked = _link_previous_observations(
            batch, stored, self.latest.before(batch_id, batch, "id")
        )
        self.sightings.put(
            batch_id, lookup_join(linked, stored, stored.columns, "left_anti")
        )
        self.latest.put(batch_id, _get_latest_per_movie(batch.drop("day")))

    def result(self) -> DataFrame:
        score = F.col("score")
        previous = F.col("previous.score")
        # Compare as decimals: as doubles, 64.1 and 59.1 differ by just under 5. Fall back to
        # doubles only for extreme scores that overflow the decimal type.
        decimal_check = F.abs(
            _to_decimal(score) - _to_decimal(previous)
        ) >= _to_decimal(F.lit(self.min_change))
        double_check = F.abs(score - previous) >= self.min_change
        alerts = self.sightings.read().filter(F.coalesce(decimal_check, double_check))
        return alerts.select(
            *_OBSERVATION_COLUMNS,
            F.col("previous.score").alias("previous_score"),
            F.col("previous.time_craw").alias("previous_time"),
        )


def _to_decimal(column: Column) -> Column:
    return column.try_cast("decimal(36, 20)")


def _get_latest_per_movie(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["id"], CRAWL_ORDER)


def _link_previous_observations(
    batch: DataFrame, stored: DataFrame, latest: DataFrame
) -> DataFrame:
    """Link each observation in ``batch`` and ``stored`` to the movie's previous observation."""
    first_links = earliest_per_key(stored, ["id"], CRAWL_ORDER).select("id", "previous")
    fallback = latest.join(first_links, "id", "left_anti")
    baseline = first_links.union(fallback.select("id", F.struct("score", "time_craw")))
    observations = batch.unionByName(stored.drop("previous")).distinct()
    linked = with_previous_row(observations, "id", CRAWL_ORDER, ["score", "time_craw"])
    return lookup_join(linked, baseline.toDF("id", "before"), ["id"], "left").select(
        *observations.columns, F.coalesce("previous", "before").alias("previous")
    )
