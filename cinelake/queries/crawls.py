"""Queries for movie history and genre trends across crawl snapshots."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import analytics, history, popularity
from cinelake.queries.tables import read_table
from cinelake.scratch import new_scratch_path
from cinelake.sources.stores import ParquetStore


def latest_movie_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per movie with the latest non-null value of each field."""
    return history.latest_non_null_values(read_table(spark, data_dir, "crawl_rows"))


def movie_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each movie's score, status and revenue."""
    store = ParquetStore(spark, new_scratch_path(spark, "history"))
    history.update_change_history(store, read_table(spark, data_dir, "crawl_rows"))
    return store.read(history.HISTORY_TABLE)


def crawl_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added, removed or changed in each crawl snapshot."""
    return history.snapshot_diff(read_table(spark, data_dir, "crawl_rows"))


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty movies with the largest listing rank gains in each crawl."""
    return popularity.trending_movies(read_table(spark, data_dir, "crawl_rows"))


def listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's streaks of consecutive appearances in the listing."""
    return popularity.listing_streaks(read_table(spark, data_dir, "crawl_rows"))


def genre_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of the listing per crawl and over a seven-day window."""
    return popularity.genre_listing_trend(read_table(spark, data_dir, "crawl_rows"))


def box_office_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported budget and revenue by genre."""
    return analytics.box_office_by_genre(read_table(spark, data_dir, "crawl_rows"))
