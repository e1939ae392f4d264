"""Exact and approximate data profiling of the movie collection and the crawl data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import profiling, sketches
from cinelake.queries.tables import read_table


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, column types and non-null counts of the raw, collected and warehouse movies."""

    def profile_table(table: str) -> DataFrame:
        column_stats = profiling.profile_shape(read_table(spark, data_dir, table))
        return column_stats.select(F.lit(table).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        map(profile_table, ["crawl_rows", "notebook_movies", "movie_info"]),
    )


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows in the collection and count the extra copies of each."""
    return profiling.count_duplicate_rows(
        read_table(spark, data_dir, "notebook_movies")
    )


def profile_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value ratio of each collection column, flagging those above 50%."""
    return profiling.profile_missing_ratio(
        read_table(spark, data_dir, "notebook_movies")
    )


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each genre, status and language in the collection."""
    return profiling.profile_value_counts(
        read_table(spark, data_dir, "notebook_movies")
    )


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality and full value distribution of each categorical column."""
    return profiling.profile_categorical(read_table(spark, data_dir, "notebook_movies"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles for the collection's four numeric measures."""
    return profiling.profile_numeric(read_table(spark, data_dir, "notebook_movies"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between runtime, score, budget and revenue in the collection."""
    return profiling.measure_correlations(
        read_table(spark, data_dir, "notebook_movies")
    )


def daily_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's missing-value ratio per crawl and spikes that signal a broken selector."""
    return profiling.daily_field_quality(read_table(spark, data_dir, "crawl_rows"))


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct counts of crawled movies."""
    return sketches.distinct_movies(read_table(spark, data_dir, "crawl_rows"))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of score, budget and revenue."""
    return sketches.numeric_profile(read_table(spark, data_dir, "crawl_rows"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent IDs, directors and overviews to detect promoted titles and placeholder text."""
    crawl_rows = read_table(spark, data_dir, "crawl_rows")
    return sketches.frequent_values(crawl_rows, ["id", "director", "overview"])
