"""Catalog queries: aggregations, cross-source record matching and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import analytics, matching
from cinelake.queries.tables import read_catalog, read_table, stored


def classify_movies_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each movie by score and rank it within its release year."""
    return analytics.classify_by_score(read_table(spark, data_dir, "movie_info"))


def genre_trends_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's movie count, share and rating by release year."""
    return analytics.genre_trends_by_year(read_catalog(spark, data_dir))


def catalog_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's totals by genre, language and decade, with all subtotals."""
    return stored(
        "catalog_summary", analytics.summary_cube(read_catalog(spark, data_dir))
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated released movies per genre and decade."""
    return analytics.top_movies_per_genre(read_catalog(spark, data_dir))


def director_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's movies, active years, rating, top movie and main genre."""
    return analytics.director_summary(read_catalog(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-occurrence lift and rating of genre pairs."""
    return analytics.genre_pairs(read_catalog(spark, data_dir))


def merge_catalog_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge warehouse and notebook movies on title and year, and write the unified catalog."""
    sources = (
        read_table(spark, data_dir, table)
        for table in ("movie_info", "notebook_movies")
    )
    return stored("unified_catalog", matching.merge_catalog_sources(*sources))


def match_titles_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match notebook movies to warehouse ids, tolerating typos and regional release years."""
    notebook_movies = read_table(spark, data_dir, "notebook_movies")
    return matching.match_titles(notebook_movies, read_catalog(spark, data_dir))


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group warehouse records that represent the same movie under different ids."""
    return matching.duplicate_movie_groups(read_table(spark, data_dir, "movie_info"))
