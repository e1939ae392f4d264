"""Personalized recommendations for visitors and related movies for the detail view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.models import tastes
from cinelake.plans import evaluation, suggestions
from cinelake.queries.tables import read_catalog, read_table


def suggest_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five popular, unopened movies from each visitor's most-opened genre."""
    requests = read_table(spark, data_dir, "search_requests")
    return suggestions.suggest_from_history(requests, read_catalog(spark, data_dir))


def also_opened_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each movie, the five other movies most often opened by the same visitors."""
    return suggestions.also_opened(read_table(spark, data_dir, "search_requests"))


def similar_movies_by_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of movies with similar overviews."""
    return suggestions.find_similar_overviews(read_table(spark, data_dir, "movie_info"))


def rank_movies_by_browsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by popularity based on visitors' movie-to-movie transitions."""
    return suggestions.rank_by_browsing(read_table(spark, data_dir, "search_requests"))


def learn_visitor_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per visitor, holding their last newly opened movie out of training."""
    interactions = tastes.hold_out_last(read_table(spark, data_dir, "search_requests"))
    return tastes.recommend_by_cluster(interactions.filter(~F.col("held_out")))


def evaluate_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the popularity, genre and co-occurrence recommenders on the last week of requests."""
    requests = read_table(spark, data_dir, "search_requests")
    return evaluation.evaluate_suggestions(requests, read_catalog(spark, data_dir))
