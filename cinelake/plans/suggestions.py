"""Recommendations based on browsing history and movie overviews, without a trained model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import NOT_AVAILABLE, distinct_words
from cinelake.operators.cooccurrence import get_top_cooccurrences
from cinelake.operators.cosine import find_similar_texts
from cinelake.operators.graphs import page_rank
from cinelake.operators.joins import counted_lookup
from cinelake.operators.ranking import mode_per_key
from cinelake.operators.sequences import number_rows, with_previous_row
from cinelake.operators.unseen import top_unseen_items
from cinelake.plans.search import Catalog
from cinelake.scratch import materialize

REQUEST_ORDER = ("requested_at", "request_id")


def openings(requests: DataFrame) -> DataFrame:
    """Return requests where an identified visitor opened a movie, without deduplicating."""
    views = requests.filter(
        F.col("visitor_id").isNotNull() & F.col("opened_movie_id").isNotNull()
    )
    return views.select(
        "visitor_id", F.col("opened_movie_id").alias("movie_id"), *REQUEST_ORDER
    )


def suggest_from_history(
    requests: DataFrame, catalog: Catalog, top_n: int = 5
) -> DataFrame:
    """Recommend the most popular unseen movies in each visitor's most viewed genre."""
    movies = catalog.movies.select("movie_id", "score").join(
        catalog.known_genres(), "movie_id"
    )
    views = materialize(openings(requests).select("visitor_id", "movie_id").distinct())
    visitor_counts = views.groupBy("movie_id").agg(F.count("*").alias("audience"))
    ranked_movies = number_rows(
        movies.join(visitor_counts, "movie_id", "left").fillna(0, ["audience"]),
        ["genre"],
        [F.desc("audience"), F.desc("score"), "movie_id"],
        "rank",
    )
    top_genres = mode_per_key(
        views.join(ranked_movies, "movie_id"), ["visitor_id"], "genre"
    )
    suggestions = top_unseen_items(
        top_genres,
        ranked_movies,
        views,
        top_n,
        user="visitor_id",
        group="genre",
        item="movie_id",
    )
    return suggestions.select("visitor_id", "place", "movie_id", "genre", "audience")


def also_opened(requests: DataFrame, top_n: int = 5, min_shared: int = 2) -> DataFrame:
    """For each movie, return the ``top_n`` other movies with the most visitors in common."""
    basket_items = (
        openings(requests).select("visitor_id", "movie_id").toDF("basket", "item")
    )
    similarity = F.col("shared") / F.sqrt(
        F.col("baskets").cast("double") * F.col("other_baskets")
    )
    return get_top_cooccurrences(basket_items, top_n, min_shared).select(
        F.col("item").alias("movie_id"),
        "place",
        F.col("other").alias("other_id"),
        "shared",
        similarity.alias("similarity"),
    )


def find_similar_overviews(
    movie_info: DataFrame, threshold: float = 0.6, max_copies: int = 10
) -> DataFrame:
    """Return all movie pairs whose overviews have a cosine similarity of at least ``threshold``.

    Overviews shared by more than ``max_copies`` movies are excluded as boilerplate.
    """
    overviews = movie_info.filter(F.col("overview") != NOT_AVAILABLE)
    overviews = overviews.withColumn("digest", F.sha2("overview", 256))
    boilerplate_hashes = (
        overviews.groupBy("digest").count().filter(F.col("count") > max_copies)
    )
    tokenized = counted_lookup(
        overviews, boilerplate_hashes, ["digest"], "left_anti"
    ).select(F.col("movie_id").alias("id"), distinct_words("overview").alias("words"))
    return find_similar_texts(tokenized, threshold).withColumnRenamed("id", "movie_id")


def rank_by_browsing(requests: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each viewed movie's PageRank (``importance``) over the visitor transition graph."""
    views = with_previous_row(
        openings(requests).distinct(), "visitor_id", REQUEST_ORDER, ["movie_id"]
    )
    prev_movie_id = F.nullif("previous.movie_id", "movie_id")
    edges = materialize(
        views.select(prev_movie_id.alias("source"), F.col("movie_id").alias("target"))
        .groupBy("source", "target")
        .agg(F.count("source").alias("weight"))
    )
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    ranks = page_rank(nodes.select("node"), edges.dropna(subset="source"), damping)
    return ranks.join(nodes, "node").toDF("movie_id", "importance", "moves_in")
