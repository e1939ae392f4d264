"""Catalog aggregations by score, genre, year and director."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import (
    NOT_AVAILABLE,
    decade,
    genre_labels,
    parse_money,
    positive_or_null,
)
from cinelake.operators.joins import counted_lookup, join_on_signature
from cinelake.operators.quantiles import cumulative_counts, exact_quantiles
from cinelake.operators.ranking import mode_per_key, top_per_group
from cinelake.plans.history import get_latest_rows
from cinelake.plans.search import Catalog
from cinelake.scratch import materialize

# Exclusive upper bound of each score class; all other rated movies are "top".
SCORE_LIMITS = {"low": 50, "medium": 70, "high": 85}


def classify_by_score(
    movie_info: DataFrame, thresholds: Mapping[str, float] = SCORE_LIMITS
) -> DataFrame:
    """Return each movie's ``score_class`` and score percentile among its year's rated movies."""
    movies = movie_info.select("movie_id", "release_year", "score")
    score_class = F.when(positive_or_null("score").isNull(), "unrated")
    for label in sorted(thresholds, key=thresholds.get):
        score_class = score_class.when(F.col("score") < thresholds[label], label)
    score_counts = cumulative_counts(
        movies.filter(F.col("score") > 0), ["release_year"], "score"
    )
    return counted_lookup(
        movies, score_counts, ["release_year", "score"], "left"
    ).select(
        *movies.columns,
        score_class.otherwise("top").alias("score_class"),
        (F.col("running") / F.col("total")).alias("year_percentile"),
    )


def genre_trends_by_year(catalog: Catalog) -> DataFrame:
    """Return count, share and mean score per genre and year, with prior-year and 5-year counts."""
    movies_with_year = catalog.movies.filter(F.col("release_year").isNotNull())
    movie_genres = movies_with_year.join(catalog.known_genres(), "movie_id")
    year_totals = movie_genres.groupBy("release_year").agg(
        F.count_distinct("movie_id").alias("year_movies")
    )
    genre_stats = movie_genres.groupBy("genre", "release_year").agg(
        F.count("*").alias("movies"),
        F.avg(positive_or_null("score")).alias("avg_score"),
    )
    year_window = Window.partitionBy("genre").orderBy(
        F.col("release_year").cast("bigint")
    )
    previous_year_count = F.sum("movies").over(year_window.rangeBetween(-1, -1))
    return genre_stats.join(year_totals, "release_year").select(
        "genre",
        "release_year",
        "movies",
        (F.col("movies") / F.col("year_movies")).alias("share"),
        "avg_score",
        F.coalesce(previous_year_count, F.lit(0)).alias("previous_year_movies"),
        F.sum("movies").over(year_window.rangeBetween(-4, 0)).alias("five_year_movies"),
    )


def summary_cube(catalog: Catalog) -> DataFrame:
    """Build a cube over genre, language and decade, counting each movie once per group.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for genre, 2 for language and 1 for
    decade. Movies can have several genres, so genre rollups use an extra null-genre row per movie.
    """
    movies = catalog.movies.withColumn("decade", decade("release_year"))
    movie_genres = movies.join(catalog.genres.distinct(), "movie_id", "left")
    dimensions = ["genre", "language", "decade"]
    grouping_sets = [dimensions, ["genre", "language"], ["genre", "decade"], ["genre"]]
    metrics = {
        "movies": F.count("*"),
        "rated": F.count(positive_or_null("score")),
        "avg_score": F.avg(positive_or_null("score")),
        "avg_runtime_h": F.avg("runtime_minutes"),
        "total_budget": F.sum("budget"),
        "total_revenue": F.sum("revenue"),
    }
    rolled_up = F.col("subset") + F.when(F.col("genre").isNull(), 4).otherwise(0)
    return (
        movie_genres.fillna(NOT_AVAILABLE, ["genre"])
        .unionByName(movies, allowMissingColumns=True)
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            F.grouping_id().alias("subset"),
            *(metrics[name].alias(name) for name in metrics),
        )
        .select(rolled_up.cast("int").alias("rolled_up"), *dimensions, *metrics)
    )


def top_movies_per_genre(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` highest-rated released movies per genre and decade."""
    released = (
        catalog.movies.filter((F.col("status") == "Released") & (F.col("score") > 0))
        .filter(F.col("release_year").isNotNull())
        .withColumn("decade", decade("release_year"))
        .join(catalog.known_genres(), "movie_id")
    )
    order_by = [F.desc("score"), F.desc("release_year"), "movie_id"]
    return top_per_group(released, ["genre", "decade"], order_by, top_n).select(
        "genre", "decade", "place", "movie_id", "name", "release_year", "score"
    )


def director_summary(catalog: Catalog) -> DataFrame:
    """Return each director's movie count, active years, mean score, best movie and main genre."""
    movies = catalog.known_directors().join(catalog.movies, "movie_id")
    sort_key = F.when(F.col("score") > 0, F.struct(-F.col("score"), "movie_id"))
    director_stats = movies.groupBy("director_name").agg(
        F.count("*").alias("movies"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.avg(positive_or_null("score")).alias("avg_score"),
        F.min_by("movie_id", sort_key).alias("best_movie_id"),
    )
    genres = movies.join(
        catalog.known_genres().withColumnRenamed("genre", "main_genre"), "movie_id"
    )
    main_genres = mode_per_key(genres, ["director_name"], "main_genre")
    return director_stats.join(main_genres, "director_name", "left")


def box_office_by_genre(crawl_rows: DataFrame) -> DataFrame:
    """Aggregate budget and revenue per genre from crawls, since the warehouse imputes amounts."""
    budget = F.col("budget")
    revenue = F.col("revenue")
    financials = materialize(
        get_latest_rows(crawl_rows, ["genre", "budget", "revenue"])
        .withColumns({name: parse_money(name) for name in ("budget", "revenue")})
        .filter((budget > 0) & (revenue > 0))
        .select(F.explode(genre_labels("genre")).alias("genre"), budget, revenue)
    )
    totals = financials.groupBy("genre").agg(
        F.count("*").alias("movies"),
        F.sum(budget).alias("total_budget"),
        F.sum(revenue).alias("total_revenue"),
        F.count_if(revenue > budget).alias("profitable"),
    )
    multiples = financials.withColumn("multiple", revenue / budget)
    medians = exact_quantiles(
        multiples, ["genre"], "multiple", {"median_multiple": 0.5}
    )
    return totals.join(medians, "genre")


def genre_pairs(catalog: Catalog) -> DataFrame:
    """Return the movie count, ``lift`` and mean score for each pair of co-occurring genres."""
    scores = catalog.movies.select("movie_id", positive_or_null("score").alias("score"))
    movie_genres = materialize(catalog.known_genres().join(scores, "movie_id"))
    genre_counts = movie_genres.groupBy("genre").count()
    total_movies = movie_genres.agg(F.count_distinct("movie_id")).scalar()
    pairs = (
        join_on_signature(movie_genres, "movie_id", "genre")
        .groupBy(F.col("a.genre").alias("genre_a"), F.col("b.genre").alias("genre_b"))
        .agg(F.count("*").alias("movies"), F.avg("a.score").alias("avg_score"))
    )
    lift = F.col("movies") / F.col("movies_a") * total_movies / F.col("movies_b")
    return (
        pairs.join(genre_counts.toDF("genre_a", "movies_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "movies_b"), "genre_b")
        .select("genre_a", "genre_b", "movies", lift.alias("lift"), "avg_score")
    )
