"""Predict a movie's genre from its overview so that genre searches can find unlabelled movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import NOT_AVAILABLE, distinct_words
from cinelake.models.traits import split_by_id
from cinelake.operators.joins import (
    counted_lookup,
    salted_lookup_join,
    repartition_for_fanout,
)
from cinelake.plans.search import Catalog
from cinelake.scratch import materialize

# Maximum (word, genre) pairs to broadcast, and the minimum word frequency worth broadcasting.
COMMON_PAIRS = 2**20
COMMON_WORD_THRESHOLD = 16
GENRES_PER_ROW = 256


def infer_genres(catalog: Catalog, genre_weight: float = 0.7) -> DataFrame:
    """Return each movie's ``predicted_genre``, using naive Bayes on the words in its overview.

    Each ``train`` movie is a training example for all of its genres. A genre's word distribution,
    weighted by ``genre_weight``, is interpolated with the overall one (Jelinek-Mercer smoothing).
    The model is a table of observed (word, genre) pairs and scoring is a join, so it scales to any
    number of words and genres. Of the genres that share no word with a movie, only the most
    frequent can be predicted.
    """
    genres = catalog.known_genres()
    movies = materialize(
        catalog.movies.join(
            genres.groupBy("movie_id").count(), "movie_id", "left"
        ).select(
            "movie_id",
            split_by_id(F.col("count").isNotNull(), "unlabelled").alias("split"),
            distinct_words("overview").alias("words"),
        )
    )
    train_df = movies.filter(F.col("split") == "train").join(genres, "movie_id")
    count_exprs = F.count("*").alias("movies"), F.sum(F.size("words")).alias(
        "genre_words"
    )
    genre_totals = train_df.groupBy("genre").agg(*count_exprs)
    genre_totals = materialize(
        genre_totals.withColumn("genre_id", F.monotonically_increasing_id())
    )
    most_frequent_genre, max_movie_count, total_words, num_genres = genre_totals.agg(
        F.coalesce(_best_genre("movies"), F.lit(NOT_AVAILABLE)),
        F.max("movies"),
        F.sum("genre_words"),
        F.count("*"),
    ).first()

    word = F.explode("words").alias("word")
    word_counts = train_df.select("genre", word).groupBy("word", "genre").count()
    word_counts = word_counts.join(
        word_counts.groupBy("word").agg(F.sum("count").alias("all_uses")), "word"
    )
    lift = (
        F.col("count") / F.col("genre_words") / (F.col("all_uses") / F.lit(total_words))
    )
    evidence = _to_fixed_point(F.log1p(lift * genre_weight / (1 - genre_weight))).alias(
        "evidence"
    )
    genre_bucket = F.pmod(F.xxhash64("genre"), F.lit(1 + num_genres // GENRES_PER_ROW))
    evidence_arrays = F.struct(
        *(F.col("pairs")[name].alias(name) for name in ("genre_id", "evidence"))
    )
    model = materialize(
        counted_lookup(word_counts, genre_totals, ["genre"])
        .groupBy("word", "all_uses", genre_bucket)
        .agg(
            F.sort_array(F.collect_list(F.struct("genre_id", evidence))).alias("pairs")
        )
        .select("word", "all_uses", evidence_arrays.alias("lists"))
    )

    priors = genre_totals.select(
        "genre_id", "genre", _to_fixed_point(F.log("movies")).alias("prior")
    )
    scores = counted_lookup(_sum_evidence(movies, model), priors, ["genre_id"], "left")
    score = F.col("prior") + F.col("evidence")
    best_match = F.min(
        F.when(score.isNotNull(), _genre_sort_key(F.col("genre"), score))
    )
    fallback = _genre_sort_key(
        F.lit(most_frequent_genre), _to_fixed_point(F.log(F.lit(max_movie_count or 1)))
    )
    predicted = F.least(best_match, fallback)["genre"].alias("predicted_genre")
    return scores.groupBy("movie_id", "split").agg(predicted)


def _sum_evidence(movies: DataFrame, model: DataFrame) -> DataFrame:
    """Sum ``evidence`` per movie and ``genre_id``. Movies with no evidence get a row of nulls.

    Words are exploded by genre only after the last shuffle, once each movie is in one partition.
    Common words, which occur in most genres, get their evidence arrays from a broadcast join at
    that point. Rare words are joined earlier, and their arrays are shuffled.
    """
    is_common = _is_common_word(model)
    common_lookup = F.broadcast(
        model.filter(is_common).select("word", F.col("lists").alias("common"))
    )
    words = movies.select("movie_id", "split", F.explode("words").alias("word"))
    rare_lookup = model.filter(~is_common).select("word", "lists")
    rare_matches = salted_lookup_join(
        words.join(common_lookup, "word", "left_anti"), rare_lookup, ["word"]
    ).drop("word")
    evidence_arrays = F.coalesce("lists", "common")
    pairs = F.inline_outer(
        F.arrays_zip(evidence_arrays["genre_id"], evidence_arrays["evidence"])
    )
    return (
        repartition_for_fanout(
            movies.unionByName(rare_matches, allowMissingColumns=True), "movie_id"
        )
        .select("movie_id", "split", "lists", F.explode_outer("words").alias("word"))
        .join(common_lookup, "word", "left")
        .select("movie_id", "split", pairs.alias("genre_id", "evidence"))
        .groupBy("movie_id", "split", "genre_id")
        .agg(F.sum("evidence").alias("evidence"))
    )


def _is_common_word(model: DataFrame) -> Column:
    """Build a predicate for frequent words, limited to ``COMMON_PAIRS`` (word, genre) pairs."""
    frequency_bucket = F.floor(F.log2("all_uses"))
    histogram = model.groupBy(frequency_bucket).agg(F.sum(F.size("lists.genre_id")))
    selected_buckets = []
    remaining_pairs = COMMON_PAIRS
    for bucket, num_pairs in sorted(histogram.collect(), reverse=True):
        if num_pairs <= remaining_pairs and 2**bucket >= COMMON_WORD_THRESHOLD:
            selected_buckets = [*selected_buckets, bucket]
            remaining_pairs = remaining_pairs - num_pairs
    return frequency_bucket.isin(selected_buckets)


def _genre_sort_key(genre: Column, score: Column) -> Column:
    """Build a sort key that orders by descending score, breaking ties by genre."""
    return F.struct((-score).alias("cost"), genre.alias("genre"))


def _best_genre(metric_col: str) -> Column:
    return F.min_by("genre", F.struct(-F.col(metric_col), "genre"))


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to integer millionths so that scores do not depend on summation order."""
    return F.floor(log_value * 1e6)
