"""Personalized recommendations from implicit feedback (the movies that visitors opened).

Scoring every movie for every visitor would require a cross join. Instead, visitors are clustered by
their latent factors, and a movie's affinity is the probability that a cluster member opens it. Each
cluster shares one ranking, from which a visitor is recommended the top unseen movies.
"""

from math import isqrt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup
from cinelake.operators.sequences import number_rows, running_total
from cinelake.operators.unseen import top_unseen_items
from cinelake.plans.suggestions import REQUEST_ORDER, openings
from cinelake.scratch import materialize, materialize_with_count
from cinelake.sources.partitions import empty_dataframe

MIN_VISITOR_CLUSTERS = 20
ALS_RANK = 16
# Pseudo-count of visitors used to smooth each cluster's probabilities toward the global average.
PRIOR_VISITORS = 100
PAIRS_PER_BLOCK = 250_000
PAIRS_PER_VECTOR = 50_000


def hold_out_last(requests: DataFrame, min_movies: int = 3) -> DataFrame:
    """Return distinct (visitor, opened movie) pairs, with ``held_out`` marking the test set.

    For each visitor with at least ``min_movies``, the movie with the latest first open is held out.
    """
    first_opened = F.min(F.struct(*REQUEST_ORDER)).alias("first_opened")
    pairs = openings(requests).groupBy("visitor_id", "movie_id").agg(first_opened)
    latest_pairs = pairs.groupBy("visitor_id").agg(
        F.max_by("movie_id", "first_opened").alias("movie_id"),
        (F.count("*") >= min_movies).alias("held_out"),
    )
    return (
        pairs.drop("first_opened")
        .join(latest_pairs, ["visitor_id", "movie_id"], "left")
        .fillna(False)
    )


def recommend_by_cluster(pairs: DataFrame, count: int = 10, seed: int = 1) -> DataFrame:
    """Recommend the top ``count`` unseen movies for each visitor, ranked by ``affinity``.

    ``pairs`` contains the distinct (``visitor_id``, ``movie_id``) interactions to train on.
    """
    pairs, num_pairs = materialize_with_count(pairs.select("visitor_id", "movie_id"))
    if not num_pairs:
        schema = "visitor_id bigint, place int, movie_id bigint, affinity double"
        return empty_dataframe(pairs.sparkSession, schema)
    assignments, num_visitors = materialize_with_count(
        _cluster_visitors(fit_visitor_factors(pairs, num_pairs, seed), seed)
    )
    rankings = _rank_movies_per_cluster(pairs, assignments, num_visitors, count)
    recommendations = top_unseen_items(
        assignments,
        rankings,
        pairs,
        count,
        user="visitor_id",
        group="taste_group",
        item="movie_id",
    )
    return recommendations.select("visitor_id", "place", "movie_id", "affinity")


def fit_visitor_factors(pairs: DataFrame, size: int, seed: int = 1) -> DataFrame:
    """Fit implicit-feedback ALS on all ``size`` pairs and return visitor factors as ``taste``.

    Each factor vector is solved in a single task, so skewed keys (bots or promoted movies) are
    salted into buckets that each get their own vector. A visitor's ``taste`` is the mean of their
    bucket vectors, weighted by pair count. Buckets get consecutive ids to avoid collisions; ALS
    supports at most 2**31 of them.
    """
    ratings = pairs.withColumn("rating", F.lit(1.0))
    keys_by_als_col = {
        "user": ("visitor_id", "movie_id"),
        "item": ("movie_id", "visitor_id"),
    }
    for als_col, (key_col, salt_col) in keys_by_als_col.items():
        bucket_counts = pairs.groupBy(key_col).agg(
            F.ceil(F.count("*") / PAIRS_PER_VECTOR).alias("parts")
        )
        bucket_offsets = running_total(bucket_counts, [], [key_col], "parts").drop(
            "total"
        )
        vector_id = F.col("running") - F.pmod(F.xxhash64(salt_col), F.col("parts"))
        ratings = counted_lookup(ratings, bucket_offsets, [key_col]).withColumn(
            als_col, vector_id
        )
        ratings = ratings.drop("parts", "running")
    num_blocks = 2 + size // PAIRS_PER_BLOCK
    als = ALS(
        rank=ALS_RANK,
        maxIter=8,
        regParam=0.3,
        implicitPrefs=True,
        alpha=10.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    )
    user_factors = als.fit(ratings).userFactors.toDF("user", "vector")
    weight = F.col("count")
    weighted_means = [
        F.sum(F.col("vector")[i] * weight) / F.sum(weight) for i in range(ALS_RANK)
    ]
    bucket_factors = (
        ratings.groupBy("visitor_id", "user").count().join(user_factors, "user")
    )
    return bucket_factors.groupBy("visitor_id").agg(
        F.array(*weighted_means).alias("taste")
    )


def _cluster_visitors(factors: DataFrame, seed: int) -> DataFrame:
    """Cluster visitors on L2-normalized ``taste`` vectors, since magnitude only reflects activity.

    The cluster count scales with the square root of the visitor count, so more visitors yield both
    finer clusters and more data per cluster.
    """
    factors, num_visitors = materialize_with_count(factors)
    num_clusters = max(MIN_VISITOR_CLUSTERS, isqrt(num_visitors // 2))
    factors = factors.withColumn("vector", array_to_vector("taste"))
    factors = Normalizer(inputCol="vector", outputCol="features").transform(factors)
    kmeans = KMeans(k=num_clusters, seed=seed, maxIter=10, solver="row")
    clustered = kmeans.fit(factors).transform(factors)
    return clustered.select("visitor_id", F.col("prediction").alias("taste_group"))


def _rank_movies_per_cluster(
    pairs: DataFrame, assignments: DataFrame, num_visitors: int, count: int
) -> DataFrame:
    """Rank each cluster's candidate movies by ``affinity``.

    Candidates are the movies opened within the cluster plus the most popular remaining movies. This
    covers every member's top ``count`` unseen movies: no member has opened any of the remaining
    ones, and their affinity is proportional to their global popularity.
    """
    keys = ["taste_group", "movie_id"]
    open_counts = materialize(
        counted_lookup(pairs, assignments, ["visitor_id"]).groupBy(*keys).count()
    )
    cluster_sizes = assignments.groupBy("taste_group").agg(
        F.count("*").alias("members")
    )
    popularity = open_counts.groupBy("movie_id").agg(
        (F.sum("count") / num_visitors).alias("share")
    )
    global_ranking = number_rows(popularity, [], [F.desc("share"), "movie_id"], "rank")
    global_ranking = global_ranking.withColumn("all", F.lit(0))
    clusters = cluster_sizes.select("taste_group", F.lit(0).alias("all"))
    popular_unseen = top_unseen_items(
        clusters,
        global_ranking,
        open_counts.select(*keys),
        count,
        user="taste_group",
        group="all",
        item="movie_id",
    )
    candidates = open_counts.join(popularity, "movie_id").unionByName(
        popular_unseen.select(*keys, "share", F.lit(0).alias("count"))
    )
    smoothed_count = F.col("count") + PRIOR_VISITORS * F.col("share")
    affinity = (smoothed_count / (F.col("members") + PRIOR_VISITORS)).alias("affinity")
    scored = materialize(
        candidates.join(F.broadcast(cluster_sizes), "taste_group").select(
            *keys, affinity
        )
    )
    return number_rows(
        scored, ["taste_group"], [F.desc("affinity"), "movie_id"], "rank"
    )
