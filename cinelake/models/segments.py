"""Cluster the catalog into segments of similar movies."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_movies(
    movie_info: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``segment`` to each movie with complete features.

    The features are year, runtime, score, log budget and log revenue. They are standardized so
    that no feature dominates because of its scale.
    """
    has_positive_values = F.least("runtime_minutes", "score", "budget", "revenue") > 0
    feature_array = F.array(
        "release_year", "runtime_minutes", "score", F.log("budget"), F.log("revenue")
    )
    features_df = movie_info.filter(
        F.col("release_year").isNotNull() & has_positive_values
    ).select("movie_id", array_to_vector(feature_array).alias("point"))
    if features_df.isEmpty():
        return features_df.select("movie_id", F.lit(0).alias("segment"))
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    features_df = scaler.fit(features_df).transform(features_df)
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.02, solver="row").fit(
        features_df
    )
    return model.transform(features_df).select(
        "movie_id", F.col("prediction").alias("segment")
    )
