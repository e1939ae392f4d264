"""Model training and prediction queries."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.models import box_office, genres, scores, segments
from cinelake.queries.tables import read_catalog, read_table
from cinelake.scratch import new_scratch_path


def predict_movie_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a score model, then predict scores for all movies, including unrated ones."""
    features = scores.build_catalog_features(read_catalog(spark, data_dir))
    model = scores.train_score_model(features)
    model.save(new_scratch_path(spark, "score-model"))
    return scores.predict_scores(features, model)


def select_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare score models with five-fold cross-validation and save the best one."""
    features = scores.build_catalog_features(read_catalog(spark, data_dir))
    return scores.select_score_model(features, new_scratch_path(spark, "score-model"))


def explain_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the features with the largest positive or negative effect on the predicted score."""
    return scores.get_top_feature_effects(
        scores.build_catalog_features(read_catalog(spark, data_dir))
    )


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the revenue of every crawled movie that has a budget."""
    features = box_office.build_box_office_features(
        read_table(spark, data_dir, "crawl_rows")
    )
    return box_office.predict_revenue(features)


def predict_hit_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's probability of earning twice its budget."""
    features = box_office.build_box_office_features(
        read_table(spark, data_dir, "crawl_rows")
    )
    return box_office.predict_hits(features)


def infer_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every movie from its overview."""
    return genres.infer_genres(read_catalog(spark, data_dir))


def segment_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog into eight segments by year, runtime, score, budget and revenue."""
    return segments.segment_movies(read_table(spark, data_dir, "movie_info"))
