"""Predict revenue and hits from reported amounts, since warehouse amounts are partly imputed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import fields
from cinelake.models.scores import ridge
from cinelake.models.traits import (
    CATEGORICAL_FEATURES,
    TraitModel,
    MovieFeatures,
    training_target,
    split_by_id,
)
from cinelake.plans.history import get_latest_rows
from cinelake.scratch import materialize

HIT_MULTIPLE = 2
# Natural-log bounds, covering under one cent to over ten trillion dollars.
LOG_REVENUE_RANGE = (-5, 30)


def build_box_office_features(crawl_rows: DataFrame) -> MovieFeatures:
    """Build features, ``revenue_usd`` and ``split`` for movies whose latest row has a budget."""
    revenue = fields.positive_or_null(fields.parse_money("revenue"))
    latest = get_latest_rows(
        crawl_rows,
        ["release_year", "runtime", "budget", "revenue", *CATEGORICAL_FEATURES],
    )
    movies = latest.select(
        F.col("id").alias("movie_id"),
        fields.extract_release_year("release_year").alias("release_year"),
        fields.parse_runtime_hours("runtime", lenient=True).alias("runtime_h"),
        fields.parse_money("budget").alias("budget_usd"),
        revenue.alias("revenue_usd"),
        fields.genre_labels("genre").alias("genre"),
        F.array_compact(F.array(fields.nullify("language"))).alias("language"),
        F.array_compact(F.array(fields.nullify("director"))).alias("director"),
    )
    split = split_by_id(F.col("revenue_usd").isNotNull(), "unknown")
    movies = materialize(
        movies.filter(F.col("budget_usd") > 0).withColumn("split", split)
    )
    labels = movies.unpivot("movie_id", list(CATEGORICAL_FEATURES), "kind", "label")
    labels = labels.withColumn("label", F.explode("label"))
    return MovieFeatures(movies.drop(*CATEGORICAL_FEATURES), labels)


def predict_revenue(
    features: MovieFeatures, log_range: tuple[float, float] = LOG_REVENUE_RANGE
) -> DataFrame:
    """Return each movie's ``predicted_revenue``.

    Revenue spans orders of magnitude, so the model is fitted on its log. Reported and predicted
    logs are clamped to ``log_range``, which prevents a misparsed amount from dominating the fit and
    keeps every prediction finite.
    """
    log_revenue = fields.clamp(F.log("revenue_usd"), *log_range)
    model = TraitModel.fit(features, training_target(log_revenue), ridge())
    return model.predict(features).select(
        F.col("movie_id").alias("id"),
        "split",
        "budget_usd",
        "revenue_usd",
        F.exp(fields.clamp("estimate", *log_range)).alias("predicted_revenue"),
    )


def predict_hits(features: MovieFeatures) -> DataFrame:
    """Predict each movie's ``hit_probability``, where a hit earns at least twice its budget."""
    is_hit = F.col("revenue_usd") >= HIT_MULTIPLE * F.col("budget_usd")
    estimator = LogisticRegression(
        regParam=0.01, maxIter=20, tol=1e-4, family="binomial"
    )
    model = TraitModel.fit(features, training_target(is_hit.cast("double")), estimator)
    return model.predict(features).select(
        F.col("movie_id").alias("id"),
        "split",
        is_hit.alias("is_hit"),
        F.col("estimate").alias("hit_probability"),
    )
