"""Movie score prediction, model selection and feature effect reporting."""

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import clamp, positive_or_null
from cinelake.models.traits import (
    FEATURES,
    CATEGORICAL_FEATURES,
    TraitEncoder,
    TraitModel,
    MovieFeatures,
    fit_encoded,
    training_target,
    split_by_id,
    add_prediction,
)
from cinelake.operators.ranking import top_per_group
from cinelake.plans.search import Catalog
from cinelake.scratch import materialize

FOLDS = 5
BASELINE = "mean of the training scores"
# Step used to report each numeric feature's effect: (description, size in the feature's units).
NUMERIC_FEATURE_STEPS = {
    "release_year": ("ten years newer", 10.0),
    "runtime_h": ("half an hour longer", 0.5),
    "log_budget": ("twice the budget", math.log(2)),
}


def ridge() -> LinearRegression:
    """Create a ridge regression estimator that fits in a single pass over the data."""
    return LinearRegression(regParam=0.01, solver="normal")


def candidate_models() -> dict[str, Estimator]:
    """Return the estimators compared by :func:`select_score_model`, keyed by name."""
    forest = RandomForestRegressor(
        numTrees=12, maxDepth=5, featureSubsetStrategy="0.7", seed=1
    )
    return {"ridge regression": ridge(), "random forest": forest}


def build_catalog_features(catalog: Catalog) -> MovieFeatures:
    """Build features for the warehouse's movies, including their ``score`` and ``split``."""
    movies = catalog.movies.select(
        "movie_id",
        "release_year",
        F.col("runtime_minutes").alias("runtime_h"),
        F.col("budget").alias("budget_usd"),
        "score",
        split_by_id(F.col("score") > 0, "unrated").alias("split"),
    )
    labels = (
        catalog.movies.select("movie_id", F.lit("language"), "language")
        .union(catalog.known_genres().select("movie_id", F.lit("genre"), "genre"))
        .union(
            catalog.known_directors().select(
                "movie_id", F.lit("director"), "director_name"
            )
        )
    )
    return MovieFeatures(movies, materialize(labels.toDF("movie_id", "kind", "label")))


def train_score_model(features: MovieFeatures) -> TraitModel:
    """Fit the score model on the ``train`` split."""
    return TraitModel.fit(features, training_target(F.col("score")), ridge())


def predict_scores(features: MovieFeatures, model: TraitModel) -> DataFrame:
    """Return each movie's ``predicted_score``, clamped to [0, 100]."""
    predicted = clamp("estimate", 0, 100).alias("predicted_score")
    return model.predict(features).select("movie_id", "split", "score", predicted)


def select_score_model(features: MovieFeatures, model_path: str) -> DataFrame:
    """Cross-validate the candidates and a baseline; refit the best on all rated movies and save it.

    Returns each candidate's RMSE on each fold. The folds run as concurrent Spark jobs.
    """
    spark = features.movies.sparkSession
    evaluate = inheritable_thread_target(spark)(
        lambda fold: _evaluate_fold(features, fold)
    )
    with ThreadPoolExecutor(FOLDS) as pool:
        results = [
            result
            for fold_results in pool.map(evaluate, range(FOLDS))
            for result in fold_results
        ]

    fold_rmses = defaultdict(list)
    for candidate, _, _, _, rmse, _ in results:
        fold_rmses[candidate].append(rmse)
    best_candidate = min(
        sorted(fold_rmses),
        key=lambda candidate: fmean(fold_rmses[candidate]),
        default=0,
    )
    # A tree of depth 0 predicts the mean.
    baseline = RandomForestRegressor(numTrees=1, maxDepth=0, bootstrap=False)
    estimator = [baseline, *candidate_models().values()][best_candidate]
    TraitModel.fit(features, positive_or_null("score"), estimator).save(model_path)

    schema = (
        "candidate int, fold int, model_name string, test_movies bigint, rmse double, "
        "baseline_rmse double"
    )
    return spark.createDataFrame(results, schema).withColumn(
        "chosen", F.col("candidate") == best_candidate
    )


def get_top_feature_effects(features: MovieFeatures, top_n: int = 10) -> DataFrame:
    """Return the features with the largest ``effect`` on the predicted score, in points.

    The model is linear, so an effect is the feature's exact contribution to a prediction, all else
    being equal. The ``top_n`` largest effects are returned per feature kind and direction.
    """
    model = train_score_model(features)
    coefficients = model.fitted.stages[0].coefficients if model.fitted.stages else []
    weights = defaultdict(float, zip(FEATURES, map(float, coefficients)))
    weight = F.coalesce(
        *(F.when(F.col("kind") == kind, weights[kind]) for kind in CATEGORICAL_FEATURES)
    )
    categorical_effects = model.encoder.effects().select(
        "kind",
        F.col("label").alias("trait"),
        "movies",
        (weight * F.col("effect")).alias("effect"),
    )
    numeric_effects = [
        F.struct(
            F.lit(name).alias("kind"),
            F.lit(description).alias("trait"),
            F.col("movies"),
            F.lit(weights[name] * step_size).alias("effect"),
        )
        for name, (description, step_size) in NUMERIC_FEATURE_STEPS.items()
    ]
    train_count_df = features.movies.agg(
        F.count(training_target(F.col("score"))).alias("movies")
    )
    effects = categorical_effects.unionByName(
        train_count_df.select(F.inline(F.array(*numeric_effects)))
    )
    direction = F.when(F.col("effect") > 0, "raises").otherwise("lowers")
    effects = effects.filter(F.col("effect") != 0).withColumn("direction", direction)
    top_effects = top_per_group(
        effects, ["kind", "direction"], [-F.abs("effect"), "trait"], top_n
    )
    subject = F.concat_ws(
        " ", F.when(F.col("kind").isin(*CATEGORICAL_FEATURES), F.col("kind")), "trait"
    )
    finding = F.format_string(
        "%s %s the predicted score by %.2f points",
        subject,
        "direction",
        F.abs("effect"),
    )
    return top_effects.select(
        "kind",
        "direction",
        "place",
        "trait",
        "movies",
        "effect",
        finding.alias("finding"),
    )


def _evaluate_fold(features: MovieFeatures, fold: int) -> list[tuple]:
    """Evaluate each candidate on ``fold``, fitting both encoder and model on the other folds."""
    in_fold = F.pmod("movie_id", F.lit(FOLDS)) == fold
    target = F.when(~in_fold, positive_or_null("score"))
    encoder = TraitEncoder.fit(features, target)
    encoded = materialize(encoder.encode(features, target).filter(F.col("score") > 0))
    test_df = encoded.filter(in_fold).withColumn(BASELINE, F.lit(encoder.mean))
    candidates = candidate_models()
    for name, estimator in candidates.items():
        test_df = add_prediction(test_df, fit_encoded(encoded, estimator), name)

    names = [BASELINE, *candidates]
    rmse_exprs = [F.sqrt(F.avg((F.col(name) - F.col("score")) ** 2)) for name in names]
    num_movies, *rmse = test_df.agg(F.count("*"), *rmse_exprs).first()
    return [
        (i, fold, name, num_movies, rmse[i], rmse[0])
        for i, name in enumerate(names)
        if num_movies
    ]
