"""Train models that predict a movie-level target from pre-release features.

The features are year, runtime, budget, genres, language and directors. Categorical labels are
target-encoded as the smoothed deviation of their training movies from the global mean. Encoding
uses joins, so it scales to high-cardinality features while the feature vector stays short.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.fields import clamp, positive_or_null
from cinelake.operators.joins import counted_lookup
from cinelake.scratch import materialize

CATEGORICAL_FEATURES = ("genre", "language", "director")
# Plausible (min, typical, max) values for each numeric feature. The bounds keep a misparsed value
# from dominating a fit, and the typical value is used to impute missing values.
NUMERIC_RANGES = {
    "release_year": (1880, 2015, 2100),
    "runtime_h": (0, 1.7, 10),
    "log_budget": (0, 16, 25),
}
FEATURES = (
    *CATEGORICAL_FEATURES,
    *NUMERIC_RANGES,
    *(f"no_{name}" for name in NUMERIC_RANGES),
)
# Smoothing prior: each label gets this many pseudo-observations at the global mean.
PRIOR_MOVIES = 3
ENCODING_FOLDS = 10

NumericRanges = Mapping[str, Sequence[float]]


class MovieFeatures(NamedTuple):
    """Raw numeric and categorical features for a set of movies.

    ``movies`` has ``movie_id``, ``release_year``, ``runtime_h``, ``budget_usd`` and any columns to
    be passed through. ``labels`` has distinct rows of ``movie_id``, ``kind`` and ``label``.
    """

    movies: DataFrame
    labels: DataFrame


def split_by_id(has_outcome: Column, unlabeled_split: str) -> Column:
    """Assign labeled movies to ``test`` (every fifth id) or ``train``, others to ``unlabeled_split``."""
    is_holdout = F.col("movie_id") % 5 == 0
    return (
        F.when(has_outcome & is_holdout, "test")
        .when(has_outcome, "train")
        .otherwise(unlabeled_split)
    )


def training_target(outcome: Column) -> Column:
    """Return ``outcome`` where ``split`` is ``train``, and null otherwise."""
    return F.when(F.col("split") == "train", outcome)


@dataclass(frozen=True)
class TraitEncoder:
    """Target encoder that stores the global target ``mean`` and per-label statistics.

    For each label, ``movies`` is the training count, ``surplus`` is the sum of residuals from the
    mean, and ``fold_effects`` holds the out-of-fold encoding for each fold.
    """

    mean: float
    labels: DataFrame
    ranges: NumericRanges

    @classmethod
    def fit(
        cls,
        movie_features: MovieFeatures,
        target: Column,
        ranges: NumericRanges = NUMERIC_RANGES,
    ) -> "TraitEncoder":
        """Fit the encoder on movies with a non-null ``target``.

        Numeric features are clamped to their ``ranges`` (min, typical, max) when encoded.
        Use infinite bounds to disable clamping.
        """
        train_df = movie_features.movies.select(
            "movie_id", target.alias("target")
        ).dropna()
        mean = train_df.agg(F.avg("target")).first()[0] or 0.0
        residual = F.col("target") - mean
        oof_residuals = [
            F.when(_encoding_fold() != fold, residual) for fold in range(ENCODING_FOLDS)
        ]
        fold_effects = F.array(
            *(_smoothed_effect(F.sum(col), F.count(col)) for col in oof_residuals)
        )
        by_label = movie_features.labels.join(train_df, "movie_id").groupBy(
            "kind", "label"
        )
        label_stats = by_label.agg(
            F.count("*").alias("movies"),
            F.sum(residual).alias("surplus"),
            fold_effects.alias("fold_effects"),
        )
        return cls(mean, materialize(label_stats), ranges)

    def effects(self) -> DataFrame:
        """Return each label with ``effect``, its smoothed contribution to its categorical feature."""
        return self.labels.withColumn(
            "effect", _smoothed_effect(F.col("surplus"), F.col("movies"))
        )

    def encode(
        self, movie_features: MovieFeatures, target: Column | None = None
    ) -> DataFrame:
        """Return the movies with their ``target`` and a ``features`` vector in ``FEATURES`` order.

        Training movies use out-of-fold encodings to prevent target leakage. Otherwise the encoding
        of a rare label, such as a director with one film, would reveal that movie's own target.
        """
        target = F.lit(None) if target is None else target
        movies = movie_features.movies.withColumn("target", target.cast("double"))
        oof_effect = F.col("fold_effects")[_encoding_fold()]
        effect = F.when(F.col("target").isNull(), F.col("effect")).otherwise(oof_effect)
        sums = [
            F.sum(F.when(F.col("kind") == kind, effect)).alias(kind)
            for kind in CATEGORICAL_FEATURES
        ]
        effects = (
            counted_lookup(movie_features.labels, self.effects(), ["kind", "label"])
            .join(movies.select("movie_id", "target"), "movie_id")
            .groupBy("movie_id")
            .agg(F.struct(*sums).alias("effects"))
        )
        numeric_cols = _numeric_features()
        feature_cols = [
            *(
                F.coalesce(f"effects.{kind}", F.lit(0.0))
                for kind in CATEGORICAL_FEATURES
            ),
            *(
                _clamp_and_center(numeric_cols[name], *self.ranges[name])
                for name in NUMERIC_RANGES
            ),
            *(numeric_cols[name].isNull().cast("double") for name in NUMERIC_RANGES),
        ]
        return movies.join(effects, "movie_id", "left").select(
            *movies.columns, array_to_vector(F.array(*feature_cols)).alias("features")
        )


@dataclass(frozen=True)
class TraitModel:
    """A feature encoder and its fitted MLlib model. Predicts 0 if the training set was empty."""

    encoder: TraitEncoder
    fitted: PipelineModel

    @classmethod
    def fit(
        cls,
        movie_features: MovieFeatures,
        target: Column,
        estimator: Estimator,
        ranges: NumericRanges = NUMERIC_RANGES,
    ) -> "TraitModel":
        """Fit the encoder and ``estimator`` on movies with a non-null ``target``."""
        encoder = TraitEncoder.fit(movie_features, target, ranges)
        return cls(
            encoder,
            fit_encoded(materialize(encoder.encode(movie_features, target)), estimator),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TraitModel":
        """Load a model written by :meth:`save`."""
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        encoder = TraitEncoder(labels=spark.read.parquet(f"{path}/labels"), **settings)
        return cls(encoder, PipelineModel.load(f"{path}/fitted"))

    def save(self, path: str) -> None:
        """Save the model so that new movies can be scored without retraining."""
        label_stats = self.encoder.labels
        label_stats.write.parquet(f"{path}/labels", "overwrite")
        settings = json.dumps(
            {"mean": self.encoder.mean, "ranges": dict(self.encoder.ranges)}
        )
        settings_df = label_stats.sparkSession.range(1, numPartitions=1).select(
            F.lit(settings)
        )
        settings_df.write.mode("overwrite").text(f"{path}/settings")
        self.fitted.write().overwrite().save(f"{path}/fitted")

    def predict(self, movie_features: MovieFeatures) -> DataFrame:
        """Return the movies with ``estimate``: the predicted value or positive-class probability."""
        predictions = add_prediction(
            self.encoder.encode(movie_features), self.fitted, "estimate"
        )
        return predictions.drop("features", "target")


def fit_encoded(encoded_df: DataFrame, estimator: Estimator) -> PipelineModel:
    """Fit ``estimator`` on the encoded movies with a non-null target."""
    train_df = encoded_df.select("features", F.col("target").alias("label")).dropna(
        subset="label"
    )
    return Pipeline(stages=[] if train_df.isEmpty() else [estimator]).fit(train_df)


def add_prediction(
    encoded_df: DataFrame, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the model's prediction to the encoded movies as ``output_col``."""
    scored_df = model.transform(encoded_df)
    if "probability" in scored_df.columns:
        prediction = vector_to_array(F.col("probability"))[1]
    else:
        prediction = F.col("prediction") if model.stages else F.lit(0.0)
    return scored_df.select(*encoded_df.columns, prediction.alias(output_col))


def _encoding_fold() -> Column:
    return F.pmod(F.hash("movie_id"), F.lit(ENCODING_FOLDS))


def _smoothed_effect(residual_sum: Column, movie_count: Column) -> Column:
    return residual_sum / (movie_count + PRIOR_MOVIES)


def _numeric_features() -> dict[str, Column]:
    return {
        "release_year": F.col("release_year"),
        "runtime_h": positive_or_null("runtime_h"),
        "log_budget": F.log(positive_or_null("budget_usd")),
    }


def _clamp_and_center(value: Column, low: float, center: float, high: float) -> Column:
    return F.coalesce(clamp(value, low, high) - center, F.lit(0.0))
