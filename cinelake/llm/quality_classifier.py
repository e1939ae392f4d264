"""Quality classifier: kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the
regression linear in a fixed number of features. The normal equations are accumulated per partition,
so training uses all labelled documents and solves only one small linear system.

Calibration uses each document's leave-one-out score, which has a closed form for ridge regression.
This provides out-of-sample scores without a separate holdout set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.kernels.blocks import to_list_array
from cinelake.llm.kernels.statistics import STATISTICS, compute_text_statistics
from cinelake.operators.joins import salted_lookup_join
from cinelake.scratch import BROADCAST_ROWS, materialize, materialize_with_count

THRESHOLD = 0.3

# Floor the scale so a statistic with near-zero training variance cannot blow up at inference.
_MIN_SCALE = 0.05
_SCORE_BINS = 1000


@dataclass(frozen=True)
class RandomFourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` with ``prior`` as the intercept, and an isotonic calibration curve."""

    waves: RandomFourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the calibrated probability that a text is of good quality."""

        def quality_score(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.prior + self.waves(compute_text_statistics(texts)) @ self.weights
            )
            return pa.array(np.interp(raw_scores, self.knots, self.chances).clip(0, 1))

        return F.arrow_udf(quality_score, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on every document that has a row in ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Each random frequency yields a sine and a cosine feature. ``bandwidth`` is the kernel width in
    standard deviations of the statistics. Null labels are ignored, and labels are averaged per id.
    With no labels, every text scores 0.5; with a single class, every text gets that label (1 or 0).
    """
    examples = materialize(_labelled_statistics(docs, labels))
    stddevs = [F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))]
    prior, *stddevs = examples.agg(
        F.coalesce(F.avg("label"), F.lit(0.5)), *stddevs
    ).first()
    scales = bandwidth * np.array([max(stddev or 0, _MIN_SCALE) for stddev in stddevs])
    normal_samples = np.random.default_rng(seed).standard_normal(
        (len(STATISTICS), num_frequencies)
    )
    feature_map = RandomFourierFeatures(normal_samples / scales[:, None])

    gram, moments = _normal_equations(examples, feature_map, prior)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can deadlock in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments
    bins = _bin_leave_one_out_scores(examples, feature_map, prior, weights, inverse)
    return QualityModel(
        feature_map, prior, weights, *fit_isotonic(bins or [(prior, prior, 1)])
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, based only on the text, and ``predicted``: 1 if score >= threshold, else 0.

    Null and empty texts are scored normally, with all statistics equal to 0.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_isotonic(bins: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (score, label sum, count) bins; return knots and values."""
    pools: list[tuple[float, float, float, int]] = []
    for score, label_sum, count in sorted(bins):
        start = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            start, _, prev_label_sum, prev_count = pools.pop()
            label_sum, count = label_sum + prev_label_sum, count + prev_count
        pools.append((start, score, label_sum, count))
    knots = {
        x: label_sum / count
        for start, end, label_sum, count in pools
        for x in (start, end)
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the statistics and label of each labelled document, without shuffling the text.

    Small label sets are broadcast. Larger ones use a salted join against precomputed statistics.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.arange(len(texts) + 1) * len(STATISTICS),
            compute_text_statistics(texts).ravel(),
        )

    statistics_col = F.arrow_udf(compute_statistics, "array<double>")("text").alias(
        "statistics"
    )
    labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    labels, num_labels = materialize_with_count(labels)
    docs = docs.select("doc_id", "text")
    if num_labels <= BROADCAST_ROWS:
        return docs.join(F.broadcast(labels), "doc_id").select(statistics_col, "label")
    doc_statistics = materialize(docs.select("doc_id", statistics_col))
    return salted_lookup_join(doc_statistics, labels, ["doc_id"]).drop("doc_id")


def _build_design_matrix(
    batch: pa.RecordBatch, feature_map: RandomFourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return feature_map(statistics), batch["label"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: RandomFourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``z z'`` and ``z (label - prior)`` per partition, then add the results element-wise."""
    dim = 2 * feature_map.frequencies.shape[1]
    rows, columns = np.triu_indices(dim, m=dim + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, feature_map)
            total += design.T @ np.column_stack([design, labels - prior])
        if total.any():
            yield pa.record_batch(
                {"cell": np.arange(len(rows)), "value": total[rows, columns]}
            )

    partials = examples.mapInArrow(sum_partition, "cell bigint, value double")
    cells, values = (
        c.to_numpy() for c in partials.groupBy("cell").sum("value").toArrow().columns
    )
    upper = np.zeros((dim, dim + 1))
    upper[rows[cells], columns[cells]] = values
    return upper[:, :dim] + np.triu(upper[:, :dim], 1).T, upper[:, dim]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: RandomFourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Sum and count the labels by leave-one-out score, in at most 3,001 bins from -1 to 2."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, feature_map)
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            scores = (prior + design @ weights - leverage * labels) / (1 - leverage)
            binned = np.round(scores.clip(-1, 2) * _SCORE_BINS) / _SCORE_BINS
            yield pa.record_batch({"score": binned, "label": labels})

    bins = examples.mapInArrow(score_partition, "score double, label double").groupBy(
        "score"
    )
    return [tuple(row) for row in bins.agg(F.sum("label"), F.count("*")).collect()]
