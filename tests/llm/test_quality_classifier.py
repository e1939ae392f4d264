import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import queries
from cinelake.llm.kernels.statistics import STATISTICS, compute_text_statistics
from cinelake.llm.quality_classifier import (
    RandomFourierFeatures,
    classify_quality,
    fit_isotonic,
    fit_quality_model,
)
from tests.llm.corpus import LABELS_SCHEMA, make_documents, documents, junk, prose
from tests.support import make_dataframe, collect_tuples


def test_text_statistics_are_independent_of_other_rows_in_batch():
    stats = compute_text_statistics(pa.array(["go", None, "go go go Stop $1.\n", "go"]))
    assert np.array_equal(stats[0], stats[3]) and not stats[1].any()
    expected = {
        "stutter": 0.4,
        "repeated_words": 0.4,
        "repeated_pairs": 0.2,
        "symbols": 1 / 18,
    }
    assert expected.items() <= dict(zip(STATISTICS, stats[2])).items()


def test_random_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20, 3))
    feature_map = RandomFourierFeatures(rng.standard_normal((3, 20_000)))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2)
    assert np.abs(feature_map(points) @ feature_map(points).T - kernel).max() < 0.03


def test_isotonic_calibration_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(
        [(0.3, 0, 2), (0.1, 0, 1), (0.2, 2, 2), (0.9, 3, 3)]
    )
    assert dict(zip(knots, probabilities)) == {0.1: 0, 0.2: 0.5, 0.3: 0.5, 0.9: 1}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_distributed_fit_matches_closed_form_ridge_solution(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "cinelake.llm.quality_classifier.BROADCAST_ROWS", broadcast_rows
    )
    is_good = np.arange(90) % 4 > 0
    texts = [prose(i, 10 + 3 * i) if is_good[i] else junk(i) for i in range(90)]
    labels_df = make_dataframe(spark, LABELS_SCHEMA, list(enumerate(map(int, is_good))))
    model = fit_quality_model(
        documents(spark, make_documents(texts)), labels_df, ridge=0.5
    )
    design_matrix = model.waves(compute_text_statistics(pa.array(texts)))
    residuals = is_good - is_good.mean() - design_matrix @ model.weights
    assert design_matrix.T @ residuals == pytest.approx(0.5 * model.weights, abs=1e-9)


def test_predicts_held_out_labels(spark, sample_dir, sample_rows, sample_quality):
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert len(predictions) == len(sample_rows)
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    holdout_rows = [
        row for row in predictions if row.held_out and row.doc_id in sample_quality
    ]
    assert (
        np.mean([row.predicted == sample_quality[row.doc_id] for row in holdout_rows])
        > 0.97
    )
    assert (
        np.mean([(row.score - sample_quality[row.doc_id]) ** 2 for row in holdout_rows])
        < 0.02
    )


def test_edge_case_rows_and_labels_yield_one_probability_per_text(
    spark, awkward, awkward_rows
):
    labels = [
        (0, 0),
        (1, None),
        (None, 1),
        (4, 1),
        (4, 0),
        (13, 1),
        (15, 1),
        (15, 1),
        (999, 0),
    ]
    model = fit_quality_model(awkward, make_dataframe(spark, LABELS_SCHEMA, labels))
    scores = collect_tuples(classify_quality(awkward, model), "text", "score")
    assert len(scores) == len(awkward_rows) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        score == pytest.approx(dict(scores)[text or ""]) for text, score in scores
    )


def test_score_defaults_to_one_half_without_labels(spark, awkward, no_documents):
    model = fit_quality_model(no_documents, make_dataframe(spark, LABELS_SCHEMA, []))
    assert set(
        collect_tuples(classify_quality(awkward, model), "score", "predicted")
    ) == {(0.5, 1)}
    assert classify_quality(no_documents, model).isEmpty()
