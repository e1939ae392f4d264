"""Label model and span classifier, fitted on aggregated counts of all candidates in a corpus.

Candidates with the same entity type, votes and features are equivalent for both models, so Spark
aggregates the corpus to one count per such pattern. The number of patterns is bounded by the
labelers and features, regardless of corpus size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cinelake.llm.pii.candidates import LABELERS, CANDIDATE_FEATURES, find_candidates
from cinelake.llm.pii.kinds import ENTITY_TYPES

# Prior probability that a candidate is PII.
_BASE_RATE = 0.3
# Each labeler's prior accuracy, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_ACCURACY_RANGE = (0.55, 0.99)
_REG_PARAM = 0.05
_TOLERANCE, _MAX_PASSES = 1e-4, 200


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and logistic regression weights for each entity type.

    The weights are ordered as: the intercept, one per labeler for positive votes, one per labeler
    for negative votes, then one per candidate feature.
    """

    accuracies: dict[str, dict[str, float]]
    weights: dict[str, list[float]]

    def accepts(self, candidate: Column) -> Column:
        """Return whether a candidate is flagged ``certain`` or has a PII probability above 0.5."""
        weights = F.array(
            *(F.lit(self.weights[entity.name]) for entity in ENTITY_TYPES)
        )[candidate["kind"]]
        features = F.concat(
            F.array(F.lit(True)),
            F.transform(candidate["votes"], lambda vote: vote > 0),
            F.transform(candidate["votes"], lambda vote: vote < 0),
            candidate["traits"],
        )
        terms = F.zip_with(
            features, weights, lambda present, weight: present.cast("int") * weight
        )
        return candidate["certain"] | (
            F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) > 0
        )


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit a span model on all candidates in the ``text`` column of ``docs``."""
    return fit_on_candidates(docs.select(F.inline_outer(find_candidates("text"))))


def fit_on_candidates(candidates: DataFrame) -> SpanModel:
    """Fit on one row per candidate. Entity types with no candidates keep the prior accuracy."""
    counts = (
        candidates.dropna(subset="kind")
        .groupBy("kind", "certain", "votes", "traits")
        .count()
    )
    patterns = sorted(counts.collect())
    accuracies, weights = {}, {}
    for entity_index, entity in enumerate(ENTITY_TYPES):
        entity_patterns = [
            pattern for pattern in patterns if pattern["kind"] == entity_index
        ]
        estimates = estimate_accuracies(
            entity_patterns, most_trusted=LABELERS.index("checksum")
        )
        accuracies[entity.name] = dict(zip(LABELERS, estimates))
        weights[entity.name] = _fit_classifier(entity_patterns, estimates)
    return SpanModel(accuracies, weights)


def estimate_accuracies(
    patterns: Sequence[Row], most_trusted: int | None = None
) -> list[float]:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Uses the Dawid and Skene (1979) model with one accuracy per labeler. Accuracy can only be
    inferred from agreement between labelers, so candidates with fewer than two votes are excluded.

    A labeler that nearly always votes positive can appear perfect next to one that rejects false
    positives. To exclude that degenerate solution, the labeler at index ``most_trusted`` is
    constrained to be at least as accurate as any other.
    """
    patterns = [p for p in patterns if sum(vote != 0 for vote in p["votes"]) > 1]
    accuracies, prior = [_PRIOR_ACCURACY] * len(LABELERS), 0.5
    for _ in range(_MAX_PASSES):
        posteriors = [
            _compute_posterior(pattern, accuracies, prior) for pattern in patterns
        ]
        expected_positives = sum(
            p["count"] * prob for p, prob in zip(patterns, posteriors)
        )
        prior = (expected_positives + 1) / (sum(p["count"] for p in patterns) + 2)
        prev_accuracies = accuracies
        accuracies = [
            _estimate_labeler_accuracy(i, patterns, posteriors)
            for i in range(len(LABELERS))
        ]
        if most_trusted is not None:
            accuracies[most_trusted] = max(accuracies)
        if math.dist(prev_accuracies, accuracies) < _TOLERANCE:
            break
    return accuracies


def _estimate_labeler_accuracy(
    labeler_index: int, patterns: Sequence[Row], posteriors: Sequence[float]
) -> float:
    correct_votes = _PRIOR_ACCURACY * _PRIOR_VOTES
    total_votes = _PRIOR_VOTES
    for pattern, prob in zip(patterns, posteriors):
        if vote := pattern["votes"][labeler_index]:
            correct_votes += pattern["count"] * (prob if vote > 0 else 1 - prob)
            total_votes += pattern["count"]
    min_accuracy, max_accuracy = _ACCURACY_RANGE
    return min(max(correct_votes / total_votes, min_accuracy), max_accuracy)


def _compute_posterior(
    pattern: Row, accuracies: Sequence[float], prior: float
) -> float:
    """Return the posterior probability that a candidate is PII, given its votes."""
    evidence = sum(
        vote * _logit(accuracy) for vote, accuracy in zip(pattern["votes"], accuracies)
    )
    return 1.0 if pattern["certain"] else _sigmoid(_logit(prior) + evidence)


def _fit_classifier(
    patterns: Sequence[Row], accuracies: Sequence[float]
) -> list[float]:
    """Fit logistic regression on the soft labels by coordinate descent with clipped Newton steps.

    The L2 penalty shrinks the weights towards those of the label model, so features that never
    occur in the corpus fall back to the label model.
    """
    log_odds = [_logit(accuracy) for accuracy in accuracies]
    prior_weights = [
        _logit(_BASE_RATE),
        *log_odds,
        *(-weight for weight in log_odds),
        *[0.0] * len(CANDIDATE_FEATURES),
    ]
    rows = [
        [
            True,
            *(vote > 0 for vote in p["votes"]),
            *(vote < 0 for vote in p["votes"]),
            *p["traits"],
        ]
        for p in patterns
    ]
    targets = [
        _compute_posterior(pattern, accuracies, _BASE_RATE) for pattern in patterns
    ]
    counts = [pattern["count"] for pattern in patterns]
    weights = list(prior_weights)
    logits = [
        sum(weight for weight, present in zip(weights, row) if present) for row in rows
    ]
    rows_by_feature = [
        [i for i, row in enumerate(rows) if row[j]] for j in range(len(weights))
    ]
    for _ in range(_MAX_PASSES):
        prev_weights = list(weights)
        for j, row_indices in enumerate(rows_by_feature):
            gradient = _REG_PARAM * (weights[j] - prior_weights[j])
            hessian = _REG_PARAM
            for i in row_indices:
                prob = _sigmoid(logits[i])
                gradient += counts[i] * (prob - targets[i])
                hessian += counts[i] * prob * (1 - prob)
            step = min(max(-gradient / hessian, -1.0), 1.0)
            weights[j] += step
            for i in row_indices:
                logits[i] += step
        if math.dist(prev_weights, weights) < _TOLERANCE:
            break
    return weights


def _logit(prob: float) -> float:
    return math.log(prob / (1 - prob))


def _sigmoid(logit: float) -> float:
    return (1 + math.tanh(logit / 2)) / 2
