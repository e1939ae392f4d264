"""Weakly supervised PII detection with the DataFrame API.

Patterns generate candidate spans. Regex, checksum, gazetteer and context labelers vote on each span
or abstain. Expectation-maximization estimates each labeler's reliability from their agreement, and
the resulting soft labels train the final span classifier. No labeled data is required.
"""

from cinelake.llm.pii.detection import (
    detect_pii,
    format_spans,
    redact,
    redact_documents,
)
from cinelake.llm.pii.model import SpanModel, fit_span_model

__all__ = [
    "SpanModel",
    "detect_pii",
    "fit_span_model",
    "format_spans",
    "redact",
    "redact_documents",
]
