"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.pii.candidates import find_candidates, running
from cinelake.llm.pii.kinds import ENTITY_TYPES
from cinelake.llm.pii.model import SpanModel, fit_on_candidates
from cinelake.llm.text import bind
from cinelake.scratch import stage


def detect_pii(docs_df: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain``).

    If ``model`` is omitted, one is fitted on ``docs_df``; the texts are still read only once.
    Addresses and numbers that pass validation are ``certain`` and always reported; the classifier
    decides on the rest. Offsets are in code points, and ``end`` is exclusive. Spans may overlap and
    are sorted by start, then kind. Null or empty texts have no spans.
    """
    candidates_df = docs_df.select(
        "doc_id", find_candidates("text").alias("candidates")
    )
    if model is None:
        candidates_df = stage(candidates_df, "candidates")
        model = fit_on_candidates(candidates_df.select(F.inline("candidates")))
    return candidates_df.select(
        "doc_id", _accepted_spans(F.col("candidates"), model).alias("spans")
    )


def redact_documents(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Redact PII in the ``text`` column without a shuffle."""
    spans = _accepted_spans(find_candidates("text"), model)
    return docs_df.withColumn("text", redact(F.col("text"), spans))


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` with ``[KIND]``. Overlapping spans share one mask."""

    def mask_spans(sorted_spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Index into an array, as rescanning the string for each span would take quadratic time.
            positions = F.when(end > start, F.sequence(start, end - 1))
            return F.concat_ws(
                "", F.transform(positions, lambda position: chars[position])
            )

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            mask = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(sorted_spans, render_segment), tail)

    def apply_redaction(sorted_spans: Column) -> Column:
        max_ends = running(sorted_spans["end"], F.greatest)
        inputs = F.struct(
            F.split(text, "").alias("characters"), max_ends.alias("reached")
        )
        redacted = bind(
            inputs,
            lambda bound: mask_spans(
                sorted_spans, bound["characters"], bound["reached"]
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, apply_redaction)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _accepted_spans(candidates: Column, model: SpanModel) -> Column:
    type_names = F.lit([entity_type.name for entity_type in ENTITY_TYPES])
    return F.transform(
        F.sort_array(F.filter(candidates, model.accepts)),
        lambda span: F.struct(
            type_names[span["kind"]].alias("kind"),
            *(span[field].alias(field) for field in ("start", "end", "certain")),
        ),
    )
