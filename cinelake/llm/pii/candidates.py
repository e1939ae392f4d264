"""Extract candidate PII spans and their labeler votes in a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.llm.pii.kinds import (
    NEGATIVE_CUES,
    ENTITY_TYPES,
    PatternRecognizer,
    EntityType,
)
from cinelake.llm.text import bind, null_to_empty

LABELERS = ("regex", "checksum", "gazetteer", "context")

# Classifier features used alongside the votes, as (candidate field, regex to search for).
CANDIDATE_FEATURES = {
    "assigned": ("before", r"[:=]\s*[\"']?\z"),
    "enclosed": ("before", r"[\"'<(\[]\z"),
    "opens_sentence": ("before", r"(?:\A|[.!?] |\n)\z"),
    "glued": ("before", r"[\p{L}\p{N}/]\z"),
    "spaced": ("value", " "),
    "long": ("value", ".{24}"),
}

_CONTEXT_CHARACTERS = 32


def find_candidates(text: Column | str) -> Column:
    """Return an array of the candidate PII spans in ``text``.

    Each struct has ``start``, ``kind`` (an index into ``ENTITY_TYPES``), ``end``, ``certain``,
    ``votes`` and ``traits``. Offsets are zero-based code point positions, and ``end`` is exclusive.
    Votes are 1 (positive), -1 (negative) or 0 (abstain).
    """
    text = null_to_empty(text)
    recognizers = [
        (type_id, recognizer)
        for type_id, entity_type in enumerate(ENTITY_TYPES)
        for recognizer in entity_type.finders
    ]
    triggers = sorted({recognizer.trigger for _, recognizer in recognizers})

    def run_recognizers(triggered: Column) -> Column:
        candidates = [
            F.when(
                triggered[triggers.index(recognizer.trigger)],
                _extract_candidates(text, type_id, recognizer),
            )
            for type_id, recognizer in recognizers
        ]
        return F.flatten(F.array_compact(F.array(*candidates)))

    return bind(F.array(*map(text.rlike, triggers)), run_recognizers)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative values, such as a running sum or maximum.

    Stride doubling takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(exponents, array, scan_step)

    return bind(values, scan)


def _extract_candidates(
    text: Column, type_id: int, recognizer: PatternRecognizer
) -> Column:
    """Extract one recognizer's candidates, deriving offsets from the match and gap lengths."""

    def build_candidate(match: Column, end: Column) -> Column:
        value = match["value"]
        features = [
            match[field].rlike(pattern)
            for field, pattern in CANDIDATE_FEATURES.values()
        ]
        return F.when(
            F.length(value) >= recognizer.min_length,
            F.struct(
                (end - F.length(value)).alias("start"),
                F.lit(type_id).alias("kind"),
                end.alias("end"),
                (match["checked"].eqNullSafe(True) & recognizer.decisive).alias(
                    "certain"
                ),
                _apply_labelers(ENTITY_TYPES[type_id], match).alias("votes"),
                F.array(*features).alias("traits"),
            ),
        )

    def build_match(value: Column, gap: Column) -> Column:
        is_valid = (
            recognizer.check(value) if recognizer.check else F.lit(None).cast("boolean")
        )
        return F.struct(
            value.alias("value"),
            F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            (F.length(gap) + F.length(value)).alias("stride"),
            is_valid.alias("checked"),
        )

    def locate_matches(matches: Column) -> Column:
        end_offsets = running(
            matches["stride"], lambda current, previous: current + previous
        )
        return F.array_compact(F.zip_with(matches, end_offsets, build_candidate))

    def to_candidates(values: Column) -> Column:
        gaps = F.slice(F.split(text, recognizer.pattern), 1, F.size(values))
        return F.when(
            F.size(values) > 0,
            bind(F.zip_with(values, gaps, build_match), locate_matches),
        )

    return bind(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_candidates)


def _apply_labelers(entity_type: EntityType, match: Column) -> Column:
    """Return votes in ``LABELERS`` order. Within a labeler, negative evidence takes precedence."""

    def vote(is_negative: Column, is_positive: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def vote_on_keywords(
        field: str, pattern: str, negative_words: str, positive_words: str
    ) -> Column:
        tokens = F.regexp_extract_all(F.lower(match[field]), F.lit(pattern), 0)
        keyword_lists = (
            F.split(F.lit(words), " ") for words in (negative_words, positive_words)
        )
        return vote(*(F.arrays_overlap(tokens, keywords) for keywords in keyword_lists))

    return F.array(
        vote(
            match["value"].rlike(entity_type.atypical),
            match["value"].rlike(entity_type.typical),
        ),
        vote(~match["checked"], match["checked"]),
        vote_on_keywords(
            "value", entity_type.keys, entity_type.unlisted, entity_type.listed
        ),
        vote_on_keywords("before", r"[\p{L}\p{N}]+", NEGATIVE_CUES, entity_type.cues),
    )
