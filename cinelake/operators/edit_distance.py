"""Fuzzy join on Levenshtein distance that finds every match and handles skewed join keys.

Only texts that share a blocking signature are compared. Three signature types are applied in order,
each more expensive and more selective than the last, and none produces false negatives. Texts move
to the next stage only if their signature is hot (shared by too many rows):

1. The join keys alone.
2. Segment pairs. A text split into ``max_edits + 2`` segments keeps at least two of them intact
   (based on Li et al., 2011). This splits blocks such as the many films of one studio.
3. Variants with up to ``max_edits`` characters deleted (Bocek et al., 2007). This splits blocks
   such as the numbered episodes of one series.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import lookup_join, repartition_for_fanout
from cinelake.scratch import materialize

SIGNATURE_SKEW_THRESHOLD = 200


def join_within_edits(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_cols: tuple[str, str],
    max_edits: int,
    skew_threshold: int = SIGNATURE_SKEW_THRESHOLD,
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` and an edit ``distance`` of at most ``max_edits``.

    ``text_cols`` names the left and right text columns. A signature is hot if more than
    ``skew_threshold`` right rows share it.
    """
    left_text, right_text = text_cols
    join_keys, candidates = [*keys, "_signature"], []
    for add_signatures in (_add_constant_signature, _add_segment_signatures):
        left_sigs = add_signatures(left, left_text, max_edits, edited=True)
        right_sigs = add_signatures(right, right_text, max_edits, edited=False)
        block_sizes = right_sigs.groupBy(*join_keys).count()
        hot_sigs = materialize(
            block_sizes.filter(F.col("count") > skew_threshold).drop("count")
        )
        if hot_sigs.isEmpty():
            break
        unskewed_right = lookup_join(right_sigs, hot_sigs, join_keys, "left_anti")
        candidates.append(lookup_join(left_sigs, unskewed_right, join_keys))
        left, right = (
            _filter_hot_signatures(hot_sigs, side, join_keys)
            for side in (left_sigs, right_sigs)
        )
    else:
        left_sigs = _add_deletion_signatures(left, left_text, max_edits)
        right_sigs = _add_deletion_signatures(right, right_text, max_edits)
    return (
        reduce(
            DataFrame.unionByName,
            candidates,
            lookup_join(left_sigs, right_sigs, join_keys),
        )
        .drop("_signature")
        .withColumn("distance", F.levenshtein(left_text, right_text, max_edits))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _filter_hot_signatures(
    hot_sigs: DataFrame, signature_rows: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the rows with a hot signature, deduplicated and repartitioned for the next stage."""
    rows = materialize(
        lookup_join(signature_rows, hot_sigs, join_keys).drop("_signature").distinct()
    )
    return repartition_for_fanout(rows, *rows.columns)


def _add_constant_signature(
    rows: DataFrame, text: str, max_edits: int, edited: bool
) -> DataFrame:
    return rows.withColumn("_signature", F.lit(0))


def _add_segment_signatures(
    rows: DataFrame, text: str, max_edits: int, edited: bool
) -> DataFrame:
    """Emit a signature row per segment pair, including shifted alignments if ``edited`` is set."""
    num_segments = max_edits + 2
    alignments = json.dumps(
        list(_segment_alignments(num_segments, max_edits if edited else 0))
    )
    first, second, first_shift, second_shift, length_delta = (
        F.col("_layout")[i] for i in range(5)
    )
    original_length = F.length(text) - length_delta

    def extract_segment(index: Column, shift: Column) -> Column:
        start, end = (
            (original_length * i / num_segments).cast("int") for i in (index, index + 1)
        )
        return F.substring(text, start + shift + 1, end - start)

    intact_segments = extract_segment(first, first_shift), extract_segment(
        second, second_shift
    )
    return (
        rows.withColumn(
            "_layout", F.explode(F.from_json(F.lit(alignments), "array<array<int>>"))
        )
        .withColumn(
            "_signature", F.xxhash64(original_length, first, second, *intact_segments)
        )
        .drop("_layout")
    )


def _segment_alignments(
    num_segments: int, max_edits: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield each alignment as two intact segment indices, their shifts and the text's length change."""
    shifts = range(-max_edits, max_edits + 1)
    for first, second in combinations(range(num_segments), 2):
        gaps = (first, second - first - 1, num_segments - 1 - second)
        for before, between, after in product(
            *(shifts if gap else [0] for gap in gaps)
        ):
            if abs(before) + abs(between) + abs(after) <= max_edits:
                yield first, second, before, before + between, before + between + after


def _add_deletion_signatures(rows: DataFrame, text: str, max_edits: int) -> DataFrame:
    """Emit a signature row for each way of deleting up to ``max_edits`` characters.

    Deletions are applied left to right; deleting past the end of the text is a no-op.
    """
    variants = rows.withColumns({"_rest": F.col(text), "_at": F.lit(1)})
    for _ in range(max_edits):
        positions = F.explode(F.sequence("_at", F.length("_rest") + 1))
        after_deletion = F.overlay("_rest", F.lit(""), "_at", 1)
        variants = variants.withColumn("_at", positions).withColumn(
            "_rest", after_deletion
        )
    return variants.select(*rows.columns, F.xxhash64("_rest").alias("_signature"))
