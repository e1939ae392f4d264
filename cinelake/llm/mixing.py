"""Mix sources to target weights by Pareto order sampling (Rosén, 1997) with the DataFrame API.

If a source's target is 2.3 times its size, every document is included twice and the remaining 0.3
is sampled. Each document has a uniform draw ``u`` and an inclusion probability ``p``. The sample
consists of the documents with the lowest rank ``odds(u) / odds(p)``. Its size is fixed in advance,
which avoids the variance around the targets that Bernoulli sampling would introduce.

Sizes and ranks are range-partitioned, so a source of any size is spread across all tasks. This
yields one rank cutoff per source, which is applied to the documents without shuffling them. Text is
only shuffled for rows with duplicate id and text, which must be numbered to get independent draws.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.rows import number_duplicates
from cinelake.llm.text import word_count
from cinelake.operators.joins import counted_lookup, lookup_join
from cinelake.operators.sequences import running_total
from cinelake.scratch import materialize

# Word count at which the length preference reaches half of its maximum.
_HALF_PREFERENCE_WORDS = 256
# Preferences are quantized to integers so that their sums do not depend on summation order.
_PREFERENCE_STEPS = 1024


def mix_sources(
    docs_df: DataFrame,
    weights_df: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    length_tilt: float = 0.5,
    sample_unit: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``inclusion``, ``copies`` and ``taken`` columns.

    A budget of ``share`` times the total word count is allocated to sources by ``weights_df``
    (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source size, and
    the excess is redistributed by weight. A document is used ``copies`` times, contributing
    ``taken`` words. ``inclusion`` is the probability of sampling one extra copy. ``length_tilt``,
    from 0 (uniform) to 1, controls how much that probability increases with document length.

    With ``sample_unit="words"``, the sample is within half a document of the target. With
    ``"documents"``, the document count is the sum of the inclusion probabilities, and the target is
    met only in expectation.

    A null source is treated as a regular source. Sources without a positive weight and documents
    with no words get zero copies. Draws depend only on ``seed``, id and text, so reruns are
    deterministic. Duplicate rows get independent draws. Other columns are passed through.
    """
    if share < 0 or max_repeats < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "need share >= 0, max_repeats >= 1 and length_tilt from 0 to 1"
        )
    amount = {"words": F.col("size"), "documents": F.lit(1)}[sample_unit]
    wide_df = docs_df.select(
        F.struct("*").alias("row"),
        "source",
        word_count("text").alias("size"),
        _hash_to_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    wide_df, narrow_df = _break_ties(wide_df, materialize(wide_df.drop("row")))
    sources_df = _allocate_targets(
        _source_totals(narrow_df, weights_df, amount), share, max_repeats
    )
    inclusion = _inclusion_probability(_length_preference(), length_tilt)
    rank = F.try_divide(_odds(F.col("draw")) * (1 - inclusion), inclusion)
    # Probabilities are linear in the preference, so their sum follows from the mean preference.
    sample_size = F.col("source_amount") * _inclusion_probability(
        F.col("amount_preference"), length_tilt
    )

    ranked_df = counted_lookup(
        narrow_df.filter(F.col("size") > 0), sources_df, ["source"]
    ).select(
        "source",
        rank.alias("rank"),
        amount.alias("amount"),
        sample_size.alias("sample_size"),
    )
    plan_df = lookup_join(sources_df, _rank_cutoffs(ranked_df), ["source"], "left")
    extra_copy = F.coalesce(rank <= F.col("cutoff"), F.lit(False)).cast("int")
    copies = F.when(F.col("size") > 0, F.floor("rate") + extra_copy).otherwise(0)
    new_cols = {
        "size": F.col("size"),
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "inclusion": F.when(F.col("size") > 0, inclusion).otherwise(0.0),
        "copies": copies.cast("int"),
        "taken": copies * F.col("size"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs_df.columns
        if name.lower() not in new_cols
    ]
    return counted_lookup(wide_df, plan_df, ["source"]).select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`mix_sources` into one row per ``copy``, numbered from 1."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mixed_df.withColumn("copy", F.explode(copy_numbers))


def _hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2.0**52


def _break_ties(
    wide_df: DataFrame, narrow_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate ``draw`` values in both ``wide_df`` and its projection ``narrow_df``."""
    ties_df = materialize(
        narrow_df.groupBy("draw").count().filter(F.col("count") > 1).select("draw")
    )
    if ties_df.isEmpty():
        return wide_df, narrow_df
    numbered_df = number_duplicates(
        counted_lookup(wide_df, ties_df, ["draw"], "left_semi"), "draw"
    )
    rehashed_df = numbered_df.withColumn("draw", _hash_to_uniform("draw", "occurrence"))
    wide_df, narrow_df = (
        counted_lookup(df, ties_df, ["draw"], "left_anti").union(
            rehashed_df.select(df.columns)
        )
        for df in (wide_df, narrow_df)
    )
    return wide_df, materialize(narrow_df)


def _odds(probability: Column) -> Column:
    return probability / (1 - probability)


def _length_preference() -> Column:
    return F.floor(
        _PREFERENCE_STEPS * F.col("size") / (F.col("size") + _HALF_PREFERENCE_WORDS)
    )


def _inclusion_probability(preference: Column, length_tilt: float) -> Column:
    """Adjust the fractional part of ``rate`` for length, preserving the expected word count."""
    fraction = F.col("rate") % 1
    deviation = (preference - F.col("word_preference")) / _PREFERENCE_STEPS
    return fraction + length_tilt * F.least(fraction, 1 - fraction) * deviation


def _source_totals(
    narrow_df: DataFrame, weights_df: DataFrame, amount: Column
) -> DataFrame:
    def mean_preference(weight: Column) -> Column:
        return F.try_divide(F.sum(weight * _length_preference()), F.sum(weight))

    amount = F.when(F.col("size") > 0, amount)
    totals_df = narrow_df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(amount).alias("source_amount"),
        mean_preference(F.col("size")).alias("word_preference"),
        mean_preference(amount).alias("amount_preference"),
    )
    weights_df = weights_df.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    return materialize(
        lookup_join(totals_df, weights_df, ["source"], "left").withColumn(
            "weight", weight
        )
    )


def _allocate_targets(
    sources_df: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate words by water-filling until the budget is spent or every source is capped."""
    cap = F.col("source_size") * max_repeats
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            target = F.least(F.col("weight") * words_per_weight, cap.cast("double"))
            rate = F.try_divide(target, "source_size")
            return sources_df.withColumns({"target": target, "rate": rate})
        words_per_weight = max(
            words_per_weight, (share * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _rank_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Return, per source, the rank at which the running total is closest to the sample size."""
    cumulative_df = running_total(
        ranked_df.dropna(subset="rank"), ["source"], ["rank"], "amount"
    )
    in_sample = F.col("running") - F.col("amount") / 2 < F.col("sample_size")
    return (
        cumulative_df.filter(in_sample)
        .groupBy("source")
        .agg(F.max("rank").alias("cutoff"))
    )
