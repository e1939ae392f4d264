"""Exact all-pairs cosine similarity search over texts, using prefix filtering to prune candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup, join_on_signature, lookup_join
from cinelake.scratch import materialize, materialize_with_count

FREQUENT_WORD_THRESHOLD = 16
# Tolerance for bound comparisons, so that floating-point error never prunes a valid pair.
_EPSILON = 1e-9


def find_similar_texts(
    texts: DataFrame, threshold: float, skew_threshold: int = FREQUENT_WORD_THRESHOLD
) -> DataFrame:
    """Return the pairs ``id`` < ``other_id`` whose ``similarity`` is at least ``threshold``.

    ``texts`` has a unique ``id`` and an array of distinct ``words``. The score is the cosine
    similarity of vectors weighted by log inverse document frequency (IDF).

    Uses prefix filtering (Bayardo et al., 2007). With words ordered from rare to common, the dot
    product of two texts is bounded by the sum of squared weights from their first shared word on.
    Each text is therefore indexed only by its prefix, so common words generate no candidates. A
    word that indexes more than ``skew_threshold`` texts is subdivided by the second shared word.
    """
    terms = materialize(_compute_term_weights(texts))
    candidates = _generate_candidate_pairs(terms, threshold - _EPSILON, skew_threshold)
    vectors = terms.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "mass"))).alias("masses"),
        F.first("norm").alias("norm"),
    )
    dot_product = F.aggregate(
        F.array_intersect(F.map_keys("masses"), F.map_keys("other_masses")),
        F.lit(0.0),
        lambda acc, word: acc + F.col("masses")[word],
    )
    other_vectors = vectors.toDF("other_id", "other_masses", "other_norm")
    return (
        lookup_join(
            lookup_join(candidates, vectors, ["id"]), other_vectors, ["other_id"]
        )
        .withColumn("similarity", dot_product / F.col("norm") / F.col("other_norm"))
        .filter(F.col("similarity") >= threshold)
        .select("id", "other_id", "similarity")
    )


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Compute the squared IDF (``mass``), order (``place``) and suffix sum (``rest``) per text and word."""
    texts, num_texts = materialize_with_count(texts)
    terms = texts.select("id", F.explode("words").alias("word"))
    weights = (
        terms.groupBy("word")
        .count()
        .filter(F.col("count") < num_texts)
        .withColumn("mass", F.log(num_texts / F.col("count")) ** 2)
    )
    text_window = Window.partitionBy("id")
    frequency_window = text_window.orderBy(F.desc("count"), "word")
    return counted_lookup(terms, weights, ["word"]).select(
        "id",
        "word",
        "mass",
        (-F.row_number().over(frequency_window)).alias("place"),
        F.sum("mass").over(frequency_window).alias("rest"),
        F.sqrt(F.sum("mass").over(text_window)).alias("norm"),
    )


def _generate_candidate_pairs(
    terms: DataFrame, threshold: float, skew_threshold: int
) -> DataFrame:
    """Return pairs that share a signature and whose similarity upper bound meets ``threshold``."""
    signatures = _build_signatures(terms, threshold, skew_threshold).withColumn(
        "size", F.struct("norm", "id")
    )
    # The text with the smaller norm must share a larger fraction of its weight. This prunes pairs
    # whose only overlap is boilerplate that makes up too little of either text.
    can_be_smaller = F.col("reach") >= threshold * F.col("norm") ** 2
    min_dot_product = threshold * F.col("a.norm") * F.col("b.norm")
    return (
        join_on_signature(signatures, "signature", "size", can_be_smaller)
        .filter(F.least("a.reach", "b.reach") >= min_dot_product)
        .select(
            F.least("a.id", "b.id").alias("id"),
            F.greatest("a.id", "b.id").alias("other_id"),
        )
        .distinct()
    )


def _build_signatures(
    terms: DataFrame, threshold: float, skew_threshold: int
) -> DataFrame:
    """Build each text's signatures with ``reach``, the dot product upper bound for their matches."""
    min_dot_product = (threshold * F.col("norm")) ** 2

    def select_signatures(
        rows: DataFrame, upper_bound: Column, *word_cols: str
    ) -> DataFrame:
        signature = F.xxhash64(*word_cols).alias("signature")
        return rows.filter(upper_bound >= min_dot_product).select(
            signature, "id", "norm", upper_bound.alias("reach")
        )

    prefix_terms = terms.filter(F.col("rest") >= min_dot_product)
    frequent_words = (
        prefix_terms.groupBy("word")
        .agg((F.count("*") > skew_threshold).alias("crowded"))
        .filter("crowded")
    )
    prefix_terms = counted_lookup(prefix_terms, frequent_words, ["word"], "left")
    # A frequent word keeps its single-word signature only if it could meet the threshold by itself.
    single_word_bound = F.when(F.col("crowded"), F.col("mass")).otherwise(F.col("rest"))
    second_terms = terms.select("id", "word", "place", "rest").toDF(
        "id", "word2", "place2", "rest2"
    )
    word_pairs = (
        prefix_terms.filter("crowded")
        .join(second_terms, "id")
        .filter(F.col("place2") > F.col("place"))
    )
    return materialize(
        select_signatures(prefix_terms, single_word_bound, "word").unionByName(
            select_signatures(
                word_pairs, F.col("mass") + F.col("rest2"), "word", "word2"
            )
        )
    )
