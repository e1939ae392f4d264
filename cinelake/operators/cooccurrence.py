"""Compute the exact top co-occurring items for each item, without capping basket sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup, join_on_signature, lookup_join
from cinelake.operators.ranking import top_per_group
from cinelake.scratch import materialize

LARGE_BASKET_SIZE = 500


def get_top_cooccurrences(
    entries: DataFrame,
    count: int,
    min_shared: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return the top ``count`` co-occurring items per ``item``, ranked by ``shared`` basket count.

    ``entries`` has the columns ``basket`` and ``item``. The result holds the co-occurring item in
    ``other``, its rank in ``place`` (ties go to the lowest ``other``), and the basket counts of
    both items in ``baskets`` and ``other_baskets``.

    Large baskets, such as those of bots, are never expanded into item pairs, however many there
    are. Items in the same set of large baskets form an equivalence class, and only classes are
    paired. Items in a class differ only in tie-break order, so a pair that co-occurs only in large
    baskets can reach the top results only if it includes one of the first few items of a class.
    """
    entries = materialize(entries.select("basket", "item").distinct())
    is_large = (F.count("*") > large_basket_size).alias("giant")
    large_baskets = entries.groupBy("basket").agg(is_large).filter("giant")
    entries = counted_lookup(entries, large_baskets, ["basket"], "left").fillna(
        False, ["giant"]
    )
    items = materialize(
        _assign_item_classes(entries).filter(F.col("baskets") >= min_shared)
    )
    entries = counted_lookup(entries, items.drop("giants"), ["item"])
    overlaps = materialize(_count_class_overlaps(entries.filter("giant"), items))

    small_basket_pairs = _count_cooccurrences(
        entries.filter(~F.col("giant")).drop("giant"), "item"
    )
    pairs = _add_large_basket_counts(small_basket_pairs, overlaps)
    qualifying_overlaps = overlaps.filter(F.col("giants") >= min_shared)
    if not qualifying_overlaps.isEmpty():
        pairs = pairs.unionByName(
            _top_large_basket_pairs(items, qualifying_overlaps, count)
        )
        pairs = pairs.groupBy("item", "baskets", "other", "other_baskets").agg(
            F.max("shared").alias("shared")
        )
    pairs = pairs.filter(F.col("shared") >= min_shared)
    return top_per_group(pairs, ["item"], [F.desc("shared"), "other"], count)


def _assign_item_classes(entries: DataFrame) -> DataFrame:
    """Count each item's total and large baskets; ``class`` is a 128-bit hash of its large-basket set."""
    hash_halves = [
        F.bit_xor(F.when(F.col("giant"), F.xxhash64(F.lit(half), "basket"))).alias(half)
        for half in ("high", "low")
    ]
    return entries.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.count_if("giant").alias("giants"),
        F.struct(*hash_halves).alias("class"),
    )


def _count_cooccurrences(members: DataFrame, name: str) -> DataFrame:
    """Count shared baskets per pair of distinct members (``own``, ``other``), in both directions."""
    directed_pairs = [
        F.struct(F.col(left).alias("own"), F.col(right).alias("other"))
        for left, right in (("a", "b"), ("b", "a"))
    ]
    pair_counts = join_on_signature(members, "basket", name).groupBy("a", "b").count()
    return pair_counts.select(F.inline(F.array(*directed_pairs)), "count")


def _count_class_overlaps(
    large_basket_entries: DataFrame, items: DataFrame
) -> DataFrame:
    """Count the large baskets shared by each ``class`` and ``other_class``, including self-pairs."""
    intra_class = items.filter(F.col("giants") > 0).select("class", "class", "giants")
    inter_class = _count_cooccurrences(
        materialize(large_basket_entries.select("basket", "class").distinct()), "class"
    )
    intra_class = intra_class.toDF("class", "other_class", "giants").distinct()
    return intra_class.union(inter_class.select("own.class", "other.class", "count"))


def _add_large_basket_counts(
    small_basket_pairs: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Add large-basket overlaps to the small-basket pair counts to get the ``shared`` total."""
    pairs_with_classes = small_basket_pairs.select(
        "*", "own.class", F.col("other.class").alias("other_class")
    )
    return counted_lookup(
        pairs_with_classes, overlaps, ["class", "other_class"], "left"
    ).select(
        "own.item",
        "own.baskets",
        F.col("other.item").alias("other"),
        F.col("other.baskets").alias("other_baskets"),
        (F.col("count") + F.zeroifnull("giants")).alias("shared"),
    )


def _top_large_basket_pairs(
    items: DataFrame, overlaps: DataFrame, count: int
) -> DataFrame:
    """Return each item's top co-occurring items, counting large baskets only."""
    large_basket_items = items.filter(F.col("giants") > 0).drop("giants")
    # Keep one extra candidate, because an item may be paired with itself.
    top_items = top_per_group(large_basket_items, ["class"], ["item"], count + 1).drop(
        "place"
    )
    top_items = top_items.toDF("other", "other_baskets", "other_class")
    candidates = lookup_join(
        overlaps.withColumnRenamed("giants", "shared"), top_items, ["other_class"]
    )
    top_candidates = top_per_group(
        candidates, ["class"], [F.desc("shared"), "other"], count + 1
    )
    pairs = counted_lookup(
        large_basket_items, top_candidates.drop("place", "other_class"), ["class"]
    )
    return pairs.filter("item != other").drop("class")
