"""Partition documents with a k-d tree into size-balanced shards of similar documents.

Each node is split on its widest dimension at the byte-weighted median until the leaves reach the
target size. Each shard then covers a bounding box in metadata space, which enables data skipping.
All nodes in a level are split with a single range-partitioned sort of the metadata. The medians
are exact, and no text is shuffled until the shards are written.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cinelake.llm.rows import number_duplicates
from cinelake.llm.text import null_to_empty
from cinelake.operators.sequences import number_rows, running_total
from cinelake.scratch import broadcast_if_small, materialize

# Groups of duplicate texts larger than this fraction of a shard may be split to limit skew.
_MAX_GROUP_FRACTION = 0.1
# Coordinates are clamped to this magnitude so that their differences cannot overflow.
_MAX_COORDINATE = 1e300


@dataclass(frozen=True)
class ShardTree:
    """A fitted k-d tree. Each node is identified by its first ``shard`` and ``leaves`` count."""

    dimensions: Sequence[Column | str]
    shards: int
    heavy_texts: DataFrame
    heavy_rows: DataFrame
    levels: Sequence[DataFrame]

    def route(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """Return each document's ``columns`` and assigned ``shard``. Supports unseen documents."""
        points = _build_points(docs, self.dimensions, F.struct(*columns).alias("row"))
        points = _salt_skewed_rows(
            _assign_to_root(points, self.heavy_texts, self.shards), self.heavy_rows
        )
        for splits in self.levels:
            points = _assign_to_children(points, splits)
        return points.select("row.*", "shard")


def document_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def fit_shard_tree(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> ShardTree:
    """Fit a k-d tree with either about ``target_bytes`` per leaf or exactly ``shards`` leaves.

    A node with an odd leaf count is split in proportion to its children's leaf counts rather than
    at the median. A dimension's width is its range in the node divided by its range in the corpus;
    ties go to the first dimension. Null and NaN are treated as 0; non-numeric values are hashed.

    Ties within a dimension are broken by text hash, so one value may span many shards. Duplicate
    texts with identical metadata are co-located unless they exceed a tenth of a shard. Larger
    groups are split by id, and a single id above that threshold is split by row. Shard sizes
    deviate from the mean by less than the largest unsplit group. Shards may be empty if there are
    few groups.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    points = materialize(
        _build_points(docs, dimensions, document_bytes().alias("size"))
    )
    axes = [F.col("place")[axis] for axis in range(len(dimensions))]
    ranges = [F.max(axis) - F.min(axis) for axis in axes]
    total_bytes, *corpus_ranges = points.agg(
        F.coalesce(F.sum("size"), F.lit(0)), *ranges
    ).first()
    widths = F.array(
        *(
            node_range / (corpus_range or 1.0)
            for node_range, corpus_range in zip(ranges, corpus_ranges)
        )
    )
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    is_skewed = (F.count("*") > 1) & (
        F.sum("size") > _MAX_GROUP_FRACTION * total_bytes / shards
    )
    skewed_texts = _find_skewed_keys(points, "text_hash", is_skewed)
    skewed_points = points.join(skewed_texts, "text_hash", "left_semi")
    skewed_rows = _find_skewed_keys(
        skewed_points.withColumn("tie", _row_hash()), "tie", is_skewed
    )
    points = _salt_skewed_rows(
        _assign_to_root(points, skewed_texts, shards), skewed_rows
    )
    levels = []
    for _ in range((shards - 1).bit_length()):
        points = materialize(points)
        levels.append(broadcast_if_small(_compute_median_splits(points, widths)))
        points = _assign_to_children(points, levels[-1])
    return ShardTree(dimensions, shards, skewed_texts, skewed_rows, levels)


def assign_slots(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are zero-based positions within a shard, ordered by id. Duplicate rows get separate slots,
    and null text has the checksum of an empty string.
    """
    size = document_bytes().alias("size")
    checksum = _text_checksum().alias("text_crc32")
    routed = materialize(tree.route(docs, "doc_id", size, checksum))
    numbered = number_rows(
        routed, ["shard"], [F.asc_nulls_last("doc_id"), "text_crc32"], "slot"
    )
    return numbered.withColumn("slot", F.col("slot") - 1)


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write one Parquet file per shard, in slot order. ``output_dir`` must not already exist."""
    routed = tree.route(
        docs, *(docs[f"`{name}`"] for name in docs.drop("shard").columns)
    )
    sorted_docs = routed.repartitionById(tree.shards, "shard").sortWithinPartitions(
        "shard", F.asc_nulls_last("doc_id"), _text_checksum()
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _text_checksum() -> Column:
    return F.crc32(null_to_empty("text"))


def _build_points(
    docs: DataFrame, dimensions: Sequence[Column | str], payload: Column
) -> DataFrame:
    def to_coordinate(dimension: Column | str) -> Column:
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.hash(value)
        filled = F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.least(
            F.greatest(filled, F.lit(-_MAX_COORDINATE)), F.lit(_MAX_COORDINATE)
        )

    coordinates = F.array(*map(to_coordinate, dimensions)).alias("place")
    return docs.select(
        "doc_id",
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
        coordinates,
        payload,
    )


def _find_skewed_keys(points: DataFrame, key: str, is_skewed: Column) -> DataFrame:
    return broadcast_if_small(
        points.groupBy(key).agg(is_skewed.alias("heavy")).filter("heavy")
    )


def _row_hash() -> Column:
    return F.xxhash64("text_hash", "doc_id")


def _assign_to_root(
    points: DataFrame, skewed_texts: DataFrame, shards: int
) -> DataFrame:
    tiebreaker = F.when(F.col("heavy"), _row_hash()).otherwise(F.col("text_hash"))
    # Always 0. A literal would leave Spark without an equi-join key for the root split.
    root = (F.col("text_hash") % 1).cast("int")
    return (
        points.join(skewed_texts, "text_hash", "left")
        .withColumns({"tie": tiebreaker, "shard": root, "leaves": F.lit(shards)})
        .drop("doc_id", "text_hash", "heavy")
    )


def _salt_skewed_rows(points: DataFrame, skewed_rows: DataFrame) -> DataFrame:
    """Salt ``tie`` for each duplicate of a skewed row so that they can be split across shards."""
    if skewed_rows.isEmpty():
        return points
    numbered = number_duplicates(points.join(skewed_rows, "tie", "left_semi"), "tie")
    salted = numbered.withColumn("tie", F.xxhash64("tie", "occurrence")).drop(
        "occurrence"
    )
    return points.join(skewed_rows, "tie", "left_anti").unionByName(salted)


def _left_leaf_count() -> Column:
    return F.shiftright("leaves", 1)


def _split_axis_value() -> Column:
    return F.col("place")[F.zeroifnull("axis")].alias("value")


def _compute_median_splits(points: DataFrame, widths: Column) -> DataFrame:
    """Return each internal node's widest ``axis`` and ``cut``, the last point in its left child."""
    internal_points = points.filter(F.col("leaves") > 1)
    widest_axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    split_axes = broadcast_if_small(
        internal_points.groupBy("shard").agg(widest_axis.alias("axis"))
    )
    group_sizes = (
        internal_points.join(split_axes, "shard")
        .groupBy("shard", "leaves", "axis", _split_axis_value(), "tie")
        .agg(F.sum("size").alias("size"))
    )
    left_bytes = F.col("total") / F.col("leaves") * _left_leaf_count()
    return (
        running_total(group_sizes, ["shard"], ["value", "tie"], "size")
        .filter(F.col("running") - F.col("size") / 2 <= left_bytes)
        .groupBy("shard", "axis")
        .agg(F.max(F.struct("value", "tie")).alias("cut"))
    )


def _assign_to_children(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to a child node.

    Points already in a leaf are unchanged, since a leaf has no split and a left leaf count of 0.
    """
    is_left = F.struct(_split_axis_value(), "tie") <= F.col("cut")
    child_columns = {
        "shard": F.when(is_left, F.col("shard")).otherwise(
            F.col("shard") + _left_leaf_count()
        ),
        "leaves": F.when(is_left, _left_leaf_count()).otherwise(
            F.col("leaves") - _left_leaf_count()
        ),
    }
    return (
        points.join(splits, "shard", "left")
        .withColumns(child_columns)
        .drop("axis", "cut")
    )
