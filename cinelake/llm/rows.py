"""Fold assignment and deduplication helpers that identify rows by id and hash, not full text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup, salted_lookup_join
from cinelake.operators.sequences import number_rows
from cinelake.scratch import materialize

# Ids may be null or duplicated, so documents are keyed by id and a hash of their exact text.
IDENTITY_COLUMNS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return the xxHash64 of the ``text`` column, aliased as ``text_hash``."""
    return F.xxhash64("text").alias("text_hash")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def number_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Add ``occurrence``, a 1-based row number within each ``key``, for groups of any size.

    Rows are ordered by a hash of all columns, so the result is deterministic for any partitioning.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    numbered = number_rows(
        df.withColumn("_content", row_hash), [key], ["_content"], "occurrence"
    )
    return numbered.drop("_content")


def mark_canonical_rows(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``group_size``, ``first_id`` (the group's lowest id) and the ``kept`` flag.

    ``kept`` is true for exactly one row per group, which has the lowest id. ``df`` must contain
    ``IDENTITY_COLUMNS``. Groups are partially aggregated before the shuffle and joined back with a
    salted join, so they can be arbitrarily large.
    """
    df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unknown"), *IDENTITY_COLUMNS, "_serial"
    )
    groups = df.groupBy(*group_keys).agg(
        F.count("*").alias("group_size"),
        F.min("doc_id").alias("first_id"),
        F.min(sort_key)["_serial"].alias("_keeper"),
    )
    joined = salted_lookup_join(df, groups, group_keys)
    is_canonical = F.col("_serial") == F.col("_keeper")
    return joined.withColumn("kept", is_canonical).drop("_serial", "_keeper")


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``keep_flags``, with all their columns.

    The lookup table contains only documents with at least one dropped row. When such a document
    also has a kept row, its rows (same id and text) are deduplicated to one.
    """
    drop_keys = materialize(
        keep_flags.groupBy(*IDENTITY_COLUMNS)
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    keyed = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    retained = counted_lookup(
        keyed, drop_keys.select(*IDENTITY_COLUMNS), IDENTITY_COLUMNS, "left_anti"
    ).select("row")
    dup_keys = drop_keys.filter("one_stays").select(*IDENTITY_COLUMNS)
    if not dup_keys.isEmpty():
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = (
            counted_lookup(keyed, dup_keys, IDENTITY_COLUMNS, "left_semi")
            .groupBy(*IDENTITY_COLUMNS)
            .agg(first_row)
        )
        retained = retained.union(deduped.select("row"))
    return retained.select("row.*")
