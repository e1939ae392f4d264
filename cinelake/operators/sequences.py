"""Row numbers, running totals and lag/lead lookups for groups that are too large for one task.

A window function sends each group to a single task. These operators split groups into consecutive
ranges, process the ranges in parallel, and carry one summary row per range forward to the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.clock import seconds_between, time_bucket
from cinelake.operators.joins import lookup_join
from cinelake.scratch import broadcast_if_small, materialize


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number per group, sorted by ``order_by``."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    range_stats = sorted_df.groupBy(*keys, "_range").agg(
        F.count("*").alias("_weight"), F.min("_serial").alias("_first")
    )
    offset = _range_weight_offset(keys) - F.col("_first") + 1
    offsets = broadcast_if_small(
        range_stats.select(*keys, "_range", offset.alias("_shift"))
    )
    return lookup_join(sorted_df, offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
) -> DataFrame:
    """Add ``running``, the group's inclusive cumulative sum of ``weight_col``, and ``total``."""
    sorted_df = _range_partition_and_sort(df, keys, order_by)
    range_totals = sorted_df.groupBy(*keys, "_range").agg(
        F.sum(weight_col).alias("_weight")
    )
    offsets = range_totals.select(
        *keys,
        "_range",
        _range_weight_offset(keys).alias("_before"),
        F.sum("_weight").over(Window.partitionBy(*keys)).alias("total"),
    )
    local_sum = F.sum(weight_col).over(
        Window.partitionBy(*keys, "_range").orderBy("_serial")
    )
    return lookup_join(sorted_df, offsets, [*keys, "_range"]).select(
        *df.columns, (F.col("_before") + local_sum).alias("running"), "total"
    )


def with_previous_row(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row, or null if none."""
    sorted_df = _range_partition_and_sort(df, [key], order_by)
    values = F.struct(*columns)
    last_row = F.max_by(F.struct(key, values.alias("values")), "_serial").alias("_last")
    # One row per range, so the row count is bounded by the number of sort partitions.
    boundaries = sorted_df.groupBy("_range").agg(last_row)
    carryover = boundaries.withColumn(
        "_last", F.lag("_last").over(Window.orderBy("_range"))
    )
    local_lag = F.lag(values).over(Window.partitionBy(key, "_range").orderBy("_serial"))
    boundary_lag = F.when(
        F.col("_last")[key].eqNullSafe(F.col(key)), F.col("_last.values")
    )
    return sorted_df.join(F.broadcast(carryover), "_range").select(
        *df.columns, F.coalesce(local_lag, boundary_lag).alias("previous")
    )


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the key's last preceding non-null value, like an as-of join."""
    sorted_df = _range_partition_and_sort(df, [key], order_by)
    last_in_range = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col("_serial"))
    )
    last_non_null = F.last(column, ignorenulls=True)
    preceding = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = sorted_df.groupBy(key, "_range").agg(last_in_range.alias(column))
    carryover = carryover.select(
        key, "_range", last_non_null.over(preceding).alias("_carried")
    )
    # Only a range's first key can have earlier rows, so at most one row per range is broadcast.
    carryover = F.broadcast(carryover.dropna(subset="_carried"))
    local_fill = last_non_null.over(
        Window.partitionBy(key, "_range").orderBy("_serial")
    )
    joined = lookup_join(sorted_df, carryover, [key, "_range"], "left")
    return joined.withColumn(column, F.coalesce(local_fill, "_carried")).select(
        *df.columns
    )


def with_next_within(
    left: DataFrame, right: DataFrame, key: str, time_col: str, tolerance_s: int
) -> DataFrame:
    """Add ``partner``, the key's earliest ``right`` row from 0 to ``tolerance_s`` seconds later.

    This is a forward as-of join, with ties on ``time_col`` broken by the other ``right`` columns.
    To avoid a range join, the distinct timestamps of both sides are sorted within buckets of
    ``tolerance_s`` seconds, and each takes the next ``right`` row in its bucket. ``right`` rows
    are also replicated into the previous bucket to cover matches across a bucket boundary.
    """
    value_cols = [name for name in right.columns if name not in (key, time_col)]
    bucket = time_bucket(time_col, tolerance_s)
    both_buckets = F.explode(F.array(bucket, bucket - 1))
    candidates = right.select(
        key, both_buckets, time_col, F.struct(time_col, *value_cols)
    )
    timeline = (
        left.select(key, bucket.alias("_slot"), time_col, F.lit(None).alias("partner"))
        .union(candidates)
        .groupBy(key, "_slot", time_col)
        .agg(F.min("partner").alias("partner"))
    )
    lookahead_window = Window.partitionBy(key, "_slot").orderBy(F.desc(time_col))
    within_tolerance = (
        seconds_between(time_col, F.col("partner")[time_col]) <= tolerance_s
    )
    matched = timeline.withColumn("partner", F.min("partner").over(lookahead_window))
    matched = matched.filter((F.col("_slot") == bucket) & within_tolerance).drop(
        "_slot"
    )
    return lookup_join(left, matched, [key, time_col], "left")


def with_session_start(df: DataFrame, key: str, time_col: str, gap_s: int) -> DataFrame:
    """Add ``session_start`` per key, starting a new session after a gap of over ``gap_s`` seconds.

    Such a gap cannot occur within a ``gap_s``-second bucket, so buckets are sessionized, not rows.
    """
    bucketed = df.withColumn("_slot", time_bucket(time_col, gap_s))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    same_session = seconds_between(F.lag("last").over(window), "first") <= gap_s
    starts = buckets.withColumn(
        "start", F.when(same_session, None).otherwise(F.col("first"))
    )
    starts = starts.select(
        key, "_slot", F.max("start").over(window).alias("session_start")
    )
    return bucketed.join(starts, [key, "_slot"]).drop("_slot")


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding a partition id (``_range``) and a row id (``_serial``).

    The input partition id breaks ties, so large runs of equal rows are also split. Range boundaries
    are sampled, so the result is materialized to keep them consistent for all consumers.
    """
    sorted_df = (
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_range")
        .sortWithinPartitions(*keys, *order_by)
    )
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(position_cols))


def _range_weight_offset(keys: Sequence[str]) -> Column:
    return F.sum("_weight").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "_weight"
    )
