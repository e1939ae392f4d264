"""Approximate profiling of crawl data using fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.calendar import trailing_days_window
from cinelake.plans.cleaning import parse_measures

# 2 ** 14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
LOG_BUCKETS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# Number of intermediate groups in the two-stage merge of per-partition sketches.
MERGE_GROUPS = 512


def distinct_movies(crawl_rows: DataFrame) -> DataFrame:
    """Estimate distinct movie counts per crawl, over a trailing seven-day window, and to date."""
    daily_sketches = crawl_rows.groupBy("crawl_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("id", LOG_BUCKETS).alias("sketch"),
    )
    merged = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "crawl_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("movies_day"),
        F.hll_sketch_estimate(merged.over(trailing_days_window("crawl_date", 7))).alias(
            "movies_7d"
        ),
        F.hll_sketch_estimate(merged.over(Window.orderBy("crawl_date"))).alias(
            "movies_to_date"
        ),
    )


def numeric_profile(crawl_rows: DataFrame) -> DataFrame:
    """Return per-crawl count, min, max and approximate percentiles of score, budget and revenue."""
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        crawl_rows.withColumns(parse_measures())
        .unpivot(
            "crawl_date", ["score", "budget_usd", "revenue_usd"], "measure", "value"
        )
        .groupBy("crawl_date", "measure")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
        .filter(F.col("n") > 0)
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.005
) -> DataFrame:
    """Estimate counts of values in ``columns`` with a relative frequency of at least ``support``.

    The frequency error is less than ``support / 4``, so all qualifying values are reported and
    none below ``support / 2`` are. Sketches store hashes, making their size independent of value
    length; a second scan maps the frequent hashes back to their values.
    """
    k = math.ceil(2 / support)
    capacity, call = F.lit(8 * k), F.call_function
    string_columns = [F.col(name).cast("string").alias(name) for name in columns]
    unpivoted = df.unpivot([], string_columns, "column_name", "label")
    unpivoted = unpivoted.withColumn("item", F.xxhash64("label"))
    top_items = (
        unpivoted.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "group")
        .agg(
            F.count("*").alias("n"),
            call("approx_top_k_accumulate", "item", capacity).alias("top"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            call("approx_top_k_combine", "top", capacity).alias("top"),
        )
        .select(
            "column_name", "n", F.inline(call("approx_top_k_estimate", "top", F.lit(k)))
        )
        .filter(F.col("count") >= 0.75 * support * F.col("n"))
    )
    matched = unpivoted.dropna(subset="label").join(
        F.broadcast(top_items), ["column_name", "item"]
    )
    return matched.select(
        "column_name", "label", F.col("count").alias("occurrences")
    ).distinct()
