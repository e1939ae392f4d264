"""Exact profiling of movie tables: shape, duplicates, nulls, distributions and correlations."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import (
    BLANK_MARKERS,
    clean_list_literal,
    is_missing,
    nullify,
)
from cinelake.operators.missing import nullify_sentinels
from cinelake.operators.quantiles import exact_quantiles
from cinelake.plans.cleaning import MEASURES, parse_measures
from cinelake.schemas import CRAWL_KEY, TEXT_FIELDS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
CATEGORICAL = ("genre", "status", "language")


def profile_shape(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table dimensions."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(dtype.removesuffix("_ntz")).alias("data_type"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count(name).alias("non_null"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return _summary_rows(df, column_stats)


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row, with ``repeats`` counting the occurrences after the first."""
    grouped = nullify_sentinels(df, BLANK_MARKERS).groupBy(*df.columns)
    return grouped.agg((F.count("*") - 1).alias("repeats")).filter(F.col("repeats") > 0)


def profile_missing_ratio(df: DataFrame, drop_above_pct: float = 50) -> DataFrame:
    """Return each column's missing count and percentage, flagged if above ``drop_above_pct``."""

    def build_summary(name: str) -> Column:
        missing_count = F.count_if(is_missing(F.col(name).cast("string")))
        return F.struct(
            F.lit(name).alias("column_name"),
            missing_count.alias("missing"),
            F.try_divide(100 * missing_count, F.count("*")).alias("missing_pct"),
            (100 * missing_count > drop_above_pct * F.count("*")).alias("drop_advised"),
        )

    return _summary_rows(df, [build_summary(name) for name in df.columns])


def profile_value_counts(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre, status and language in raw ``movies``."""
    label_arrays = {
        "genre": F.split(clean_list_literal(nullify("genre")), ", "),
        "status": F.array_compact(F.array(nullify("status"))),
        "language": F.split(nullify("language"), "; "),
    }
    return (
        movies.withColumns(label_arrays)
        .unpivot([], list(CATEGORICAL), "column_name", "labels")
        .select("column_name", F.explode("labels").alias("label"))
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("occurrences"))
    )


def profile_categorical(movies: DataFrame) -> DataFrame:
    """Return each categorical column's cardinality and its value counts as a single string.

    For high-cardinality columns use :func:`profile_value_counts`, which returns one row per value.
    """

    def build_summary(name: str) -> Column:
        in_column = F.col("column_name") == name
        counts = F.sort_array(
            F.collect_list(F.when(in_column, F.struct("label", "occurrences")))
        )
        entries = F.transform(
            counts, lambda c: F.concat_ws("=", c["label"], c["occurrences"])
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(in_column).alias("num_diff_vals"),
            F.array_join(entries, "|").alias("distribution"),
        )

    return _summary_rows(
        profile_value_counts(movies), [build_summary(name) for name in CATEGORICAL]
    )


def profile_numeric(movies: DataFrame) -> DataFrame:
    """Compute mean, sample stddev, min, max and exact quartiles per measure of raw ``movies``."""
    parsed = movies.withColumns(parse_measures())
    measure_stats = [
        F.struct(
            F.lit(name).alias("measure"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
        )
        for name in MEASURES
    ]
    unpivoted = parsed.unpivot([], list(MEASURES), "measure", "value")
    return (
        _summary_rows(parsed, measure_stats)
        .join(
            exact_quantiles(unpivoted, ["measure"], "value", QUARTILES),
            "measure",
            "left",
        )
        .select("measure", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def measure_correlations(movies: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures where both are non-null."""

    def build_summary(measure_a: str, measure_b: str) -> Column:
        both_non_null = F.col(measure_a).isNotNull() & F.col(measure_b).isNotNull()
        a = F.when(both_non_null, F.col(measure_a))
        b = F.when(both_non_null, F.col(measure_b))
        # Spark's corr fails on a constant column when ANSI mode is on.
        correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.count_if(both_non_null).alias("pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )

    summaries = [build_summary(*pair) for pair in combinations(sorted(MEASURES), 2)]
    return _summary_rows(movies.withColumns(parse_measures()), summaries)


def daily_field_quality(crawl_rows: DataFrame, jump_pct: int = 20) -> DataFrame:
    """Return each field's missing percentage per crawl, flagging rises over ``jump_pct`` points."""
    missing_flags = [is_missing(name).alias(name) for name in TEXT_FIELDS]
    daily_counts = (
        crawl_rows.select(*CRAWL_KEY, *missing_flags)
        .distinct()
        .groupBy("crawl_date")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(n).alias(n) for n in TEXT_FIELDS)
        )
        .unpivot(["crawl_date", "row_count"], list(TEXT_FIELDS), "field", "missing")
    )
    field_window = Window.partitionBy("field").orderBy("crawl_date")
    missing_pct = 100 * F.col("missing") / F.col("row_count")
    # Cross-multiply the counts so floating-point error cannot flag a rise of exactly jump_pct.
    missing, total = (
        F.col(name).cast("decimal(16,0)") for name in ("missing", "row_count")
    )
    prev_missing = F.lag(missing).over(field_window)
    prev_total = F.lag(total).over(field_window)
    is_spike = (
        100 * (missing * prev_total - prev_missing * total)
        > jump_pct * total * prev_total
    )
    return daily_counts.select(
        "crawl_date",
        "field",
        "row_count",
        "missing",
        missing_pct.alias("missing_pct"),
        F.lag(missing_pct).over(field_window).alias("previous_pct"),
        F.coalesce(is_spike, F.lit(False)).alias("jumped"),
    )


def _summary_rows(df: DataFrame, summaries: list[Column]) -> DataFrame:
    """Aggregate in a single pass and return one row per summary struct, even for empty input."""
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))
