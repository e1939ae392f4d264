"""Exact quantiles that, unlike Spark's ``percentile``, avoid collecting a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.sequences import running_total


def cumulative_counts(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return cumulative counts, with one row per group and distinct non-null value of ``value_col``.

    Within each group, ``count`` is the value's frequency, ``running`` is the number of rows at or
    below the value, and ``total`` is the number of rows with a non-null value.
    """
    counts = rows.groupBy(*keys, value_col).agg(F.count(value_col).alias("count"))
    return running_total(counts.filter(F.col("count") > 0), keys, [value_col], "count")


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile over :func:`cumulative_counts`."""
    position = (F.col("total") - 1) * probability
    lower = F.min(F.when(F.col("running") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("running") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute quantiles per group, one column per entry in ``probabilities``; omit all-null groups."""
    quantiles = [
        quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_counts(rows, keys, value_col).groupBy(*keys).agg(*quantiles)
