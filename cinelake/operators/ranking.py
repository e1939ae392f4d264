"""Select the earliest, latest or top-N rows per group, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by``; nulls sort first."""
    return _one_per_key(rows, keys, order_by, F.max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order_by``; nulls sort first."""
    return _one_per_key(rows, keys, order_by, F.min_by)


def mode_per_key(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key; ties go to the lowest value."""
    counts = rows.dropna(subset=column).groupBy(*keys, column).count()
    mode = F.min_by(column, F.struct(-F.col("count"), column))
    return counts.groupBy(*keys).agg(mode.alias(column))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark turns this filter into a limit on each side of the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)
