"""Helpers for daily tables, whose size is bounded by the date range rather than the data volume."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def collect_distinct_dates(rows: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct non-null dates in ``date_col``, in ascending order."""
    _require_date(rows, date_col)
    return sorted(
        row[date_col] for row in rows.select(date_col).dropna().distinct().collect()
    )


def day_sequence(rows: DataFrame, date_col: str) -> DataFrame:
    """Return distinct dates with ``day_no`` and the ``previous_date`` and ``next_date`` in the data."""
    _require_date(rows, date_col)
    date_window = Window.orderBy(date_col)
    return (
        rows.select(date_col)
        .distinct()
        .select(
            date_col,
            F.row_number().over(date_window).alias("day_no"),
            F.lag(date_col).over(date_window).alias("previous_date"),
            F.lead(date_col).over(date_window).alias("next_date"),
        )
    )


def join_daily(rows: DataFrame, daily_df: DataFrame, date_col: str) -> DataFrame:
    """Left join ``daily_df`` (one row per day), broadcasting it to avoid shuffling ``rows``."""
    _require_date(daily_df, date_col)
    value_cols = [name for name in daily_df.columns if name != date_col]
    return rows.join(F.broadcast(daily_df), date_col, "left").select(
        *rows.columns, *value_cols
    )


def trailing_days_window(date_col: str, num_days: int, *keys: str) -> WindowSpec:
    """Return a trailing window of ``num_days`` calendar days, including the current row's date."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(1 - num_days, 0)
    )


def _require_date(rows: DataFrame, date_col: str) -> None:
    if not isinstance(rows.schema[date_col].dataType, DateType):
        raise TypeError(f"{date_col} must be a date column")
