"""Detect missing values and impute them from the same day's batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import MISSING_MARKERS, NOT_AVAILABLE, nullify
from cinelake.operators.calendar import join_daily


def nullify_sentinels(
    rows: DataFrame, sentinels: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace exact matches of ``sentinels`` with null in all string columns."""
    return rows.withColumns(
        {
            name: nullify(name, sentinels)
            for name, dtype in rows.dtypes
            if dtype == "string"
        }
    )


def fill_missing_strings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in the given string ``columns`` with ``N/A``."""
    return rows.fillna(NOT_AVAILABLE, list(columns))


def compute_daily_defaults(
    rows: DataFrame, date_col: str, modes: Sequence[str] = (), means: Sequence[str] = ()
) -> DataFrame:
    """Compute the daily mode of each column in ``modes`` and the daily mean of each in ``means``.

    Mode ties go to the lowest value. The mode keeps its counts in memory, so it is best suited to
    low-cardinality columns, such as years.
    """
    return rows.groupBy(date_col).agg(
        *(F.mode(name, deterministic=True).alias(name) for name in modes),
        *(F.avg(name).alias(name) for name in means),
    )


def fill_from_defaults(
    rows: DataFrame, defaults: DataFrame, date_col: str
) -> DataFrame:
    """Fill nulls from the columns of the same name in ``defaults``, which has one row per day."""
    aliases = {
        name: f"_default_{name}" for name in defaults.columns if name != date_col
    }
    return (
        join_daily(rows, defaults.withColumnsRenamed(aliases), date_col)
        .withColumns(
            {
                name: F.coalesce(name, default_col)
                for name, default_col in aliases.items()
            }
        )
        .select(*rows.columns)
    )
