"""Clean raw crawled text into typed movie rows with missing values imputed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import fields
from cinelake.operators.missing import (
    compute_daily_defaults,
    fill_from_defaults,
    fill_missing_strings,
    nullify_sentinels,
)
from cinelake.schemas import TEXT_FIELDS
from cinelake.scratch import materialize

STRING_COLUMNS = (
    "name",
    "genre",
    "director",
    "status",
    "language",
    "image",
    "overview",
)
MEASURES = ("runtime_h", "score", "budget_usd", "revenue_usd")
CLEAN_COLUMNS = (
    "id",
    "name",
    "release_year",
    "genre",
    "score",
    "director",
    "status",
    "language",
    "image",
    "overview",
    "runtime_h",
    "budget_usd",
    "revenue_usd",
)


def parse_measures() -> dict[str, Column]:
    """Return expressions that parse the raw runtime, score, budget and revenue columns."""
    return {
        "runtime_h": fields.parse_runtime_hours("runtime"),
        "score": fields.parse_number("score"),
        "budget_usd": fields.parse_money("budget"),
        "revenue_usd": fields.parse_money("revenue"),
    }


def conform_columns(raw_movies: DataFrame, date_col: str) -> DataFrame:
    """Select ``date_col``, a numeric id and the text fields from crawl rows or lake documents."""
    is_string_id = dict(raw_movies.dtypes)["id"] == "string"
    movie_id = fields.parse_id("id") if is_string_id else F.col("id").cast("bigint")
    return raw_movies.select(date_col, movie_id.alias("id"), *TEXT_FIELDS)


def drop_duplicate_rows(raw_movies: DataFrame, date_col: str) -> DataFrame:
    """Deduplicate each day's rows, ignoring differences in provenance and null sentinels."""
    return nullify_sentinels(conform_columns(raw_movies, date_col)).distinct()


def parse_movie_fields(raw_movies: DataFrame) -> DataFrame:
    """Parse the text fields without imputing nulls. Other columns come first, unchanged."""
    parsed_cols = {
        **{name: fields.nullify(name) for name in STRING_COLUMNS},
        "name": fields.strip_title_year(fields.nullify("name")),
        "release_year": fields.extract_release_year("release_year"),
        "genre": fields.clean_list_literal(fields.nullify("genre")),
        **parse_measures(),
    }
    passthrough_cols = [
        name for name in raw_movies.columns if name not in ("id", *TEXT_FIELDS)
    ]
    return raw_movies.withColumns(parsed_cols).select(*passthrough_cols, *CLEAN_COLUMNS)


def fill_missing_values(movies: DataFrame, date_col: str) -> DataFrame:
    """Fill null strings with ``N/A``, years with the daily mode and measures with daily means."""
    return fill_missing_strings(
        fill_from_defaults(
            movies, materialize(_compute_defaults(movies, date_col)), date_col
        ),
        STRING_COLUMNS,
    )


def impute(
    raw_movies: DataFrame, columns: Sequence[str], date_col: str = "crawl_date"
) -> DataFrame:
    """Parse every raw row and impute nulls in ``columns`` as :func:`clean_movies` does.

    Duplicates stay in the result, but count only once toward the daily mode and means.
    """
    deduplicated = parse_movie_fields(drop_duplicate_rows(raw_movies, date_col))
    defaults = _compute_defaults(deduplicated, date_col).select(date_col, *columns)
    return fill_from_defaults(parse_movie_fields(raw_movies), defaults, date_col)


def clean_movies(raw_movies: DataFrame, date_col: str = "crawl_date") -> DataFrame:
    """Deduplicate, parse and impute raw movies, treating each day as an independent batch."""
    return fill_missing_values(
        materialize(parse_movie_fields(drop_duplicate_rows(raw_movies, date_col))),
        date_col,
    )


def _compute_defaults(movies: DataFrame, date_col: str) -> DataFrame:
    return compute_daily_defaults(
        movies, date_col, modes=["release_year"], means=MEASURES
    )
