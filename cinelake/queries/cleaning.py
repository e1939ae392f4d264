"""Crawl cleaning queries: the full pipeline, and individual steps for inspecting a single rule."""

from pyspark.sql import Column, DataFrame, SparkSession

from cinelake.functions import fields
from cinelake.operators import missing
from cinelake.plans import cleaning
from cinelake.plans.documents import parse_documents
from cinelake.queries.tables import read_lake, read_table
from cinelake.schemas import CRAWL_KEY
from cinelake.scratch import new_scratch_path
from cinelake.sources import csv_files


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse each crawl, fill missing values, and write the result as CSV."""
    movies = cleaning.clean_movies(read_table(spark, data_dir, "crawl_rows"))
    sink = csv_files.daily_csv_folder(
        spark, new_scratch_path(spark, "cleaned"), movies.schema, "crawl_date"
    )
    sink.replace(movies)
    return movies


def parse_movie_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse distinct crawl rows into typed columns without imputing missing values."""
    crawl_rows = read_table(spark, data_dir, "crawl_rows").drop("time_craw").distinct()
    return cleaning.parse_movie_fields(crawl_rows).select(
        *CRAWL_KEY, *cleaning.CLEAN_COLUMNS
    )


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in the crawl rows with null."""
    return missing.nullify_sentinels(read_table(spark, data_dir, "crawl_rows"))


def fill_missing_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing descriptive strings in the crawl rows with ``N/A``."""
    return missing.fill_missing_strings(
        nullify_sentinels(spark, data_dir), cleaning.STRING_COLUMNS
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform lake documents to the cleaning input schema: a numeric id and no lineage columns."""
    documents = parse_documents(read_lake(spark, data_dir).files())
    return cleaning.conform_columns(documents, "load_date")


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows by content within each crawl."""
    return cleaning.drop_duplicate_rows(
        read_table(spark, data_dir, "crawl_rows"), "crawl_date"
    )


def extract_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw release date and the year extracted from it."""
    year = fields.extract_release_year("release_year").alias("year")
    return _select_with_crawl_key(spark, data_dir, "release_year", year)


def strip_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw name and its title with the year stripped."""
    return _select_with_crawl_key(
        spark, data_dir, "name", fields.strip_title_year("name").alias("title")
    )


def clean_list_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw genre list and its comma-separated form."""
    return _select_with_crawl_key(
        spark, data_dir, "genre", fields.clean_list_literal("genre").alias("genres")
    )


def parse_runtime_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw runtime and its value in hours under strict and lenient parsing."""
    strict_hours = fields.parse_runtime_hours("runtime").alias("runtime_h")
    lenient_hours = fields.parse_runtime_hours("runtime", lenient=True).alias(
        "lenient_runtime_h"
    )
    return _select_with_crawl_key(
        spark, data_dir, "runtime", strict_hours, lenient_hours
    )


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw budget and revenue with the parsed USD amounts."""
    usd_columns = [
        fields.parse_money(name).alias(f"{name}_usd") for name in ("budget", "revenue")
    ]
    return _select_with_crawl_key(spark, data_dir, "budget", "revenue", *usd_columns)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's release year, imputing missing values with the per-crawl mode."""
    return _impute_crawl_columns(spark, data_dir, "release_year")


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's four measures, imputing missing values with the per-crawl mean."""
    return _impute_crawl_columns(spark, data_dir, *cleaning.MEASURES)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse movies as CSV and read the export back."""
    movies = read_table(spark, data_dir, "movie_info")
    path = new_scratch_path(spark, "export")
    csv_files.sink_csv(movies, path)
    return csv_files.scan_csv(spark, path, movies.schema)


def _impute_crawl_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    imputed = cleaning.impute(read_table(spark, data_dir, "crawl_rows"), columns)
    return imputed.select(*CRAWL_KEY, "id", *columns)


def _select_with_crawl_key(
    spark: SparkSession, data_dir: str, *columns: Column | str
) -> DataFrame:
    return read_table(spark, data_dir, "crawl_rows").select(*CRAWL_KEY, *columns)
