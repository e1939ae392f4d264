"""Movie recommendation search and search log analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans import demand, end_to_end, evaluation, search
from cinelake.queries.tables import read_catalog, read_pages, read_table
from cinelake.scratch import new_scratch_path

GOOD_SHORT_DRAMAS = search.Criteria(genre="Drama", score=70, runtime_minutes=2)
PREVIEW_ROWS = 5


def recommend_movies(
    spark: SparkSession, data_dir: str, criteria: search.Criteria = GOOD_SHORT_DRAMAS
) -> DataFrame:
    """Return matching movies, newest first. Defaults to well-rated dramas of up to two hours."""
    return search.recommend_movies(read_catalog(spark, data_dir), criteria)


def pages_to_recommendations(
    spark: SparkSession, data_dir: str, criteria: search.Criteria = GOOD_SHORT_DRAMAS
) -> DataFrame:
    """Run the pipeline (pages, lake, events, warehouse, replica) and search the replica."""
    pages = read_pages(spark, data_dir)
    root = new_scratch_path(spark, "platform")
    user = spark.sparkContext.sparkUser()
    return end_to_end.pages_to_recommendations(*pages, root, criteria, user)


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every movie to its genres and directors."""
    return search.join_catalog(read_catalog(spark, data_dir))


def filter_optional_criteria(
    spark: SparkSession, data_dir: str, criteria: search.Criteria = GOOD_SHORT_DRAMAS
) -> DataFrame:
    """Return the joined catalog rows that match the criteria, without display formatting."""
    filtered_catalog = search.filter_optional_criteria(
        read_catalog(spark, data_dir), criteria
    )
    return search.join_catalog(filtered_catalog)


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the joined catalog in search result order, newest first."""
    return search.sort_newest_first(join_catalog(spark, data_dir))


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the joined catalog for display, with runtimes in whole hours and HTTPS poster URLs."""
    return search.format_results(join_catalog(spark, data_dir))


def preview_and_pick(
    spark: SparkSession, data_dir: str, position: int = 100
) -> DataFrame:
    """Return the first five rows of an unfiltered search and the detail-view row at ``position``."""
    results = join_catalog(spark, data_dir)
    display_df = results.drop("runtime_minutes", "status", "budget", "revenue", "image")
    return search.pick_rows(display_df, [*range(PREVIEW_ROWS), position])


def search_facet_counts(
    spark: SparkSession,
    data_dir: str,
    criteria: search.Criteria = replace(GOOD_SHORT_DRAMAS, language="Veltish"),
) -> DataFrame:
    """Count the movies that each alternative genre, language or year filter would match."""
    return search.facet_counts(read_catalog(spark, data_dir), criteria)


def partition_catalog_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined catalog partitioned by genre and read it back."""
    path = new_scratch_path(spark, "catalog")
    search.publish_by_genre(read_catalog(spark, data_dir), path)
    return search.read_by_genre(spark, path)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first five movies for every logged search request."""
    requests = read_table(spark, data_dir, "search_requests")
    return demand.answer_requests(requests, read_catalog(spark, data_dir))


def unmet_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the requested combinations of search criteria that match no movies."""
    requests = read_table(spark, data_dir, "search_requests")
    return demand.unmet_demand(requests, read_catalog(spark, data_dir))


def audit_stale_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each opened movie's stored score or status was stale when it was opened."""
    tables = ("search_requests", "movie_info", "crawl_rows")
    return evaluation.audit_stale_openings(
        *(read_table(spark, data_dir, name) for name in tables)
    )
