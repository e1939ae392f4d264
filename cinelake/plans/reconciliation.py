"""Reconcile pipeline stages to find data that was produced upstream but is missing downstream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import parse_id
from cinelake.functions.json_text import parse_object
from cinelake.plans.events import announcements, decode_events
from cinelake.plans.pages import FETCH_ORDER, extract_listing_ids, succeeded


def crawl_coverage(listing_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return listed movies whose detail page a crawl missed, and the date it was next fetched."""
    join_keys = ["crawl_date", "movie_id"]
    fetch_stats = detail_pages.groupBy(*join_keys).agg(
        F.count("*").alias("attempts"),
        F.max_by("status_code", F.struct(*FETCH_ORDER)).alias("last_status"),
        F.max(F.when(succeeded(), F.col("crawl_date"))).alias("fetched_on"),
    )
    lookahead_window = Window.partitionBy("movie_id").orderBy(F.desc("crawl_date"))
    return (
        extract_listing_ids(listing_pages)
        .groupBy(*join_keys)
        .agg(F.min("page").alias("first_page"))
        .join(fetch_stats, join_keys, "full")
        .withColumn("recovered_on", F.min("fetched_on").over(lookahead_window))
        .filter(F.col("first_page").isNotNull() & F.col("fetched_on").isNull())
        .fillna(0, ["attempts"])
        .drop("fetched_on")
    )


def lake_against_warehouse(lake_files: DataFrame, movie_info: DataFrame) -> DataFrame:
    """Count lake movies per load date that are in the warehouse (``stored``) or ``waiting``."""
    daily_movies = (
        lake_files.select("load_date", parse_object("body", ["id"]).alias("document"))
        .groupBy("load_date", parse_id("document.id").alias("movie_id"))
        .count()
        .join(
            movie_info.select("movie_id", F.lit(True).alias("held")), "movie_id", "left"
        )
        .withColumn(
            "first_date", F.min("load_date").over(Window.partitionBy("movie_id"))
        )
    )
    is_invalid = F.col("movie_id").isNull()
    is_pending = ~is_invalid & F.col("held").isNull()
    return daily_movies.groupBy("load_date").agg(
        F.sum("count").alias("files"),
        F.sum(F.when(is_invalid, F.col("count")).otherwise(0)).alias("unusable"),
        F.count("movie_id").alias("movies"),
        F.count("held").alias("stored"),
        F.count_if(is_pending).alias("waiting"),
        F.count_if(is_pending & (F.col("load_date") == F.col("first_date"))).alias(
            "first_waiting"
        ),
    )


def events_against_loads(
    events: DataFrame, etl_log: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Count each day's uploads, announcement events and load attempts, and derive its ``state``."""
    upload_counts = uploads.groupBy("load_date").agg(F.count("*").alias("uploads"))
    daily_events = announcements(decode_events(events)).groupBy("load_date")
    is_success = F.col("status") == "SUCCESS"
    load_stats = etl_log.groupBy(F.col("execution_date").alias("load_date")).agg(
        F.count_if(is_success).alias("successes"),
        F.count_if(F.col("status") == "FAILED").alias("failures"),
        F.sum(F.when(is_success, F.col("num_records_processed"))).alias("records"),
    )
    state = (
        F.when(F.col("successes") > 0, "loaded")
        .when(F.col("failures") > 0, "failing")
        .when(F.col("uploads") == 0, "no_files")
        .when(F.col("announcements") == 0, "unannounced")
        .otherwise("waiting")
    )
    return (
        upload_counts.join(
            daily_events.agg(F.count("*").alias("announcements")), "load_date", "full"
        )
        .join(load_stats, "load_date", "full")
        .fillna(0)
        .withColumn("state", state)
    )
