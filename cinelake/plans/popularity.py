"""Compute movie and genre popularity trends across crawls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import genre_labels
from cinelake.operators.calendar import day_sequence, join_daily, trailing_days_window
from cinelake.operators.ranking import top_per_group
from cinelake.plans.history import daily_snapshots


def trending_movies(crawl_rows: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` movies per crawl, ranked by pages gained since the previous crawl."""
    window = Window.partitionBy("id").orderBy("day_no")
    in_previous_crawl = F.lag("day_no").over(window) == F.col("day_no") - 1
    rising_movies = (
        _best_page_per_crawl(crawl_rows)
        .withColumn(
            "previous_page", F.when(in_previous_crawl, F.lag("best_page").over(window))
        )
        .withColumn("climb", F.col("previous_page") - F.col("best_page"))
        .filter(F.col("climb") > 0)
    )
    top = top_per_group(
        rising_movies, ["crawl_date"], [F.desc("climb"), "best_page", "id"], top_n
    )
    return top.select(
        "crawl_date", "place", "id", "best_page", "previous_page", "climb"
    )


def listing_streaks(crawl_rows: DataFrame) -> DataFrame:
    """Return each movie's streaks of consecutive crawls, ignoring days without a crawl."""
    # Gaps and islands: the crawl number minus the movie's row number is constant within a streak.
    streak_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("id").orderBy("day_no")
    )
    return (
        _best_page_per_crawl(crawl_rows)
        .withColumn("streak", streak_id)
        .groupBy("id", "streak")
        .agg(
            F.min("crawl_date").alias("first_date"),
            F.max("crawl_date").alias("last_date"),
            F.count("*").alias("crawls"),
            F.min("best_page").alias("best_page"),
            F.bool_or(F.col("next_date").isNull()).alias("ongoing"),
        )
        .drop("streak")
    )


def genre_listing_trend(crawl_rows: DataFrame) -> DataFrame:
    """Return each genre's rank and share of movies per crawl, plus its rolling seven-day share."""
    daily_totals = (
        crawl_rows.groupBy("crawl_date")
        .agg(F.count_distinct("id").alias("listed"))
        .withColumn(
            "listed_7d", F.sum("listed").over(trailing_days_window("crawl_date", 7))
        )
    )
    genre_counts = (
        daily_snapshots(crawl_rows, ["genre"])
        .select("crawl_date", F.explode(genre_labels("genre")).alias("genre"))
        .groupBy("crawl_date", "genre")
        .agg(F.count("*").alias("movies"))
    )
    movies_7d = F.sum("movies").over(trailing_days_window("crawl_date", 7, "genre"))
    rank_window = Window.partitionBy("crawl_date").orderBy(F.desc("movies"))
    return join_daily(genre_counts, daily_totals, "crawl_date").select(
        *genre_counts.columns,
        (F.col("movies") / F.col("listed")).alias("share"),
        (movies_7d / F.col("listed_7d")).alias("share_7d"),
        F.rank().over(rank_window).alias("genre_rank"),
    )


def _best_page_per_crawl(crawl_rows: DataFrame) -> DataFrame:
    """Return each movie's lowest page number per crawl, with the crawl's sequence number."""
    best_pages = crawl_rows.groupBy("crawl_date", "id").agg(
        F.min("page").alias("best_page")
    )
    return join_daily(best_pages, day_sequence(crawl_rows, "crawl_date"), "crawl_date")
