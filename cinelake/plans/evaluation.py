"""Evaluate suggestions offline, and audit served values for staleness against crawl data."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clock import to_calendar_date
from cinelake.functions.fields import nullify, parse_number
from cinelake.operators.joins import counted_lookup
from cinelake.operators.ranking import latest_per_key, top_per_group
from cinelake.operators.sequences import forward_fill, number_rows
from cinelake.operators.unseen import top_unseen_items
from cinelake.plans.search import Catalog
from cinelake.plans.suggestions import also_opened, openings, suggest_from_history
from cinelake.schemas import CRAWL_KEY
from cinelake.scratch import materialize, materialize_with_count

_VISITOR_MOVIE_KEY = ["visitor_id", "movie_id"]


def evaluate_suggestions(
    requests: DataFrame, catalog: Catalog, holdout_days: int = 7, top_n: int = 5
) -> DataFrame:
    """Backtest each suggestion method on the last ``holdout_days``, training on earlier views.

    A visitor's targets are the catalog movies they first viewed in the holdout period. Only
    visitors with both prior history and a target are evaluated. Each method reports the number of
    those visitors, how many it ``served``, its ``hits``, the mean ``recall``, and the mean
    ``reciprocal_rank`` of the first hit.
    """
    catalog_ids = catalog.movies.select("movie_id")
    views = materialize(
        counted_lookup(openings(requests), catalog_ids, ["movie_id"], "left_semi")
    )
    (max_date,) = views.agg(F.max(to_calendar_date("requested_at"))).first()
    is_train = to_calendar_date("requested_at") <= F.lit(
        max_date and max_date - timedelta(holdout_days)
    )
    pairs = materialize(
        views.groupBy(*_VISITOR_MOVIE_KEY).agg(F.bool_or(is_train).alias("past"))
    )
    seen, targets = (
        pairs.filter(F.col("past") == is_past).select(*_VISITOR_MOVIE_KEY)
        for is_past in (True, False)
    )
    eval_visitors, visitor_count = materialize_with_count(
        pairs.groupBy("visitor_id")
        .agg(
            F.count_if(~F.col("past")).alias("targets"),
            F.bool_or("past").alias("known"),
        )
        .filter(F.col("known") & (F.col("targets") > 0))
    )

    def compute_metrics(method: str, suggestions: DataFrame) -> DataFrame:
        labeled = suggestions.join(
            targets.withColumn("hit", F.lit(1)), _VISITOR_MOVIE_KEY, "left"
        )
        visitor_stats = labeled.groupBy("visitor_id").agg(
            F.count("hit").alias("hits"),
            F.max(F.col("hit") / F.col("place")).alias("best"),
        )
        metrics = {
            "recall": F.col("hits") / F.col("targets"),
            "reciprocal_rank": F.col("best"),
        }
        return visitor_stats.join(eval_visitors, "visitor_id").agg(
            F.lit(method).alias("method"),
            F.lit(visitor_count).cast("bigint").alias("visitors"),
            F.count("*").alias("served"),
            F.zeroifnull(F.sum("hits")).alias("hits"),
            *(
                F.try_divide(F.zeroifnull(F.sum(value)), F.lit(visitor_count)).alias(
                    name
                )
                for name, value in metrics.items()
            ),
        )

    train_requests = views.filter(is_train).withColumnRenamed(
        "movie_id", "opened_movie_id"
    )
    suggestions_by_method = {
        "genre": suggest_from_history(train_requests, catalog, top_n),
        "popular": _suggest_by_popularity(seen, eval_visitors, top_n),
        "also_opened": _suggest_by_cooccurrence(
            seen, also_opened(train_requests), top_n
        ),
    }
    return reduce(
        DataFrame.union,
        (compute_metrics(*entry) for entry in suggestions_by_method.items()),
    )


def audit_stale_openings(
    requests: DataFrame, movie_info: DataFrame, crawl_rows: DataFrame
) -> DataFrame:
    """For each view of a stored movie, compare its values with the latest crawl as of that view.

    The ``state`` is ``unseen`` if the movie had not been crawled yet, ``stale`` if the latest
    snapshot's score or status differs from the stored value, and ``current`` otherwise.
    """
    crawled_values = F.struct(
        F.col("time_craw").alias("seen_at"),
        parse_number("score").alias("seen_score"),
        nullify("status").alias("seen_status"),
    )
    snapshots = crawl_rows.select(
        "id", "time_craw", *CRAWL_KEY, crawled_values.alias("seen")
    )
    snapshots = latest_per_key(snapshots, ["id", "time_craw"], CRAWL_KEY)
    views = (
        requests.select("request_id", "opened_movie_id", "requested_at")
        .dropna()
        .distinct()
    )
    timeline = snapshots.select(F.lit(None), "id", "time_craw", "seen").union(
        views.withColumn("seen", F.lit(None))
    )
    timeline = timeline.toDF("request_id", "movie_id", "requested_at", "seen")
    # Snapshots have a null request id, so they sort before requests with the same timestamp.
    filled = forward_fill(timeline, "movie_id", ["requested_at", "request_id"], "seen")

    stored = movie_info.select("movie_id", "score", "status")
    stored = stored.toDF("movie_id", "stored_score", "stored_status")
    is_stale = F.expr("seen_score != stored_score OR seen_status != stored_status")
    state = (
        F.when(F.col("seen_at").isNull(), "unseen")
        .when(is_stale, "stale")
        .otherwise("current")
    )
    return (
        counted_lookup(filled.dropna(subset="request_id"), stored, ["movie_id"])
        .select(
            "request_id",
            "movie_id",
            "requested_at",
            "seen.*",
            "stored_score",
            "stored_status",
        )
        .withColumn("state", state)
    )


def _suggest_by_popularity(
    seen: DataFrame, visitors: DataFrame, top_n: int
) -> DataFrame:
    viewer_counts = seen.groupBy("movie_id").count().withColumn("all", F.lit(0))
    ranking = number_rows(viewer_counts, [], [F.desc("count"), "movie_id"], "rank")
    members = visitors.select("visitor_id", F.lit(0).alias("all"))
    return top_unseen_items(
        members, ranking, seen, top_n, user="visitor_id", group="all", item="movie_id"
    )


def _suggest_by_cooccurrence(
    seen: DataFrame, cooccurrences: DataFrame, top_n: int
) -> DataFrame:
    candidates = counted_lookup(
        seen, cooccurrences.select("movie_id", "other_id", "shared"), ["movie_id"]
    )
    scores = (
        candidates.groupBy("visitor_id", "other_id")
        .sum("shared")
        .toDF(*_VISITOR_MOVIE_KEY, "shared")
    )
    unseen = scores.join(seen, _VISITOR_MOVIE_KEY, "left_anti")
    return top_per_group(unseen, ["visitor_id"], [F.desc("shared"), "movie_id"], top_n)
