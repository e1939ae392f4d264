"""Track each movie's latest known values and change history across crawls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import is_missing, nullify, parse_money, parse_number
from cinelake.operators.calendar import day_sequence, join_daily
from cinelake.operators.ranking import latest_per_key
from cinelake.schemas import CRAWL_KEY, CRAWL_ORDER, TEXT_FIELDS
from cinelake.scratch import materialize
from cinelake.sources.stores import TableStore

HISTORY_TABLE = "movie_history"
OBSERVATIONS_TABLE = "movie_observations"
TRACKED_FIELDS = ("score", "status", "revenue_usd")


def get_latest_rows(crawl_rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id`` and ``fields`` from the latest row for each movie."""
    rows = crawl_rows.select("id", *fields, *CRAWL_ORDER)
    return latest_per_key(rows, ["id"], CRAWL_ORDER).select("id", *fields)


def daily_snapshots(crawl_rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``fields`` from the latest row for each movie and crawl date.

    Deduplicating to one row per movie and day keeps per-movie window partitions small, however
    often a movie is crawled.
    """
    rows = crawl_rows.select("id", *fields, *CRAWL_ORDER)
    keys = ["crawl_date", "id"]
    return latest_per_key(rows, keys, CRAWL_ORDER).select(*keys, *fields)


def latest_non_null_values(crawl_rows: DataFrame) -> DataFrame:
    """Return one row per movie with the latest non-missing value of each field."""
    sort_key = F.struct(*CRAWL_ORDER)
    latest_values = crawl_rows.groupBy("id").agg(
        *(
            F.max_by(name, F.when(~is_missing(name), sort_key)).alias(name)
            for name in TEXT_FIELDS
        ),
        F.min("time_craw").alias("first_seen"),
        F.max("time_craw").alias("last_seen"),
    )
    # Duplicates only affect the count, so compute it separately to avoid shuffling text columns.
    sighting_counts = crawl_rows.groupBy("id").agg(
        F.count_distinct(*CRAWL_KEY).alias("sightings")
    )
    return latest_values.join(sighting_counts, "id")


def update_change_history(
    store: TableStore, crawl_rows: DataFrame, rebuild: bool = False
) -> None:
    """Merge crawls into the SCD Type 2 history of each movie's score, status and revenue.

    Crawls may be out of order, partial or already processed; the result matches a full rebuild.
    To support this, daily observations are also stored, and a movie's history is recomputed from
    the earliest version the new rows can affect. ``rebuild`` discards all previously stored crawls.
    """
    observations = materialize(_extract_observations(crawl_rows))
    if rebuild or HISTORY_TABLE not in store.tables():
        store.replace(OBSERVATIONS_TABLE, observations)
        store.replace(
            HISTORY_TABLE, _build_versions(observations.withColumn("settled", F.lit(0)))
        )
        return
    store.append(
        OBSERVATIONS_TABLE, observations.subtract(store.read(OBSERVATIONS_TABLE))
    )

    affected_movies = observations.groupBy("id").agg(F.min("crawl_date").alias("since"))
    history = store.read(HISTORY_TABLE).join(affected_movies, "id", "left")
    unchanged = history.filter(
        F.col("since").isNull() | (F.col("valid_to") < F.col("since"))
    )
    restart_points = unchanged.groupBy("id").agg(
        F.count("*").alias("settled"), F.max("valid_to").alias("restart")
    )
    to_reprocess = (
        store.read(OBSERVATIONS_TABLE)
        .join(
            affected_movies.join(restart_points, "id", "left").fillna(0, ["settled"]),
            "id",
        )
        .filter(F.col("restart").isNull() | (F.col("crawl_date") >= F.col("restart")))
    )
    recomputed = _build_versions(
        latest_per_key(to_reprocess, ["id", "crawl_date"], CRAWL_ORDER)
    )
    store.replace(HISTORY_TABLE, recomputed.unionByName(unchanged.drop("since")))


def snapshot_diff(crawl_rows: DataFrame) -> DataFrame:
    """Return movies that ``entered`` or ``left`` the list, or ``changed``, since the prior crawl."""
    crawls = day_sequence(crawl_rows, "crawl_date")
    snapshots = join_daily(
        daily_snapshots(crawl_rows, TEXT_FIELDS), crawls, "crawl_date"
    )
    window = Window.partitionBy("id").orderBy("crawl_date")
    changed_fields = [
        F.when(~F.col(name).eqNullSafe(F.lag(name).over(window)), name)
        for name in TEXT_FIELDS
    ]
    compared = snapshots.withColumns(
        {
            "entered": ~F.lag("crawl_date")
            .over(window)
            .eqNullSafe(F.col("previous_date")),
            "leaves": ~F.lead("crawl_date").over(window).eqNullSafe(F.col("next_date")),
            "differing": F.concat_ws(",", *changed_fields),
        }
    )
    entered = F.col("entered")
    entry_or_change_event = F.struct(
        "crawl_date",
        "id",
        "previous_date",
        F.when(entered, "entered")
        .when(F.col("differing") != "", "changed")
        .alias("change"),
        F.when(~entered, F.col("differing")).alias("changed_fields"),
    )
    exit_event = F.struct(
        F.col("next_date").alias("crawl_date"),
        "id",
        F.col("crawl_date").alias("previous_date"),
        F.when(F.col("leaves"), "left").alias("change"),
        F.lit(None).cast("string").alias("changed_fields"),
    )
    changes = compared.select(F.inline(F.array(entry_or_change_event, exit_event)))
    return changes.dropna(subset=["previous_date", "change"])


def _extract_observations(crawl_rows: DataFrame) -> DataFrame:
    """Return the parsed tracked fields from the latest row for each movie and crawl date."""
    parsed = crawl_rows.select(
        "id",
        *CRAWL_ORDER,
        parse_number("score").alias("score"),
        nullify("status").alias("status"),
        parse_money("revenue").alias("revenue_usd"),
    )
    return latest_per_key(parsed, ["id", "crawl_date"], CRAWL_ORDER)


def _build_versions(observations: DataFrame) -> DataFrame:
    """Collapse consecutive equal observations into versions, numbered from ``settled`` + 1."""
    movie_window = Window.partitionBy("id")
    by_date = movie_window.orderBy("crawl_date")
    by_version = movie_window.orderBy("version_no")
    values = F.struct(*TRACKED_FIELDS)
    version_no = F.col("settled") + F.count_if("starts").over(by_date)
    return (
        observations.withColumn(
            "starts", ~F.lag(values).over(by_date).eqNullSafe(values)
        )
        .withColumn("version_no", version_no.cast("int"))
        .groupBy("id", "version_no", *TRACKED_FIELDS)
        .agg(
            F.min("crawl_date").alias("valid_from"), F.count("*").alias("observations")
        )
        .withColumn("valid_to", F.lead("valid_from").over(by_version))
        .select(
            "id",
            "version_no",
            "valid_from",
            "valid_to",
            *TRACKED_FIELDS,
            "observations",
        )
    )
