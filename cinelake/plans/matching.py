"""Entity resolution: match records of the same movie across sources or ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import (
    MISSING_MARKERS,
    NOT_AVAILABLE,
    is_missing,
    nullify,
    parse_number,
    parse_year,
    normalize_title,
)
from cinelake.operators.edit_distance import join_within_edits
from cinelake.operators.graphs import connected_components
from cinelake.operators.joins import counted_lookup, salted_lookup_join
from cinelake.plans.search import Catalog
from cinelake.scratch import materialize


def merge_catalog_sources(movie_info: DataFrame, collected: DataFrame) -> DataFrame:
    """Merge the warehouse and collection into one row per title and year, with its ``origin``."""
    join_keys = ["title_key", "release_year"]
    null_values = [marker.lower() for marker in MISSING_MARKERS]
    title = nullify(
        F.regexp_replace(normalize_title("name"), " +", " "), null_values
    ).alias("title_key")
    warehouse_titles = movie_info.groupBy(title, "release_year").agg(
        F.min("movie_id").alias("movie_id"),
        F.count("*").alias("stored_movies"),
        F.min_by("score", "movie_id").alias("stored_score"),
    )
    collected_titles = collected.groupBy(
        title, parse_year("released_year").alias("release_year")
    ).agg(
        F.count("*").alias("collected_rows"),
        F.max(parse_number("score")).alias("collected_score"),
    )
    origin = (
        F.when(F.col("stored_movies") == 0, "notebook")
        .when(F.col("collected_rows") == 0, "warehouse")
        .otherwise("both")
    )
    count_cols = ["stored_movies", "collected_rows"]
    score = F.coalesce("stored_score", "collected_score")
    return (
        warehouse_titles.join(collected_titles, join_keys, "full")
        .dropna(subset=join_keys)
        .fillna(0, count_cols)
        .select(
            *join_keys,
            origin.alias("origin"),
            "movie_id",
            *count_cols,
            score.alias("score")
        )
    )


def match_titles(
    collected: DataFrame, catalog: Catalog, max_edits: int = 2, max_year_diff: int = 1
) -> DataFrame:
    """Fuzzy-match each collected title, year and director to a warehouse id.

    ``candidates`` counts movies with the same director, a year within ``max_year_diff`` and a title
    within ``max_edits`` edits. The best match has the smallest edit ``distance``, with ties broken
    by nearest year, then lowest id.
    """
    entry_keys = ["name", "released_year", "director"]
    year = parse_year("released_year")
    is_matchable = year.isNotNull() & ~is_missing("name") & ~is_missing("director")
    entries = collected.filter(is_matchable).select(*entry_keys).distinct()
    queries = entries.withColumns({"sought": normalize_title("name"), "year": year})
    # Group warehouse movies by director, year and title so each combination is compared only once.
    release_year = F.col("release_year")
    warehouse_titles = materialize(
        catalog.movies.filter(release_year.isNotNull())
        .join(
            catalog.known_directors().withColumnRenamed("director_name", "director"),
            "movie_id",
        )
        .groupBy("director", release_year, normalize_title("name").alias("title"))
        .agg(F.min("movie_id").alias("movie_id"), F.count("*").alias("movies"))
    ).withColumn(
        "year",
        F.explode(
            F.sequence(release_year - max_year_diff, release_year + max_year_diff)
        ),
    )
    candidates = join_within_edits(
        queries, warehouse_titles, ["director", "year"], ("sought", "title"), max_edits
    )
    sort_key = F.struct("distance", F.abs(release_year - F.col("year")), "movie_id")
    best_matches = candidates.groupBy(*entry_keys).agg(
        F.min_by("movie_id", sort_key).alias("movie_id"),
        F.min("distance").alias("distance"),
        F.sum("movies").alias("candidates"),
    )
    return entries.join(best_matches, entry_keys, "left").fillna(0, ["candidates"])


def duplicate_movie_groups(movie_info: DataFrame) -> DataFrame:
    """Group movies transitively connected by a shared poster or the same title and year."""
    poster = nullify("image", ["", NOT_AVAILABLE])
    title = nullify(normalize_title("name"), ["", NOT_AVAILABLE.lower()])
    match_keys = F.array(
        F.concat(F.lit("poster "), poster),
        F.concat(F.col("release_year").cast("string"), F.lit(" "), title),
    )
    keyed = (
        movie_info.select("movie_id", F.explode(match_keys))
        .toDF("source", "mark")
        .dropna()
    )
    # Linking to the minimum id per match key gives the same components as linking all pairs.
    min_ids = keyed.groupBy("mark").agg(
        F.min("source").alias("target"), F.count("*").alias("n")
    )
    edges = salted_lookup_join(keyed, min_ids.filter(F.col("n") > 1), ["mark"])

    members = connected_components(edges).toDF("movie_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = movie_info.join(members, "movie_id", "left").select(
        "movie_id", F.coalesce("group_id", "movie_id").alias("group_id")
    )
    return counted_lookup(grouped, group_sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )
