"""Evaluate a log of search requests in one batch, without cross joining requests and movies.

The search form accepts only integer scores and hours, so the catalog is pre-aggregated into cube
cells keyed by genre, year, language, score floor and runtime ceiling. Wildcard cells cover every
combination of the first three being unset. Each distinct request is then equi-joined to the few
hundred cells for its genre, year and language, which are filtered by its score and runtime limits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup
from cinelake.operators.ranking import top_per_group
from cinelake.plans.search import FACETS, Catalog
from cinelake.scratch import materialize

# Sentinel value for each search criterion that, like null, means "no filter".
UNSET_VALUES = {
    "genre": "",
    "release_year": 0,
    "language": "",
    "score": 0,
    "runtime_minutes": 0,
}

_CELL_KEYS = [*FACETS, "score_floor", "runtime_ceiling"]


def answer_requests(requests: DataFrame, catalog: Catalog, top_n: int = 5) -> DataFrame:
    """Return each request's number of ``matches`` and its first ``top_n`` ids as ``top_ids``."""
    request_criteria = requests.select("request_id", _criteria_struct()).distinct()
    distinct_criteria = materialize(requests.select(_criteria_struct()).distinct())
    entries = materialize(_build_cell_entries(catalog))

    def get_latest_movies(df: DataFrame, keys: list[str]) -> DataFrame:
        return top_per_group(df, keys, [F.desc_nulls_first("year"), "movie_id"], top_n)

    counts = _join_cells(distinct_criteria, _count_movies_per_cell(entries))
    counts = counts.groupBy("criteria").agg(F.sum("movies").alias("matches"))
    top_movies = get_latest_movies(
        _expand_wildcard_cells(get_latest_movies(entries, _CELL_KEYS)), _CELL_KEYS
    )
    top_movies = get_latest_movies(
        _join_cells(distinct_criteria, top_movies), ["criteria"]
    )
    sorted_ids = F.sort_array(F.collect_list(F.struct("place", "movie_id")))["movie_id"]
    top_ids = top_movies.groupBy("criteria").agg(sorted_ids.alias("top"))
    return counted_lookup(
        request_criteria, counts.join(top_ids, "criteria"), ["criteria"], "left"
    ).select(
        "request_id",
        F.coalesce("matches", F.lit(0)).alias("matches"),
        F.concat_ws(",", F.col("top").cast("array<string>")).alias("top_ids"),
    )


def unmet_demand(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the search criteria that match no movie, with their request and visitor counts."""
    request_criteria = requests.select(
        "request_id", "visitor_id", "requested_at", _criteria_struct()
    ).distinct()
    demand = request_criteria.groupBy("criteria").agg(
        F.count("*").alias("requests"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.max("requested_at").alias("last_requested"),
    )
    unmatched = _join_cells(
        demand, _count_movies_per_cell(_build_cell_entries(catalog)), "left_anti"
    )
    return unmatched.select("criteria.*", "requests", "visitors", "last_requested")


def _criteria_struct() -> Column:
    """Pack a request's criteria into a struct, with null for each unset criterion."""
    values = [
        F.nullif(name, F.lit(unset)).alias(name) for name, unset in UNSET_VALUES.items()
    ]
    return F.struct(*values).alias("criteria")


def _explode_with_wildcard(facet: str) -> Column:
    """Emit a row for the facet's value and a null wildcard row for requests that leave it unset."""
    return F.explode(F.array_distinct(F.array(F.lit(None), facet)))


def _build_cell_entries(catalog: Catalog) -> DataFrame:
    """Map each searchable movie to its finest-grained cells: one per genre, plus a wildcard."""
    genres = catalog.genres.withColumn(
        "genre", _explode_with_wildcard("genre")
    ).distinct()
    return genres.join(catalog.directed_movies(), "movie_id").select(
        *FACETS,
        F.floor("score").alias("score_floor"),
        F.ceil("runtime_minutes").alias("runtime_ceiling"),
        F.col("release_year").alias("year"),
        "movie_id",
    )


def _expand_wildcard_cells(df: DataFrame) -> DataFrame:
    """Replicate rows into the cells that have a wildcard year or language."""
    with_wildcard_year = df.withColumn(
        "release_year", _explode_with_wildcard("release_year")
    )
    return with_wildcard_year.withColumn("language", _explode_with_wildcard("language"))


def _count_movies_per_cell(entries: DataFrame) -> DataFrame:
    base_counts = entries.groupBy(*_CELL_KEYS).count()
    return (
        _expand_wildcard_cells(base_counts)
        .groupBy(*_CELL_KEYS)
        .agg(F.sum("count").alias("movies"))
    )


def _join_cells(
    criteria_df: DataFrame, cells: DataFrame, how: str = "inner"
) -> DataFrame:
    min_score = F.col("criteria.score")
    max_runtime = F.col("criteria.runtime_minutes")
    conditions = [
        *(F.col(f"criteria.{facet}").eqNullSafe(F.col(facet)) for facet in FACETS),
        min_score.isNull() | (F.col("score_floor") >= min_score),
        max_runtime.isNull() | (F.col("runtime_ceiling") <= max_runtime),
    ]
    return criteria_df.join(cells, conditions, how)
