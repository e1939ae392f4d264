"""Search the warehouse using the five optional criteria of the recommendation form."""

import operator
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.fields import NOT_AVAILABLE
from cinelake.operators.joins import apply_bloom_filter
from cinelake.operators.sequences import number_rows
from cinelake.schemas import TABLES, WAREHOUSE_TABLES
from cinelake.scratch import materialize
from cinelake.sources.files import require_output_folder
from cinelake.sources.partitions import PartitionedFolder
from cinelake.sources.stores import TableStore

RESULT_COLUMNS = (
    "movie_id",
    "name",
    "release_year",
    "language",
    "score",
    "runtime_minutes",
    "status",
    "budget",
    "revenue",
    "image",
    "overview",
    "director_name",
    "genre",
)
FACETS = ("genre", "language", "release_year")
# Positions below this threshold use a sort and limit; higher ones require numbering all rows.
HEAD_ROWS = 10_000

_MAX_RUN_LENGTH = 10_000
_COMPARISONS = {"score": operator.ge, "runtime_minutes": operator.le}


class Catalog(NamedTuple):
    """The three warehouse tables. Key constraints are not enforced."""

    movies: DataFrame
    directors: DataFrame
    genres: DataFrame

    @classmethod
    def read(cls, store: TableStore) -> "Catalog":
        """Read the tables from a warehouse or replica."""
        return cls(*map(store.read, WAREHOUSE_TABLES))

    def known_genres(self) -> DataFrame:
        """Return the distinct genre rows, excluding ``N/A``."""
        return self.genres.filter(F.col("genre") != NOT_AVAILABLE).distinct()

    def known_directors(self) -> DataFrame:
        """Return the distinct director rows, excluding ``N/A``."""
        return self.directors.filter(F.col("director_name") != NOT_AVAILABLE).distinct()

    def directed_movies(self) -> DataFrame:
        """Return movies that have a director row. Only these can appear in search results."""
        return self.movies.join(
            self.directors.select("movie_id").distinct(), "movie_id"
        )

    def with_children(self, movies: DataFrame) -> DataFrame:
        """Add ``directors`` and ``genres`` to ``movies`` as sorted, pipe-delimited strings."""
        enriched = movies
        for name, child_df in (("directors", self.directors), ("genres", self.genres)):
            matched = child_df.join(movies, "movie_id", "left_semi").toDF(
                "movie_id", "value"
            )
            list_agg = F.array_join(F.sort_array(F.collect_list("value")), "|").alias(
                name
            )
            enriched = enriched.join(
                matched.groupBy("movie_id").agg(list_agg), "movie_id", "left"
            )
        return enriched


@dataclass(frozen=True)
class Criteria:
    """Optional search filters. ``None``, 0 or an empty string disables a filter.

    ``score`` is the minimum score. ``runtime_minutes`` is the maximum runtime and, like the
    column of the same name, is measured in hours. The other fields must match exactly.
    """

    genre: str | None = None
    release_year: int | None = None
    language: str | None = None
    score: float | None = None
    runtime_minutes: float | None = None

    def conditions(self) -> dict[str, Column]:
        """Return the predicate for each active filter, keyed by column name."""
        return {
            name: _COMPARISONS.get(name, operator.eq)(F.col(name), value)
            for name, value in asdict(self).items()
            if value
        }


def join_catalog(catalog: Catalog) -> DataFrame:
    """Denormalize the catalog to one row per combination of movie, genre row and director row."""
    return _expand_runs(_run_length_encode_catalog(catalog))


def filter_optional_criteria(catalog: Catalog, criteria: Criteria) -> Catalog:
    """Filter the catalog by all active criteria, pushing each predicate down to its table scan."""
    conditions = criteria.conditions()
    genres = catalog.genres.filter(conditions.pop("genre", F.lit(True)))
    return Catalog(
        catalog.movies.filter(_all_of(conditions.values())), catalog.directors, genres
    )


def sort_newest_first(results: DataFrame) -> DataFrame:
    """Sort by release year descending, nulls first."""
    # Tied rows are identical; using the partition id as a tiebreaker lets Spark split skewed keys.
    return results.orderBy(*_newest_first(), F.spark_partition_id())


def format_results(results: DataFrame) -> DataFrame:
    """Format for display: round runtimes half-even to whole hours and use HTTPS poster URLs."""
    return results.withColumns(
        {
            "runtime_minutes": F.rint("runtime_minutes").try_cast("bigint"),
            "image": F.replace("image", F.lit("http://"), F.lit("https://")),
        }
    )


def recommend_movies(catalog: Catalog, criteria: Criteria) -> DataFrame:
    """Return movies that meet ``criteria``, once per matching genre and director, newest first."""
    runs = format_results(
        _run_length_encode_catalog(filter_optional_criteria(catalog, criteria))
    )
    return _expand_runs(runs.orderBy(*_newest_first(), "first_copy"))


def pick_rows(results: DataFrame, positions: Collection[int]) -> DataFrame:
    """Return the rows at the given zero-based positions (``row_no``) in newest-first order."""
    row_limit = max(positions, default=-1) + 1
    if row_limit <= HEAD_ROWS:
        head = sort_newest_first(results).limit(row_limit)
        numbered = head.withColumn(
            "row_no", F.row_number().over(Window.orderBy(*_newest_first()))
        )
    else:
        numbered = number_rows(results, [], _newest_first(), "row_no")
    row_no = (F.col("row_no") - 1).cast("bigint").alias("row_no")
    return numbered.select(row_no, *results.columns).filter(
        F.col("row_no").isin(list(positions))
    )


def facet_counts(catalog: Catalog, criteria: Criteria) -> DataFrame:
    """Count movies per facet value, applying every filter except the one on that facet."""
    conditions = criteria.conditions()

    def build_facet_column(facet: str) -> Column:
        other_filters = _all_of(
            conditions[name] for name in conditions if name != facet
        )
        return F.when(other_filters, F.col(facet).cast("string")).alias(facet)

    return (
        catalog.directed_movies()
        .filter(_all_of(conditions[name] for name in conditions if name not in FACETS))
        .join(catalog.genres.distinct(), "movie_id")
        .unpivot(
            "movie_id",
            [build_facet_column(facet) for facet in FACETS],
            "facet",
            "choice",
        )
        .dropna(subset="choice")
        .groupBy("facet", "choice")
        .agg(F.count_distinct("movie_id").alias("movies"))
    )


def publish_by_genre(catalog: Catalog, path: str) -> None:
    """Overwrite ``path`` with the denormalized catalog, partitioned by genre."""
    df = _prepare_for_publishing(catalog, refresh=0, msg_key=None)
    require_output_folder(df.sparkSession, path)
    writer = df.hint("rebalance", "genre_key").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, "overwrite", ["genre_key", "refresh"])


def publish_additions(
    catalog: Catalog, path: str, refresh: int, msg_key: str | None
) -> None:
    """Add unpublished movies to a published catalog under the 1-based ``refresh`` number.

    Each refresh overwrites its own subpartition within each genre, so reruns are idempotent.
    """
    published = _published_folder(catalog.movies.sparkSession, path)
    existing = (
        published.read()
        .filter(F.col("refresh") != refresh)
        .select("movie_id")
        .distinct()
    )
    new_ids = materialize(
        catalog.movies.select("movie_id").join(existing, "movie_id", "left_anti")
    )
    candidates = Catalog._make(
        apply_bloom_filter(df, new_ids, ["movie_id"]) for df in catalog
    )
    additions = candidates._replace(movies=candidates.movies.join(new_ids, "movie_id"))
    published.overwrite(_prepare_for_publishing(additions, refresh, msg_key))


def read_by_genre(
    spark: SparkSession, path: str, genre: str | None = None
) -> DataFrame:
    """Read a published catalog, optionally pruning to a single ``genre`` partition."""
    df = _published_folder(spark, path).read()
    if genre is not None:
        df = df.filter(F.col("genre_key") == _genre_key(F.lit(genre)))
    return df.select(*RESULT_COLUMNS)


def read_additions(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows added to a published catalog by refreshes, including their ``msg_key``."""
    return (
        _published_folder(spark, path)
        .read()
        .filter("refresh > 0")
        .select(*RESULT_COLUMNS, "msg_key")
    )


def _run_length_encode_catalog(catalog: Catalog) -> DataFrame:
    """Join the catalog, encoding duplicate rows as runs of ``copies`` small enough for one task.

    Duplicate child rows are reduced to counts before the shuffle, and each movie's distinct labels
    are collected into one row before the join. The movie's text columns are therefore shuffled
    once, and only matching movies are exploded.
    """
    genres = catalog.genres.select("movie_id", "genre")
    child_df = genres.unionByName(catalog.directors, allowMissingColumns=True)
    label_aggs = [
        F.collect_list(F.when(F.col(name).isNotNull(), F.struct(name, "count"))).alias(
            name
        )
        for name in ("genre", "director_name")
    ]
    labels = (
        child_df.groupBy(*child_df.columns).count().groupBy("movie_id").agg(*label_aggs)
    )
    total_copies = F.col("genre.count") * F.col("director_name.count")
    step = F.lit(_MAX_RUN_LENGTH)
    return (
        catalog.movies.join(labels, "movie_id")
        .withColumn("genre", F.explode("genre"))
        .withColumn("director_name", F.explode("director_name"))
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(0), total_copies - 1, step))
        )
        .withColumn(
            "copies", F.least(total_copies - F.col("first_copy"), step).cast("int")
        )
        .withColumns({name: F.col(name)[name] for name in ("genre", "director_name")})
    )


def _expand_runs(runs: DataFrame) -> DataFrame:
    explode_expr = F.explode(F.array_repeat(F.lit(0), "copies"))
    return runs.withColumn("copy", explode_expr).select(*RESULT_COLUMNS)


def _published_folder(spark: SparkSession, path: str) -> PartitionedFolder:
    schema = (
        f"{TABLES['movie_info']}, director_name string, genre string, msg_key string, "
        "genre_key string, refresh bigint"
    )
    return PartitionedFolder(spark, path, schema, ["genre_key", "refresh"])


def _prepare_for_publishing(
    catalog: Catalog, refresh: int, msg_key: str | None
) -> DataFrame:
    lineage = {"msg_key": F.lit(msg_key).cast("string"), "refresh": F.lit(refresh)}
    return join_catalog(catalog).withColumns(
        {"genre_key": _genre_key(F.col("genre")), **lineage}
    )


def _genre_key(genre: Column) -> Column:
    """Build a filesystem-safe partition key, even for empty, long or non-ASCII genres."""
    slug = F.substring(F.regexp_replace(genre, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.concat_ws("-", slug, F.md5(genre))


def _newest_first() -> list[Column | str]:
    return [F.desc_nulls_first("release_year"), "movie_id", "genre", "director_name"]


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))
