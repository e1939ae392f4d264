"""Load daily lake partitions into the three warehouse tables, writing an audit row per day."""

from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.fields import split_on_commas
from cinelake.operators.calendar import collect_distinct_dates
from cinelake.operators.joins import apply_bloom_filter
from cinelake.operators.ranking import earliest_per_key
from cinelake.plans.cleaning import (
    CLEAN_COLUMNS,
    MEASURES,
    fill_missing_values,
    parse_movie_fields,
)
from cinelake.plans.documents import KEY_RULES, validate_documents
from cinelake.schemas import FILE_KEY, TABLES, WAREHOUSE_TABLES
from cinelake.scratch import temporary_folder
from cinelake.sources.csv_files import daily_csv_folder
from cinelake.sources.lakes import Days, Lake
from cinelake.sources.partitions import PartitionedFolder
from cinelake.sources.stores import TableStore

QUARANTINE_SCHEMA = (
    "upload_id bigint, load_date date, batch int, file_name string, rules array<string>, "
    "body string"
)


class LoadResult(NamedTuple):
    """Counts of rows inserted per table and files quarantined for one load date."""

    load_date: date
    movies: int
    director_rows: int
    genre_rows: int
    files_set_aside: int


def project_movie_info(movies: DataFrame) -> DataFrame:
    """Project cleaned ``movies`` to the parent table's schema, filling null measures with 0."""
    return movies.fillna(0, list(MEASURES)).select(
        F.col("id").alias("movie_id"),
        "name",
        "release_year",
        F.col("runtime_h").alias("runtime_minutes"),
        "score",
        "status",
        "language",
        F.col("budget_usd").alias("budget"),
        F.col("revenue_usd").alias("revenue"),
        "image",
        "overview",
    )


def project_director_info(movies: DataFrame) -> DataFrame:
    """Return one row per cleaned movie with a non-null director, including ``N/A``."""
    with_director = movies.dropna(subset="director")
    return with_director.select(
        F.col("id").alias("movie_id"), F.col("director").alias("director_name")
    )


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Explode each cleaned movie's comma-separated genre list into one row per element."""
    genre = F.explode(split_on_commas("genre")).alias("genre")
    return movies.select(F.col("id").alias("movie_id"), genre)


PROJECTIONS = {
    "movie_info": project_movie_info,
    "director_info": project_director_info,
    "movie_genres": explode_movie_genres,
}


def ensure_tables(warehouse: TableStore) -> None:
    """Create the three warehouse tables and the audit log if they do not exist."""
    for table in (*WAREHOUSE_TABLES, "etl_log"):
        warehouse.create(table, TABLES[table])


def skip_existing_ids(movies: DataFrame, warehouse: TableStore) -> DataFrame:
    """Return movies missing from at least one table, listing those tables in ``lacking``.

    Each table is checked independently so that a retry can complete a load that failed between two
    table writes. Existing ids are pre-filtered with a Bloom filter built from ``movies`` to reduce
    the shuffle.
    """
    table_ids = [
        warehouse.keys(table, "movie_id").toDF("id").withColumn("table", F.lit(table))
        for table in WAREHOUSE_TABLES
    ]
    exists_flags = [
        F.bool_or(F.col("table") == table).alias(table) for table in WAREHOUSE_TABLES
    ]
    existing_ids = (
        apply_bloom_filter(reduce(DataFrame.union, table_ids), movies, ["id"])
        .groupBy("id")
        .agg(*exists_flags)
    )
    missing_from = [
        F.when(~F.col(table).eqNullSafe(True), table) for table in WAREHOUSE_TABLES
    ]
    return (
        movies.join(existing_ids, "id", "left")
        .select(
            *movies.columns, F.array_compact(F.array(*missing_from)).alias("lacking")
        )
        .filter(F.size("lacking") > 0)
    )


def is_missing_from(table: str) -> Column:
    """Return whether a row from :func:`skip_existing_ids` should be inserted into ``table``."""
    return F.array_contains("lacking", table)


def append_audit_log(
    warehouse: TableStore, day: date, movies: int, status: str, user: str
) -> None:
    """Append one load attempt to the audit log with the next log id."""
    entry = warehouse.read("etl_log").select(
        (F.coalesce(F.max("log_id"), F.lit(0)) + 1).alias("log_id"),
        F.lit(day).alias("execution_date"),
        F.lit(movies).alias("num_records_processed"),
        F.lit(status).alias("status"),
        F.lit(user).alias("executed_by"),
    )
    warehouse.append("etl_log", entry)


class WarehouseLoader:
    """Appends movies from daily lake partitions to a warehouse. Existing rows are never updated.

    Rejected documents are written to ``<folder>/quarantine`` with the rules they violate, and each
    cleaned batch to ``<folder>/cleaned``. ``user`` is recorded in the audit log.
    """

    def __init__(self, lake: Lake, warehouse: TableStore, folder: str, user: str):
        self.lake = lake
        self.warehouse = warehouse
        self.folder = folder
        self.user = user
        self.spark = warehouse.spark
        self.quarantine = PartitionedFolder(
            self.spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, ["load_date"]
        )

    def due_days(self, days: Days = None) -> list[date]:
        """Return lake dates with no successful load logged, optionally limited to ``days``."""
        successes = self.warehouse.read("etl_log").filter(F.col("status") == "SUCCESS")
        return sorted(
            set(self.lake.days(days))
            - set(collect_distinct_dates(successes, "execution_date"))
        )

    def backfill(self) -> list[LoadResult]:
        """Load every day that has not yet been loaded successfully."""
        return self.load(self.due_days())

    def load(self, days: Collection[date]) -> list[LoadResult]:
        """Load ``days`` in chronological order, keeping each movie's earliest valid record."""
        return list(self.load_each(days))

    def load_each(self, days: Collection[date]) -> Iterator[LoadResult]:
        """Load ``days`` like :meth:`load`, yielding each day's result once its success is logged.

        All days are validated, cleaned and compared with the warehouse in one pass. Only the
        appends run per day, so an interruption loses at most the day in progress. A failure is
        logged for that day and re-raised; a retry completes the load without inserting duplicates.
        """
        days = sorted(set(days))
        ensure_tables(self.warehouse)
        if not days:
            return
        with temporary_folder(self.spark, "load") as staging_path:
            with self._logging_failure(days[0]):
                movies = self._accept(days, f"{staging_path}/documents")
                inserts, results = self._plan(movies, days, f"{staging_path}/additions")
            for result in results:
                with self._logging_failure(result.load_date):
                    self._append(inserts.read([result.load_date]), result)
                yield result

    def _accept(self, days: list[date], staging_path: str) -> DataFrame:
        """Quarantine rejects, export cleaned batches and return each movie's earliest valid row."""
        is_rejected = F.size("rules") > 0
        validated = validate_documents(
            self.lake.files(days), staging_path, _to_typed_movies
        )
        quarantined = validated.filter(is_rejected).select(
            "upload_id", *FILE_KEY, "rules", "body"
        )
        self.quarantine.replace(quarantined, days)

        # Documents that exceed text length limits are not loaded, but still contribute to the
        # daily mode and means used for imputation.
        batch = validated.filter(~F.arrays_overlap("rules", F.lit(list(KEY_RULES))))
        imputed = fill_missing_values(
            batch.select("load_date", "rules", *CLEAN_COLUMNS), "load_date"
        )
        cleaned = imputed.drop("rules")
        path = f"{self.folder}/cleaned"
        export = daily_csv_folder(
            self.spark, path, cleaned.schema, "load_date", rebalance=len(days) > 1
        )
        export.replace(cleaned, days)
        valid_rows = imputed.filter(~is_rejected).drop("rules")
        return (
            earliest_per_key(valid_rows, ["id"], ["load_date"])
            if len(days) > 1
            else valid_rows
        )

    def _plan(
        self, movies: DataFrame, days: list[date], path: str
    ) -> tuple[PartitionedFolder, list[LoadResult]]:
        """Stage each day's inserts before any table changes, as they depend on table contents."""
        inserts = skip_existing_ids(movies, self.warehouse)
        staged = PartitionedFolder(
            self.spark, path, inserts.schema, ["load_date"], rebalance=len(days) > 1
        )
        staged.overwrite(inserts)
        return staged, self._tally(staged.read(), days)

    def _tally(self, inserts: DataFrame, days: list[date]) -> list[LoadResult]:
        genre_count = F.size(split_on_commas("genre"))
        insert_counts = inserts.withColumn("table", F.explode("lacking")).select(
            "load_date",
            "table",
            F.when(F.col("table") == "movie_genres", genre_count)
            .otherwise(1)
            .alias("rows"),
        )
        quarantined = self.quarantine.read(days).select(
            "load_date", F.lit("quarantine"), F.lit(1)
        )
        totals = (
            insert_counts.union(quarantined).groupBy("load_date", "table").sum("rows")
        )
        row_counts = Counter(
            {(day, table): total for day, table, total in totals.collect()}
        )
        tables = (*WAREHOUSE_TABLES, "quarantine")
        return [
            LoadResult(day, *(row_counts[day, table] for table in tables))
            for day in days
        ]

    def _append(self, inserts: DataFrame, result: LoadResult) -> None:
        row_counts = result.movies, result.director_rows, result.genre_rows
        for (table, project), row_count in zip(
            PROJECTIONS.items(), row_counts, strict=True
        ):
            if row_count:
                self.warehouse.append(
                    table, project(inserts.filter(is_missing_from(table)))
                )
        append_audit_log(
            self.warehouse, result.load_date, result.movies, "SUCCESS", self.user
        )

    @contextmanager
    def _logging_failure(self, day: date) -> Iterator[None]:
        try:
            yield
        except Exception:
            append_audit_log(self.warehouse, day, 0, "FAILED", self.user)
            raise


def _to_typed_movies(documents: DataFrame) -> DataFrame:
    return parse_movie_fields(documents.withColumn("id", F.col("movie_id")))
