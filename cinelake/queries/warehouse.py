"""Warehouse loading and maintenance. Writes go to a branch, leaving the input tables unchanged."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans import cleaning, loading, maintenance, migration
from cinelake.plans.search import Catalog
from cinelake.queries.tables import (
    branch_warehouse,
    read_catalog,
    read_lake,
    read_table,
)
from cinelake.scratch import new_scratch_path
from cinelake.sources.database import JdbcStore, embedded_database
from cinelake.sources.stores import ParquetStore, TableStore


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest lake partition and return the new movies with their directors and genres."""
    loader = _build_loader(spark, data_dir, branch_warehouse(spark, data_dir))
    loader.load(loader.lake.days()[-1:])
    existing_movies = read_table(spark, data_dir, "movie_info")
    catalog = Catalog.read(loader.warehouse)
    return catalog.with_children(
        catalog.movies.join(existing_movies, "movie_id", "left_anti")
    )


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every load date without a successful audit row and report the counts for each."""
    loader = _build_loader(
        spark, data_dir, branch_warehouse(spark, data_dir, "etl_log")
    )
    count_cols = ["director_rows", "genre_rows", "files_set_aside"]
    schema = f"execution_date date, movies bigint, {', '.join(f'{c} bigint' for c in count_cols)}"
    results = spark.createDataFrame(loader.backfill(), schema)
    successful_loads = loader.warehouse.read("etl_log").filter(
        F.col("status") == "SUCCESS"
    )
    return successful_loads.join(results, "execution_date").select(
        "execution_date",
        "status",
        F.col("num_records_processed").cast("bigint"),
        *count_cols,
    )


def append_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest lake partition and return the updated audit log."""
    loader = _build_loader(
        spark, data_dir, branch_warehouse(spark, data_dir, "etl_log")
    )
    loader.load(loader.lake.days()[-1:])
    return loader.warehouse.read("etl_log").drop("executed_by")


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing tables in a warehouse that has no audit log, then summarize all tables."""
    warehouse = branch_warehouse(spark, data_dir)
    loading.ensure_tables(warehouse)
    return _summarize_tables(warehouse, F.count("*").alias("row_count"))


def skip_existing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawled movie IDs that are missing from one or more warehouse tables."""
    crawled_ids = read_table(spark, data_dir, "crawl_rows").select("id").distinct()
    missing_ids = loading.skip_existing_ids(
        crawled_ids, branch_warehouse(spark, data_dir)
    )
    return missing_ids.withColumn("lacking", F.array_join("lacking", ","))


def project_movie_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``movie_info`` rows from the cleaned crawl data."""
    return loading.project_movie_info(_read_cleaned_movies(spark, data_dir))


def project_director_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``director_info`` rows from the cleaned crawl data."""
    return loading.project_director_info(_read_cleaned_movies(spark, data_dir))


def explode_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``movie_genres`` rows from the cleaned crawl data."""
    return loading.explode_movie_genres(_read_cleaned_movies(spark, data_dir))


def upsert_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest crawl rows into ``movie_info`` and return each movie with its merge action."""
    warehouse = branch_warehouse(spark, data_dir)
    crawl_rows = read_table(spark, data_dir, "crawl_rows")
    changes = maintenance.upsert_movies(
        warehouse, crawl_rows, new_scratch_path(spark, "quarantine")
    )
    merged = warehouse.read("movie_info").join(changes, "movie_id", "left")
    return merged.fillna("unchanged", ["action"])


def delete_movies_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete shelved movies and their child rows, and report table row counts before and after."""
    warehouse = branch_warehouse(spark, data_dir)
    counts_before = _summarize_tables(warehouse, F.count("*").alias("rows_before"))
    maintenance.delete_movies(warehouse, F.col("status") == "Shelved")
    movies_after = F.count_distinct("movie_id").alias("movies_after")
    counts_after = _summarize_tables(
        warehouse, F.count("*").alias("rows_after"), movies_after
    )
    rows_deleted = (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted")
    return counts_before.join(counts_after, "table_name").select(
        "table_name", "rows_before", rows_deleted, "rows_after", "movies_after"
    )


def audit_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned, missing and duplicate rows in the two child tables."""
    return maintenance.audit_integrity(read_catalog(spark, data_dir))


def replicate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a replica of the warehouse, refresh it, and summarize its tables."""
    warehouse = branch_warehouse(spark, data_dir, "etl_log")
    replica = ParquetStore(spark, new_scratch_path(spark, "replica"))
    for _ in range(2):
        maintenance.replicate_tables(warehouse, replica)
    return _summarize_tables(
        replica,
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("*")).alias("distinct_rows"),
        F.count_distinct("movie_id").alias("movies"),
    )


def sink_jdbc_append(
    spark: SparkSession, data_dir: str, database: JdbcStore | None = None
) -> DataFrame:
    """Append the warehouse to a database (embedded by default) and summarize its tables."""
    return _summarize_tables(
        _load_into_database(spark, data_dir, database), F.count("*").alias("row_count")
    )


def load_and_scan_database(
    spark: SparkSession, data_dir: str, database: JdbcStore | None = None
) -> DataFrame:
    """Append the warehouse to a database (embedded by default) and read its movies back."""
    return maintenance.movies_with_child_counts(
        _load_into_database(spark, data_dir, database)
    )


def migrate_to_keyed_database(
    spark: SparkSession, data_dir: str, database: JdbcStore | None = None
) -> DataFrame:
    """Migrate the warehouse to a database with key and length constraints; report on each column."""
    database = database or embedded_database(spark, new_scratch_path(spark, "database"))
    quarantine = ParquetStore(spark, new_scratch_path(spark, "refused"))
    migration.migrate(read_catalog(spark, data_dir), database, quarantine)
    return migration.migration_report(database, quarantine)


def _build_loader(
    spark: SparkSession, data_dir: str, warehouse: TableStore
) -> loading.WarehouseLoader:
    lake = read_lake(spark, data_dir)
    folder = new_scratch_path(spark, "loads")
    return loading.WarehouseLoader(
        lake, warehouse, folder, spark.sparkContext.sparkUser()
    )


def _read_cleaned_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_movies(read_table(spark, data_dir, "crawl_rows"))


def _load_into_database(
    spark: SparkSession, data_dir: str, database: JdbcStore | None = None
) -> JdbcStore:
    database = database or embedded_database(spark, new_scratch_path(spark, "database"))
    maintenance.append_catalog(database, read_catalog(spark, data_dir))
    return database


def _summarize_tables(store: TableStore, *aggregates: Column) -> DataFrame:
    """Return one row per table in ``store`` with its name, column names and ``aggregates``."""

    def summarize_table(table: str) -> DataFrame:
        df = store.read(table)
        column_names = F.lit(",".join(df.columns)).alias("column_names")
        return df.agg(F.lit(table).alias("table_name"), column_names, *aggregates)

    return reduce(DataFrame.union, map(summarize_table, store.tables()))
