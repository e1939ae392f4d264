"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.models import scores
from cinelake.models.traits import TraitModel
from cinelake.plans import (
    collection,
    end_to_end,
    events,
    imports,
    landing,
    maintenance,
    migration,
    pages,
    search,
)
from cinelake.plans.history import update_change_history
from cinelake.plans.ingest import RunLog, ingest_pages
from cinelake.plans.loading import LoadResult, WarehouseLoader
from cinelake.queries import all_queries
from cinelake.queries.tables import read_table, stream_table
from cinelake.schemas import TABLES
from cinelake.sources import lakes
from cinelake.sources.database import JdbcStore
from cinelake.sources.stores import ParquetStore, TableStore
from cinelake.sources.topics import FolderTopics, KafkaTopics, Topics
from cinelake.streaming.catalog import CatalogListener, backfill_and_publish
from cinelake.streaming.crawls import (
    CrawlThroughput,
    LatestMovies,
    NewMovies,
    ScoreChanges,
)
from cinelake.streaming.events import EventRouter
from cinelake.streaming.fetches import FetchMatches
from cinelake.streaming.lake import LakeIngest
from cinelake.streaming.listener import LoadListener
from cinelake.streaming.requests import SearchSessions, TrendingGenres
from cinelake.streaming.runs import RunBoard

LAKE_LAYOUTS = {
    "documents": lakes.DocumentLake,
    "packed": lakes.PackedLake,
    "folders": lakes.FolderLake,
}
# Job name -> (job class, streaming source tables, static lookup tables).
STREAM_JOBS = {
    "events": (EventRouter, ["control_events"], []),
    "lake": (LakeIngest, ["lake_files"], []),
    "latest-movies": (LatestMovies, ["crawl_rows"], []),
    "new-movies": (NewMovies, ["crawl_rows"], ["movie_info"]),
    "throughput": (CrawlThroughput, ["crawl_rows"], []),
    "score-changes": (ScoreChanges, ["crawl_rows"], []),
    "fetches": (FetchMatches, ["listing_pages", "detail_pages"], []),
    "runs": (RunBoard, ["task_events"], []),
    "trending-genres": (TrendingGenres, ["search_requests"], ["movie_genres"]),
    "sessions": (SearchSessions, ["search_requests"], []),
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest stored pages as lake documents, archive them and publish a notification."""
    lake = lakes.DocumentLake(spark, args.lake)
    topics = _open_topics(spark, args.topics)
    run_log = RunLog(_open_store(spark, args.log))
    return ingest_pages(
        *_read_pages(spark, args), lake, args.archive, topics, run_log, args.date
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract records from stored pages into one crawl CSV per day."""
    landing.write_crawl_csv(
        pages.build_crawl_records(*_read_pages(spark, args)),
        args.target,
        args.date or (),
    )


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert crawl CSV files to lake documents in batches of twenty."""
    lake = lakes.DocumentLake(spark, args.lake)
    landing.convert_csv_to_json_batches(spark, args.csv, lake, args.date)


def land(spark: SparkSession, args: Namespace) -> None:
    """Pack a staged folder of batch_<n>/<name>.json files into the lake, and archive it."""
    staged_files = lakes.read_staged_folder(spark, args.staged, args.date)
    landing.land_and_archive(
        staged_files, lakes.PackedLake(spark, args.lake), args.archive
    )


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact daily lake partitions into a columnar table and report on their files."""
    return landing.compact_lake(_open_lake(spark, args).files(args.date), args.target)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the lake partitions for the given dates into the warehouse."""
    _print_results(WarehouseLoader(*_build_load_args(spark, args)).load(args.date))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load every daily lake partition that has no successful audit row, oldest first."""
    loader = WarehouseLoader(*_build_load_args(spark, args))
    if args.topics:
        for load_date in backfill_and_publish(loader, _open_topics(spark, args.topics)):
            print(f"{load_date}: loaded and announced")
    else:
        _print_results(loader.backfill())


def announce(spark: SparkSession, args: Namespace) -> None:
    """Send an update_warehouse or new_data message for a given timestamp."""
    events.send_message(spark, _open_topics(spark, args.topics), args.topic, args.time)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add the warehouse's new movies to a published catalogue on each update_warehouse message."""
    listener = CatalogListener(
        _open_store(spark, args.warehouse), args.target, args.work
    )
    listener.start(
        _open_topics(spark, args.topics).stream(), every=args.every
    ).awaitTermination()


def import_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import CSV files of any layout into the imported_movies table, mapping columns by header."""
    aliases = imports.HEADER_ALIASES | dict(args.alias)
    store = _open_store(spark, args.warehouse)
    return imports.import_csv_sources(store, args.csv, aliases, args.missing)


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Migrate a warehouse to a database that enforces key and column length constraints."""
    database = _open_store(spark, args.database)
    quarantine = _open_store(spark, args.quarantine)
    if not isinstance(database, JdbcStore):
        raise ValueError("--database must be a jdbc: URL or a .properties file")
    migration.migrate(_read_catalog(spark, args), database, quarantine)
    return migration.migration_report(database, quarantine)


def listen(spark: SparkSession, args: Namespace) -> None:
    """Consume new_data messages and load the corresponding daily lake partitions."""
    messages = _open_topics(spark, args.topics).stream()
    LoadListener(*_build_load_args(spark, args)).start(
        messages, every=args.every
    ).awaitTermination()


def upsert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert movies from crawl CSV files into the warehouse."""
    crawl_rows = landing.read_crawl_csv(spark, args.csv, args.date)
    changes = maintenance.upsert_movies(
        _open_store(spark, args.warehouse), crawl_rows, args.quarantine
    )
    return changes.groupBy("action").count()


def delete(spark: SparkSession, args: Namespace) -> None:
    """Delete movies matching a condition, cascading to their director and genre rows."""
    print(
        maintenance.delete_movies(
            _open_store(spark, args.warehouse), F.expr(args.where)
        ),
        "deleted",
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Merge crawls, in any order, into the change history of scores, statuses and revenues."""
    crawl_rows = landing.read_crawl_csv(spark, args.csv, args.date)
    update_change_history(_open_store(spark, args.warehouse), crawl_rows, args.rebuild)


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the replica's tables with the source tables."""
    target = _open_store(spark, args.target)
    for table in maintenance.replicate_tables(
        _open_store(spark, args.source), target, args.skip
    ):
        print(f"{table}: {target.read(table).count()} rows")


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the joined catalogue, partitioned by genre."""
    search.publish_by_genre(_read_catalog(spark, args), args.target)


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search a warehouse or replica by up to five criteria."""
    return search.recommend_movies(_read_catalog(spark, args), _build_criteria(args))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the end-to-end pipeline from stored pages to recommendations."""
    return end_to_end.pages_to_recommendations(
        *_read_pages(spark, args),
        args.root,
        _build_criteria(args),
        _resolve_user(spark, args),
        args.date,
    )


def collect(spark: SparkSession, args: Namespace) -> None:
    """Extract the ten analysis fields from stored pages into a CSV."""
    collection.save_collection(
        pages.build_movie_collection(*_read_pages(spark, args)), args.target
    )


def preprocess(spark: SparkSession, args: Namespace) -> None:
    """Parse the collected CSV into typed columns and save it for analysis."""
    collection.preprocess_for_analysis(spark, args.csv, args.target)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare score models on warehouse data and save the best one."""
    return scores.select_score_model(
        scores.build_catalog_features(_read_catalog(spark, args)), args.model
    )


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the scores of a warehouse's movies with a saved model."""
    features = scores.build_catalog_features(_read_catalog(spark, args))
    return scores.predict_scores(features, TraitModel.load(spark, args.model)).drop(
        "split"
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a streaming job over the files that arrive in a folder of tables."""
    job_class, source_tables, lookup_tables = STREAM_JOBS[args.job]
    job = job_class(
        spark,
        args.work,
        *(read_table(spark, args.tables, table) for table in lookup_tables),
    )
    streams = [stream_table(spark, args.tables, table) for table in source_tables]
    job.start(*streams, every=args.every).awaitTermination()
    return job.result()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of tables."""
    return all_queries()[args.name](spark, args.tables)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``key=value`` pair."""
    key, value = text.split("=", 1)
    return key.strip(), value.strip()


def _open_store(spark: SparkSession, location: str) -> TableStore:
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location)
    if location.endswith(".properties"):
        lines = Path(location).read_text(encoding="utf-8").splitlines()
        properties = dict(
            setting(line) for line in lines if line.strip() and line[0] != "#"
        )
        return JdbcStore(spark, properties.pop("url"), properties)
    return ParquetStore(spark, location)


def _open_topics(spark: SparkSession, location: str) -> Topics:
    if location.startswith("kafka://"):
        return KafkaTopics(
            spark, location.removeprefix("kafka://"), list(events.SOURCES)
        )
    return FolderTopics(spark, location)


def _open_lake(spark: SparkSession, args: Namespace) -> lakes.Lake:
    return LAKE_LAYOUTS[args.layout](spark, args.lake)


def _read_catalog(spark: SparkSession, args: Namespace) -> search.Catalog:
    return search.Catalog.read(_open_store(spark, args.warehouse))


def _read_pages(spark: SparkSession, args: Namespace) -> list[DataFrame]:
    paths = {"listing_pages": args.listing_pages, "detail_pages": args.detail_pages}
    page_dfs = [
        spark.read.schema(TABLES[table]).parquet(path) for table, path in paths.items()
    ]
    return [pages.filter_by_crawl_dates(df, args.date) for df in page_dfs]


def _build_criteria(args: Namespace) -> search.Criteria:
    return search.Criteria(
        args.genre, args.year, args.language, args.min_score, args.max_hours
    )


def _resolve_user(spark: SparkSession, args: Namespace) -> str:
    return args.user or spark.sparkContext.sparkUser()


def _build_load_args(
    spark: SparkSession, args: Namespace
) -> tuple[lakes.Lake, TableStore, str, str]:
    return (
        _open_lake(spark, args),
        _open_store(spark, args.warehouse),
        args.work,
        _resolve_user(spark, args),
    )


def _print_results(results: list[LoadResult]) -> None:
    for result in results:
        print(
            f"{result.load_date}: {result.movies} added, {result.files_set_aside} set aside"
        )
