"""Queries that ingest stored pages and staged files into the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import (
    format_timestamp,
    snapshot_name,
    format_timestamped_name,
)
from cinelake.operators.calendar import join_daily
from cinelake.plans import collection, documents, events, ingest, landing, pages
from cinelake.queries.tables import read_for_parsing, read_lake, read_pages, read_table
from cinelake.scratch import new_scratch_path
from cinelake.sources.lakes import DocumentLake, PackedLake
from cinelake.sources.partitions import PartitionedFolder
from cinelake.sources.stores import ParquetStore
from cinelake.sources.topics import FolderTopics


def extract_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct movie IDs from each listing page, with their position on the page."""
    return pages.extract_listing_ids(read_table(spark, data_dir, "listing_pages"))


def extract_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract title, date, genres, runtime, score, director, poster and overview per detail page."""
    return pages.extract_detail_fields(
        read_for_parsing(spark, data_dir, "detail_pages")
    )


def extract_labelled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract status, language, budget and revenue from each detail page."""
    return pages.extract_labelled_facts(
        read_for_parsing(spark, data_dir, "detail_pages")
    )


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing page, position and fetch time of each movie in each crawl."""
    fetches = read_table(spark, data_dir, "detail_pages").filter(pages.succeeded())
    fetches = fetches.select("crawl_date", "movie_id", *pages.FETCH_ORDER)
    return pages.add_provenance(extract_listing_ids(spark, data_dir), fetches)


def crawl_pages_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored pages into one CSV dataset per crawl and read the result back."""
    path = new_scratch_path(spark, "crawls")
    landing.write_crawl_csv(
        pages.build_crawl_records(*read_pages(spark, data_dir)), path
    )
    return landing.read_crawl_csv(spark, path)


def collect_notebook_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten analysis fields for every listed movie and save them as CSV."""
    movies = pages.build_movie_collection(*read_pages(spark, data_dir))
    return collection.save_collection(movies, new_scratch_path(spark, "collection"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a record number and batch to every crawl row."""
    crawl_rows = read_table(spark, data_dir, "crawl_rows")
    return documents.assign_batches(
        crawl_rows.select("crawl_date", "page", "page_index", "id")
    )


def nest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each crawl row's provenance fields in a JSON ``metadata`` column."""
    nested = documents.nest_metadata(read_table(spark, data_dir, "crawl_rows"))
    return nested.withColumn("metadata", F.to_json("metadata"))


def sink_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawl rows as JSON documents and return a summary of each batch."""
    lake = DocumentLake(spark, new_scratch_path(spark, "documents"))
    lake.write(documents.to_documents(read_table(spark, data_dir, "crawl_rows")))
    batches = lake.documents().groupBy("load_date", "batch")
    return batches.agg(
        F.count("*").alias("documents"),
        F.min("record_no").alias("first_record"),
        F.min("metadata.page").alias("first_page"),
        F.max("metadata.page").alias("last_page"),
    )


def format_run_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the run timestamp, snapshot name and event key of each crawl."""
    return ingest.get_run_times(read_table(spark, data_dir, "crawl_rows")).select(
        "load_date",
        format_timestamp("run_time").alias("run_time"),
        snapshot_name("run_time").alias("snapshot"),
        format_timestamped_name(events.NEW_DATA, "run_time").alias("event_key"),
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every daily crawl and return the landed documents with their snapshot and event key."""
    root = new_scratch_path(spark, "ingest")
    lake = DocumentLake(spark, f"{root}/lake")
    topics = FolderTopics(spark, f"{root}/topics")
    run_log = ingest.RunLog(ParquetStore(spark, f"{root}/runs"))
    runs = ingest.ingest_pages(
        *read_pages(spark, data_dir), lake, f"{root}/archive", topics, run_log
    )
    return join_daily(documents.flatten_metadata(lake.documents()), runs, "load_date")


def land_lake_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the staged JSON files, partitioned by load date, and return the lake's files."""
    lake = PackedLake(spark, new_scratch_path(spark, "lake"))
    lake.land(landing.get_staged_files(read_table(spark, data_dir, "lake_files")))
    return lake.files()


def archive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each day's staged files to a timestamped snapshot and return the archive."""
    uploads = read_table(spark, data_dir, "lake_files")
    staged_files = landing.get_staged_files(uploads)
    run_times = landing.last_upload_times(uploads)
    return landing.archive_snapshot(
        staged_files, run_times, new_scratch_path(spark, "archive")
    )


def land_and_archive_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and archive the staged files, and report whether each archived file is in the lake."""
    root = new_scratch_path(spark, "landing")
    uploads = read_table(spark, data_dir, "lake_files")
    return landing.land_and_archive(
        uploads, PackedLake(spark, f"{root}/lake"), f"{root}/archive"
    )


def scan_json_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's current documents into string fields, flagging malformed files as corrupt."""
    return documents.parse_documents(read_lake(spark, data_dir).files()).drop("body")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record lake files that violate warehouse key or length constraints, by load date."""
    lake = read_lake(spark, data_dir)
    violations = documents.check_constraints(lake.files())
    table = PartitionedFolder(
        spark, new_scratch_path(spark, "violations"), violations.schema, ["load_date"]
    )
    table.replace(violations, lake.days())
    return table.read()


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into a columnar table and summarize each day's uploads."""
    uploads = read_table(spark, data_dir, "lake_files")
    return landing.compact_lake(uploads, new_scratch_path(spark, "compacted"))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an event for every landing and successful load, and return the decoded events."""
    topics = FolderTopics(spark, new_scratch_path(spark, "topics"))
    logs = read_table(spark, data_dir, "task_events"), read_table(
        spark, data_dir, "etl_log"
    )
    topics.send(events.build_trigger_messages(*logs))
    return events.decode_events(topics.read()).select(
        "topic",
        "msg_key",
        "status",
        format_timestamp("event_time").alias("sent_for"),
        "source",
    )
