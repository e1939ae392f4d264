"""Land crawls and staged files in the lake, archive them, and compact the lake for analysis."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.clock import snapshot_name
from cinelake.operators.calendar import collect_distinct_dates, join_daily
from cinelake.plans.documents import parse_documents, to_documents
from cinelake.schemas import FILE_KEY, TEXT_COLUMNS
from cinelake.scratch import materialize, temporary_checkpoint
from cinelake.sources.csv_files import daily_csv_folder, scan_csv
from cinelake.sources.lakes import (
    DocumentLake,
    PackedLake,
    get_latest_uploads,
    is_json_file,
)
from cinelake.sources.partitions import PartitionedFolder

CRAWL_CSV_SCHEMA = (
    f"id bigint, {TEXT_COLUMNS}, page int, page_index int, time_craw timestamp_ntz"
)


def write_crawl_csv(
    crawl_rows: DataFrame, path: str, days: Collection[date] = ()
) -> None:
    """Overwrite each crawl's CSV partition, and clear partitions for any ``days`` without rows."""
    csv_folder = daily_csv_folder(
        crawl_rows.sparkSession, path, crawl_rows.schema, "crawl_date"
    )
    csv_folder.replace(crawl_rows, days)


def read_crawl_csv(
    spark: SparkSession, path: str, crawl_date: date | None = None
) -> DataFrame:
    """Read one crawl's CSV if ``crawl_date`` is given, otherwise all ``crawl_date=`` partitions."""
    aliases = {"index": "page_index"}
    if crawl_date is None:
        return scan_csv(spark, path, f"{CRAWL_CSV_SCHEMA}, crawl_date date", aliases)
    rows = scan_csv(spark, path, CRAWL_CSV_SCHEMA, aliases)
    return rows.withColumn("crawl_date", F.lit(crawl_date))


def convert_csv_to_json_batches(
    spark: SparkSession,
    csv_path: str,
    target: DocumentLake,
    crawl_date: date | None = None,
) -> None:
    """Overwrite each crawl's documents with its rows from ``csv_path``, in batches of 20."""
    # Row numbering scans the input twice (to sample and to sort) and then materializes its own
    # copy, so a temporary checkpoint is enough.
    with temporary_checkpoint(read_crawl_csv(spark, csv_path, crawl_date)) as parsed:
        documents = to_documents(parsed)
    target.write(documents, [crawl_date] if crawl_date else [])


def archive_snapshot(
    df: DataFrame, run_times: DataFrame, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Write each load date's rows to a snapshot partition named after its ``run_time``.

    Earlier snapshots are retained. Returns the full archive.
    """
    snapshot_names = run_times.select(
        "load_date", snapshot_name("run_time").alias("snapshot")
    )
    snapshots = join_daily(df, snapshot_names, "load_date")
    partition_by = ["load_date", "snapshot"]
    archive = PartitionedFolder(
        df.sparkSession, path, snapshots.schema, partition_by, file_format
    )
    archive.overwrite(snapshots)
    return archive.read()


def get_staged_files(uploads: DataFrame) -> DataFrame:
    """Return the latest upload of each file, replacing a null body with an empty string."""
    return get_latest_uploads(uploads).fillna("", ["body"])


def last_upload_times(uploads: DataFrame) -> DataFrame:
    """Return the latest upload timestamp for each load date as ``run_time``."""
    return uploads.groupBy("load_date").agg(F.max("uploaded_at").alias("run_time"))


def land_and_archive(
    uploads: DataFrame, lake: PackedLake, archive_path: str
) -> DataFrame:
    """Land the staged JSON files and archive all staged files.

    Returns the archive with a ``landed`` flag indicating whether each file is in the lake.
    """
    staged = materialize(get_staged_files(uploads))
    lake.land(staged)
    archived = archive_snapshot(staged, last_upload_times(uploads), archive_path)
    join_keys = [*FILE_KEY, "upload_id"]
    landed = lake.files().select(*join_keys, F.lit(True).alias("landed"))
    return (
        archived.join(landed, join_keys, "left")
        .fillna(False, ["landed"])
        .select(*join_keys, "landed", "snapshot", "body")
    )


def compact_lake(uploads: DataFrame, folder: str) -> DataFrame:
    """Compact the load dates in ``uploads`` into a columnar table; return reconciliation counts.

    The table is written to ``<folder>/documents``; corrupt files go to ``<folder>/quarantine``.
    """
    days = collect_distinct_dates(uploads, "load_date")
    parsed = parse_documents(get_latest_uploads(uploads.filter(is_json_file())))
    parsed = materialize(
        parsed.withColumn("body", F.when(F.col("corrupt"), F.col("body")))
    )

    def overwrite_partitions(name: str, df: DataFrame) -> DataFrame:
        table = PartitionedFolder(
            df.sparkSession, f"{folder}/{name}", df.schema, ["load_date"]
        )
        table.replace(df, days)
        return table.read(days)

    documents = overwrite_partitions(
        "documents", parsed.filter(~F.col("corrupt")).drop("corrupt", "body")
    )
    corrupt = overwrite_partitions(
        "quarantine", parsed.filter("corrupt").select("upload_id", *FILE_KEY, "body")
    )
    upload_counts = uploads.groupBy("load_date").agg(
        F.count("*").alias("uploads"), F.count_if(~is_json_file()).alias("skipped")
    )
    document_stats = documents.groupBy("load_date").agg(
        F.count("*").alias("documents"),
        F.sum(F.length("overview")).alias("overview_chars"),
    )
    corrupt_counts = corrupt.groupBy("load_date").agg(F.count("*").alias("corrupt"))
    replaced_count = (
        F.col("uploads") - F.col("skipped") - F.col("corrupt") - F.col("documents")
    )
    return (
        join_daily(
            join_daily(upload_counts, corrupt_counts, "load_date"),
            document_stats,
            "load_date",
        )
        .fillna(0)
        .withColumn("replaced", replaced_count)
        .select(
            *upload_counts.columns, "replaced", "corrupt", "documents", "overview_chars"
        )
    )
