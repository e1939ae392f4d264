"""Storage layouts for the date-partitioned data lake of raw JSON movie documents.

Every layout exposes the same rows: the latest ``.json`` files for the requested days, each with
``upload_id`` (unique within its day), ``load_date``, ``batch``, ``file_name`` and ``body``.
"""

import dataclasses
from collections.abc import Collection
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.calendar import collect_distinct_dates
from cinelake.operators.ranking import latest_per_key
from cinelake.schemas import FILE_KEY, TABLES, TEXT_COLUMNS
from cinelake.sources import files
from cinelake.sources.partitions import PartitionedFolder, empty_dataframe
from cinelake.sources.whole_files import read_whole_files

BATCHES_PER_FOLDER = 10_000
# Sentinel batch number for files outside a batch folder. Their name is the full relative path.
UNBATCHED = -1
DOCUMENT_SCHEMA = (
    f"load_date date, record_no bigint, batch bigint, id bigint, {TEXT_COLUMNS}, "
    "metadata struct<page: int, index: int, time_craw: string>"
)

Days = Collection[date] | None


class Lake(Protocol):
    """The read interface that a warehouse load requires from a lake."""

    def days(self, among: Days = None) -> list[date]:
        """Return the ingested load dates in ascending order, optionally limited to ``among``."""

    def files(self, days: Days = None) -> DataFrame:
        """Return the latest version of each JSON file for ``days`` (default: all days)."""


def is_json_file() -> Column:
    """Match JSON documents, excluding the temporary and log files staged alongside them."""
    return F.col("file_name").endswith(".json")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path."""
    return latest_per_key(uploads, FILE_KEY, ["upload_id"])


def read_staged_folder(spark: SparkSession, folder: str, load_date: date) -> DataFrame:
    """Read every file under ``folder``, usually ``batch_<n>/<name>``, as uploads for a day."""
    return _read_as_uploads(spark, [folder]).withColumn("load_date", F.lit(load_date))


class UploadTable:
    """A lake backed by a table with one row per upload, including superseded uploads."""

    def __init__(self, uploads: DataFrame):
        self.uploads = uploads

    def days(self, among: Days = None) -> list[date]:
        return collect_distinct_dates(self._of_days(among), "load_date")

    def files(self, days: Days = None) -> DataFrame:
        return get_latest_uploads(self._of_days(days).filter(is_json_file()))

    def _of_days(self, days: Days) -> DataFrame:
        if days is None:
            return self.uploads
        return self.uploads.filter(F.col("load_date").isin(list(days)))


class FolderLake:
    """One pretty-printed document per file, at ``<root>/<yyyy-MM-dd>/batch_<n>/<name>.json``.

    This layout is read-only: one file per movie produces too many small files at scale.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def days(self, among: Days = None) -> list[date]:
        folders = files.find(
            self.spark, self.root, "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
        )
        return _parse_days(folders, among)

    def files(self, days: Days = None) -> DataFrame:
        folders = [f"{self.root}/{day}" for day in self.days(days)]
        return _read_as_uploads(self.spark, folders).filter(is_json_file())


class PackedLake:
    """Staged files, including malformed ones, stored verbatim in Parquet partitioned by day."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = PartitionedFolder(
            spark, root, TABLES["lake_files"], ["load_date"]
        )

    def days(self, among: Days = None) -> list[date]:
        return _parse_days(self.folder.partitions(), among)

    def files(self, days: Days = None) -> DataFrame:
        return self.folder.read(days)

    def land(self, staged: DataFrame) -> None:
        """Upsert the JSON files in ``staged`` by path. Expects one row per path."""
        upserts = staged.filter(is_json_file())
        if self.days():
            existing = self.files(collect_distinct_dates(upserts, "load_date"))
            upserts = upserts.unionByName(
                existing.join(upserts, list(FILE_KEY), "left_anti")
            )
        self.folder.overwrite(upserts)


class DocumentLake:
    """Numbered documents stored as JSON Lines, partitioned by load date and batch range."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = PartitionedFolder(
            spark,
            root,
            f"{DOCUMENT_SCHEMA}, first_batch bigint",
            ["load_date", "first_batch"],
            "json",
            {"ignoreNullFields": False},
            rebalance=False,
        )

    def days(self, among: Days = None) -> list[date]:
        return _parse_days(self.folder.partitions(), among)

    def files(self, days: Days = None) -> DataFrame:
        schema = "body string, load_date date, first_batch bigint"
        lines = dataclasses.replace(self.folder, schema=schema, format="text").read(
            days
        )
        id_fields = F.json_tuple("body", "record_no", "batch").alias(
            "record_no", "batch"
        )
        return lines.select("load_date", "body", id_fields).select(
            F.nvl(F.col("record_no").try_cast("bigint"), F.xxhash64("body")).alias(
                "upload_id"
            ),
            "load_date",
            F.col("batch").try_cast("int").alias("batch"),
            F.concat(F.lit("movie_"), "record_no", F.lit(".json")).alias("file_name"),
            "body",
        )

    def write(self, documents: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite the days present in ``documents`` and truncate any others in ``days``."""
        first_batch = F.col("batch") - (F.col("batch") - 1) % BATCHES_PER_FOLDER
        self.folder.replace(documents.withColumn("first_batch", first_batch), days)

    def documents(self, days: Days = None) -> DataFrame:
        """Read the documents for ``days`` (default: all days) using the declared schema."""
        return self.folder.read(days).drop("first_batch")

    def batch(self, day: date, batch: int) -> DataFrame:
        """Read one batch of documents, pruning to the partition that contains it."""
        in_partition = F.col("first_batch").between(
            batch - BATCHES_PER_FOLDER + 1, batch
        )
        documents = self.folder.read([day]).filter(
            in_partition & (F.col("batch") == batch)
        )
        return documents.drop("first_batch")


def _parse_days(iso_dates: list[str], among: Days) -> list[date]:
    return [
        day
        for day in map(date.fromisoformat, iso_dates)
        if among is None or day in among
    ]


def _read_as_uploads(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the files under sibling ``folders``, using each folder's name as ``load_date``."""
    if not folders:
        return empty_dataframe(spark, TABLES["lake_files"])
    file_system, folder = files.resolve_hadoop_path(spark, folders[0])
    depth = file_system.makeQualified(folder).depth()
    parts = F.split("path", "/", depth + 2)
    batch_pattern = "^batch_([0-9]{1,9})/"
    batch = F.regexp_extract(parts[depth + 1], batch_pattern, 1).try_cast("int")
    return read_whole_files(spark, folders).select(
        F.xxhash64("path", "modified").alias("upload_id"),
        parts[depth].try_cast("date").alias("load_date"),
        F.coalesce(batch, F.lit(UNBATCHED)).alias("batch"),
        F.regexp_replace(parts[depth + 1], batch_pattern, "").alias("file_name"),
        F.timestamp_millis("modified").cast("timestamp_ntz").alias("uploaded_at"),
        "body",
    )
