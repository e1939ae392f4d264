"""Read folders recursively into one row per file, including files that Spark's readers skip."""

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.scratch import materialize, materialize_with_count, temporary_folder
from cinelake.sources import files

_SCHEME_AND_HOST = "^[^/]*(?://[^/]*)?"
_HIDDEN_PATH_PATTERN = re.compile(r"/[_.]|\._COPYING_(?:/|$)")
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_FILE_LISTING_SCHEMA = "address string, path string, modified bigint"


def read_whole_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Return each file's absolute ``path``, ``modified`` time (epoch milliseconds) and ``body``.

    Spark skips empty files and names starting with ``_`` or ``.``. If the row count does not match
    the file count, the skipped files are listed explicitly and then read in Spark tasks.
    """
    df, row_count = materialize_with_count(_read_visible_files(spark, folders))
    resolved = [files.resolve_hadoop_path(spark, folder) for folder in folders]
    if row_count == sum(
        fs.getContentSummary(folder).getFileCount() for fs, folder in resolved
    ):
        return df
    return df.union(
        materialize(_read_skipped_files(spark, folders).join(df, "path", "left_anti"))
    )


def _read_visible_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    encoded_path = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    return spark.read.text(paths, wholetext=True, recursiveFileLookup=True).select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias("path"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
        F.col("value").alias("body"),
    )


def _read_skipped_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read empty files, hidden files and files in hidden folders.

    Spark can read a file in a hidden folder by its explicit path, but never a hidden file.
    """
    empty, visible, mounted, remote = [], [], [], []
    for folder in folders:
        for uri, path, modified, length in _list_skipped_files(spark, folder):
            if not length:
                empty.append((path, modified, ""))
            elif not _HIDDEN_PATH_PATTERN.search(path, path.rindex("/")):
                visible.append(_GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", uri))
            else:
                hidden = mounted if uri.startswith("file:") else remote
                hidden.append((uri, path, modified))
    df = spark.createDataFrame(empty, "path string, modified bigint, body string")
    for reader, entries in (
        (_read_visible_files, visible),
        (_read_mounted_files, mounted),
        (_read_staged_copies, remote),
    ):
        if entries:
            df = df.union(reader(spark, entries))
    return df


def _read_mounted_files(
    spark: SparkSession, listed: list[tuple[str, str, int]]
) -> DataFrame:
    read_body = F.udf(lambda path: Path(path).read_bytes().decode(errors="replace"))
    return spark.createDataFrame(listed, _FILE_LISTING_SCHEMA).select(
        "path", "modified", read_body("path")
    )


def _read_staged_copies(
    spark: SparkSession, listed: list[tuple[str, str, int]]
) -> DataFrame:
    """Read remote hidden files by copying them to non-hidden temporary paths.

    Hadoop performs the copy because Python tasks cannot open Hadoop file systems directly.
    """
    copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
    hadoop_conf = spark._jsc.hadoopConfiguration()
    indexed_files = [(str(index), *file) for index, file in enumerate(listed)]
    with temporary_folder(spark, "hidden") as folder:
        for name, uri, _, _ in indexed_files:
            target = files.resolve_hadoop_path(spark, f"{folder}/{name}")
            copy(*files.resolve_hadoop_path(spark, uri), *target, False, hadoop_conf)
        copies = _read_visible_files(spark, [folder])
        copies = copies.select(F.substring_index("path", "/", -1).alias("name"), "body")
        originals = spark.createDataFrame(
            indexed_files, f"name string, {_FILE_LISTING_SCHEMA}"
        )
        return materialize(
            originals.join(copies.hint("merge"), "name").drop("name", "address")
        )


def _list_skipped_files(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, str, int, int]]:
    fs, root = files.resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(root).toUri().getPath()
    listing = fs.listFiles(root, True)
    while listing.hasNext():
        status = listing.next()
        path = status.getPath().toUri().getPath()
        length = status.getLen()
        if not length or _HIDDEN_PATH_PATTERN.search(path, len(prefix)):
            yield status.getPath().toString(), path, status.getModificationTime(), length
