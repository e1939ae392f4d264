"""Folder listing and small marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_OUTPUT_NAME_PATTERN = r"\.?(part-\d|_SUCCESS|_temporary|spark-staging-)|\w+="
_CHUNK_BYTES = 512
_MAX_OPEN_FILES = 16


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``, relative to ``folder``."""
    file_system, glob_path = resolve_hadoop_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def require_output_folder(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting ``path`` would delete anything but Spark output."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    unexpected_names = [
        name
        for name in find(spark, path, "*")
        if not re.match(_OUTPUT_NAME_PATTERN, name)
    ]
    if unexpected_names or file_system.isFile(hadoop_path):
        raise FileExistsError(
            f"{path} holds files that no job wrote; give an empty or new folder"
        )


@contextmanager
def drafted(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a hidden temporary path, then rename it to ``name`` to commit the write atomically."""
    path = f"{folder}/_draft_{uuid.uuid4().hex}"
    file_system, temp_path = resolve_hadoop_path(spark, path)
    try:
        yield path
        if not file_system.rename(
            temp_path, resolve_hadoop_path(spark, f"{folder}/{name}")[1]
        ):
            raise OSError(f"could not create {folder}/{name}")
    except Exception:
        file_system.delete(temp_path, True)
        raise


def write_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a small file atomically."""
    with drafted(spark, folder, name) as path:
        file_system, temp_path = resolve_hadoop_path(spark, path)
        with closing(file_system.create(temp_path)) as stream:
            stream.write(content)


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Write a small text file atomically."""
    write_file(spark, folder, name, text.encode())


def read_file(spark: SparkSession, path: str) -> bytes:
    """Return the content of a small file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a small file."""
    return read_file(spark, path).decode()


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the first non-empty line of each UTF-8 file, or ``""``, without reading the rest.

    Compression, line endings and byte order marks are handled as in Spark's text reader.
    """
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    open_stream = codec_streams.createInputStream
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def read_line(path: str) -> str:
        hadoop_path = path_class(path)
        # A zero-byte file is not a valid compressed stream.
        if (
            not hadoop_path.getFileSystem(hadoop_conf)
            .getFileStatus(hadoop_path)
            .getLen()
        ):
            return ""
        with closing(open_stream(hadoop_conf, hadoop_path)) as stream:
            return _read_first_line(stream)

    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        return list(pool.map(read_line, paths))


def _read_first_line(stream: JavaObject) -> str:
    buffer = stream.readNBytes(_CHUNK_BYTES).removeprefix(BOM_UTF8).lstrip(b"\r\n")
    while not (b"\n" in buffer or b"\r" in buffer) and (
        chunk := stream.readNBytes(_CHUNK_BYTES)
    ):
        buffer = (buffer + chunk).lstrip(b"\r\n")
    return buffer.splitlines()[0].decode(errors="replace") if buffer else ""
