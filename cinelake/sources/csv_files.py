"""UTF-8 CSV I/O with headers, preserving quotes, backslashes, newlines and surrounding spaces."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinelake.sources.files import read_first_lines, require_output_folder
from cinelake.sources.partitions import PartitionedFolder, as_schema, empty_dataframe

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Multiline CSV files are not splittable, so cap their size to keep reads parallel.
    "maxRecordsPerFile": 500_000,
}


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    aliases: Mapping[str, str] | None = None,
    mixed: bool = False,
) -> DataFrame:
    """Read a CSV file or folder; empty cells become null.

    Columns in ``schema`` are matched to each file's header, ignoring case and order, or read from
    ``<column>=<value>`` partition folders. ``aliases`` maps alternative header names to columns;
    unknown headers are ignored. A missing column, duplicate column or malformed header raises a
    ``ValueError`` naming the file.

    With ``mixed``, files are discovered recursively and need only one of the columns; the rest are
    null. Without a ``schema``, all files need the same header, and an extra pass infers the types.
    """
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).csv(
            path, inferSchema=True, enforceSchema=False
        )
    schema, aliases = as_schema(schema), aliases or {}
    header_map = {
        header.lower(): name for header, name in aliases.items() if name in schema.names
    }
    header_map |= {name.lower(): name for name in schema.names}
    lines = spark.read.text(path, recursiveFileLookup=mixed)
    partition_cols = lines.columns[1:]
    options = CSV_OPTIONS | ({"basePath": path} if partition_cols else {})

    def read_file_group(header: str, paths: list[str]) -> DataFrame:
        names = [
            header_map.get(cell.lower())
            for cell in next(csv.reader([header.lstrip("\ufeff")]))
        ]
        matched_cols = [name for name in names if name]
        missing_cols = [
            name
            for name in schema.names
            if name not in (*matched_cols, *partition_cols)
        ]
        if len(set(matched_cols)) < len(matched_cols) or header.count('"') % 2:
            raise ValueError(
                f"{paths[0]} has a column twice, or a broken header: {header}"
            )
        if not matched_cols or (missing_cols and not mixed):
            raise ValueError(f"{paths[0]} lacks the columns {', '.join(missing_cols)}")
        fields = [
            schema[name] if name else StructField(f"_unknown_{index}", StringType())
            for index, name in enumerate(
                None if name in partition_cols else name for name in names
            )
        ]
        escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        df = spark.read.options(**options).csv(escaped_paths, StructType(fields))
        return df.withColumns(dict.fromkeys(missing_cols, F.lit(None))).select(
            *schema.names
        )

    dfs = [read_file_group(*group) for group in _files_by_header(lines).items()]
    return reduce(DataFrame.union, dfs, empty_dataframe(spark, schema))


def sink_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV in parallel, overwriting the folder at ``path``."""
    require_output_folder(df.sparkSession, path)
    df.write.options(**CSV_OPTIONS).csv(path, "overwrite")


def daily_csv_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    date_col: str,
    rebalance: bool = True,
) -> PartitionedFolder:
    """Return a CSV dataset partitioned by ``date_col``."""
    return PartitionedFolder(
        spark, path, schema, [date_col], "csv", CSV_OPTIONS, rebalance
    )


def _files_by_header(lines: DataFrame) -> dict[str, list[str]]:
    """Group the non-empty input files of ``lines`` by header, without scanning whole files."""
    paths = [unquote(uri) for uri in sorted(set(lines.inputFiles()))]
    paths_by_header = defaultdict(list)
    for path, header in zip(paths, read_first_lines(lines.sparkSession, paths)):
        if header:
            paths_by_header[header].append(path)
    return paths_by_header
