"""Table stores that let jobs read, append to and replace named tables on any storage backend.

Stores do not support concurrent writers.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.operators.joins import counted_lookup
from cinelake.schemas import TABLES
from cinelake.sources import files
from cinelake.sources.partitions import as_schema, empty_dataframe


class TableStore(ABC):
    """Base class for a set of tables, such as a warehouse or a replica."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def tables(self) -> list[str]:
        """Return the sorted names of the existing tables."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows. A declared but missing table reads as empty; other errors are raised."""

    @abstractmethod
    def create(self, table: str, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which may be derived from that table."""

    def keys(self, table: str, column: str) -> DataFrame:
        """Return the values of ``column``, possibly with duplicates."""
        return self.read(table).select(column)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Atomically delete the rows matching the single-column DataFrame ``keys``."""
        self.replace(
            table, counted_lookup(self.read(table), keys, keys.columns, "left_anti")
        )

    def take_back(self, table: str, keys: DataFrame) -> None:
        """Roll back appended rows. Like :meth:`delete`, but may commit once per affected append."""
        self.delete(table, keys)

    def _missing(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise LookupError(f"there is no table {table}")
        return empty_dataframe(self.spark, TABLES[table])


class ParquetStore(TableStore):
    """Parquet-backed tables with blue-green replacement.

    A table is stored in ``<root>/<table>/blue`` or ``green``. A replacement is written to the
    inactive folder and committed by a marker file that holds the schema and has a higher
    generation. An interruption therefore leaves either the old or the new table, never a mix. A
    DataFrame read before a replacement stays valid until the next one.

    Each append is committed atomically as a subfolder. Spark's append mode would also commit the
    completed tasks of a previously killed job, duplicating their rows. A rollback writes a new
    version of only the subfolders that contain the affected rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root

    def tables(self) -> list[str]:
        markers = files.find(self.spark, self.root, "*/*/_generation_*")
        return sorted({marker.split("/")[0] for marker in markers})

    def read(self, table: str) -> DataFrame:
        generation = self._generation(table)
        if generation is None:
            return self._missing(table)
        folder = self._folder(table, generation)
        schema = self._schema(table, generation)
        names = ["part-*"] * bool(
            files.find(self.spark, folder, "part-*")
        ) + self._appends(folder)
        if not names:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{folder}/{name}" for name in names)
        )

    def create(self, table: str, schema: StructType | str) -> None:
        if self._generation(table) is None:
            self._publish(table, 0, as_schema(schema))

    def append(self, table: str, df: DataFrame) -> None:
        self.create(table, df.schema)
        generation = self._generation(table)
        conformed_df = df.to(self._schema(table, generation))
        folder = self._folder(table, generation)
        name = f"appended-{uuid.uuid4().hex}"
        with files.drafted(self.spark, folder, name) as tmp_dir:
            conformed_df.write.parquet(tmp_dir)

    def replace(self, table: str, df: DataFrame) -> None:
        generation = (self._generation(table) or 0) + 1
        df.write.parquet(self._folder(table, generation), "overwrite")
        self._publish(table, generation, df.schema)

    def take_back(self, table: str, keys: DataFrame) -> None:
        df = ParquetStore.read(self, table)
        key_dirs = df.select(
            *keys.columns, F.split_part(F.input_file_name(), F.lit("/"), F.lit(-2))
        )
        matched_dirs = (
            key_dirs.join(keys, keys.columns, "left_semi")
            .drop(*keys.columns)
            .distinct()
        )
        dir_names = {name for (name,) in matched_dirs.collect()}
        folder = self._folder(table, self._generation(table) or 0)
        if not dir_names <= set(self._appends(folder)):
            self.delete(table, keys)
            return
        for name in dir_names:
            appended_df = self.spark.read.schema(df.schema).parquet(f"{folder}/{name}")
            stem, _, version = name.partition(".")
            with files.drafted(
                self.spark, folder, f"{stem}.{int(version or 0) + 1:06}"
            ) as tmp_dir:
                counted_lookup(
                    appended_df, keys, keys.columns, "left_anti"
                ).write.parquet(tmp_dir)

    def _appends(self, folder: str) -> list[str]:
        """List the latest version of each appended subfolder."""
        names = files.find(self.spark, folder, "appended-*")
        return list({name.partition(".")[0]: name for name in names}.values())

    def _generation(self, table: str) -> int | None:
        markers = files.find(self.spark, f"{self.root}/{table}", "*/_generation_*")
        return max((int(marker.rpartition("_")[2]) for marker in markers), default=None)

    def _folder(self, table: str, generation: int) -> str:
        return f"{self.root}/{table}/{'green' if generation % 2 else 'blue'}"

    def _schema(self, table: str, generation: int) -> StructType:
        marker = f"{self._folder(table, generation)}/_generation_{generation}"
        return StructType.fromJson(json.loads(files.read_marker(self.spark, marker)))

    def _publish(self, table: str, generation: int, schema: StructType) -> None:
        folder = self._folder(table, generation)
        name = f"_generation_{generation}"
        files.write_marker(self.spark, folder, name, schema.toNullable().json())


class BranchStore(ParquetStore):
    """A writable, zero-copy branch of the tables in ``base``.

    Only changes are written under ``root``, so a job can be run against read-only tables.
    """

    def __init__(self, spark: SparkSession, root: str, base: Mapping[str, DataFrame]):
        super().__init__(spark, root)
        self.base = base

    def tables(self) -> list[str]:
        return sorted({*super().tables(), *self.base})

    def read(self, table: str) -> DataFrame:
        generation = self._generation(table)
        if table in self.base and generation is None:
            return self.base[table]
        if table in self.base and generation == 0:
            return self.base[table].unionByName(super().read(table))
        return super().read(table)
