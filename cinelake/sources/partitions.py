"""Datasets partitioned by day (or another key), with partition-level overwrites."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.sources import files


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_row = F.lit(None).cast(as_schema(schema)).alias("row")
    return spark.range(1).select(null_row).select("row.*").limit(0)


@dataclass(frozen=True)
class PartitionedFolder:
    """A dataset at ``path`` with one ``<column>=<value>`` folder level per column in ``by``.

    Partition values are dates, numbers or simple strings, and never null. Here, "partition" means
    all data under one value of the first column; a "leaf partition" is an innermost folder.

    Rows are rebalanced before writing, so small partitions get one file and large ones are split
    across tasks. Input already ordered by the partition columns can skip that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    by: Sequence[str]
    format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)
    rebalance: bool = True

    def partitions(self) -> list[str]:
        """List the existing top-level partition values as strings."""
        folders = files.find(self.spark, self.path, f"{self.by[0]}=*")
        return [folder.partition("=")[2] for folder in folders]

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all) without listing the files of other partitions."""
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            selected = set(self.partitions()).intersection(map(str, partitions))
            paths = [f"{self.path}/{self.by[0]}={value}" for value in selected]
        schema = as_schema(self.schema)
        if not paths:
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.load(
            paths, self.format, schema, basePath=self.path, **self.options
        )
        return df.select(*schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Dynamically overwrite the leaf partitions present in ``df``."""
        output_df = df.hint("rebalance", *self.by) if self.rebalance else df
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, self.format, "overwrite", list(self.by), **self.options)

    def replace(self, df: DataFrame, partitions: Collection[object] = ()) -> None:
        """Fully replace every partition present in ``df`` or listed in ``partitions``.

        Listed partitions with no rows in ``df`` are truncated. All other partitions are unchanged.
        """
        stale_folders = self._left_over(df, {str(value) for value in partitions})
        self.overwrite(df)
        for folder in stale_folders:
            empty_df = empty_dataframe(self.spark, self.schema).drop(*self.by)
            empty_df.write.save(
                f"{self.path}/{folder}", self.format, "overwrite", **self.options
            )

    def _left_over(self, df: DataFrame, requested: set[str]) -> set[str]:
        """Return the leaf folders of the replaced partitions that ``df`` would not overwrite."""
        outer, *inner = self.by
        existing_values = set(self.partitions())
        if not (existing_values if inner else existing_values & requested):
            return set()
        leaf_keys = df.select(*self.by).distinct().collect()
        written_folders = {
            "/".join(map("{}={}".format, self.by, key)) for key in leaf_keys
        }
        replaced = existing_values & (requested | {str(key[0]) for key in leaf_keys})
        patterns = [
            "/".join([f"{outer}={v}", *(f"{name}=*" for name in inner)])
            for v in replaced
        ]
        existing_folders = [
            files.find(self.spark, self.path, pattern) for pattern in patterns
        ]
        return set().union(*existing_folders) - written_folders
