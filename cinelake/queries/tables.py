"""Query helpers for reading input tables and creating writable stores."""

from pyspark.sql import DataFrame, SparkSession

from cinelake.plans.search import Catalog
from cinelake.schemas import TABLES, WAREHOUSE_TABLES
from cinelake.scratch import new_scratch_path
from cinelake.sources.lakes import UploadTable
from cinelake.sources.stores import BranchStore, ParquetStore

MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with at least one partition per core, to parallelize expensive per-row work."""
    df = read_table(spark, data_dir, table)
    min_partitions = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a file stream, capping micro-batch size to limit reprocessing on restart."""
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the three warehouse tables as a catalog."""
    return Catalog(*(read_table(spark, data_dir, table) for table in WAREHOUSE_TABLES))


def read_pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored listing pages and detail pages."""
    listing_pages = read_table(spark, data_dir, "listing_pages")
    return listing_pages, read_for_parsing(spark, data_dir, "detail_pages")


def read_lake(spark: SparkSession, data_dir: str) -> UploadTable:
    """Return a lake backed by the uploads in ``lake_files``."""
    return UploadTable(read_table(spark, data_dir, "lake_files"))


def branch_warehouse(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> BranchStore:
    """Create a writable branch of the three warehouse tables and ``extra_tables``."""
    base_tables = {
        name: read_table(spark, data_dir, name)
        for name in (*WAREHOUSE_TABLES, *extra_tables)
    }
    return BranchStore(spark, new_scratch_path(spark, "warehouse"), base_tables)


def stored(table: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``table`` in a new Parquet store and read it back."""
    store = ParquetStore(df.sparkSession, new_scratch_path(df.sparkSession, "tables"))
    store.replace(table, df)
    return store.read(table)
