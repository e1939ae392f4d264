"""End-to-end pipeline: stored pages to lake, events, warehouse, replica and recommendations."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from cinelake.plans.ingest import RunLog, ingest_pages
from cinelake.plans.maintenance import replicate_tables
from cinelake.plans.search import Catalog, Criteria, recommend_movies
from cinelake.sources.lakes import DocumentLake
from cinelake.sources.stores import ParquetStore, TableStore
from cinelake.sources.topics import FolderTopics
from cinelake.streaming.listener import LoadListener


def pages_to_recommendations(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    root: str,
    criteria: Criteria,
    user: str,
    crawl_dates: Collection[date] | None = None,
    warehouse: TableStore | None = None,
    replica: TableStore | None = None,
) -> DataFrame:
    """Ingest the pages for ``crawl_dates``, run the event-triggered loads, and search the replica.

    All data is stored under ``root``, including the warehouse and replica unless they are passed
    in. Every stage is idempotent, so rerunning after an interruption returns the same result.
    """
    spark = listing_pages.sparkSession
    lake = DocumentLake(spark, f"{root}/lake")
    topics = FolderTopics(spark, f"{root}/topics")
    warehouse = warehouse or ParquetStore(spark, f"{root}/warehouse")
    replica = replica or ParquetStore(spark, f"{root}/replica")
    run_log = RunLog(ParquetStore(spark, f"{root}/runs"))

    ingest_pages(
        listing_pages,
        detail_pages,
        lake,
        f"{root}/archive",
        topics,
        run_log,
        crawl_dates,
    )
    LoadListener(lake, warehouse, f"{root}/loads", user).catch_up(topics.stream())
    replicate_tables(warehouse, replica)
    return recommend_movies(Catalog.read(replica), criteria)
