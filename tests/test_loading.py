"""Test failure recovery and idempotency of warehouse loads and updates."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from cinelake.plans import cleaning, history
from cinelake.plans.events import NEW_DATA
from cinelake.plans.loading import LoadResult, WarehouseLoader
from cinelake.plans.search import Catalog, join_catalog, read_by_genre
from cinelake.queries.definitions import load_definition
from cinelake.queries.tables import read_table
from cinelake.sources.csv_files import scan_csv
from cinelake.sources.lakes import UploadTable
from cinelake.sources.stores import ParquetStore
from cinelake.sources.topics import FolderTopics
from cinelake.streaming.catalog import CatalogListener, backfill_and_publish
from cinelake.streaming.listener import LoadListener
from tests.support import (
    assert_same_rows,
    day,
    failing,
    make_dataframe,
    make_timestamp,
    collect_tuples,
)

# Synthetic test data; the last file is intentionally truncated.
FILES = [
    (0, json.dumps({"id": 1, "name": "One(2020)", "genre": "['A', 'B']", "score": 60})),
    (0, json.dumps({"id": 2, "name": "Two", "genre": "[]", "director": "Ana"})),
    (1, json.dumps({"id": 2, "name": "Two again", "genre": "['C']", "score": 90})),
    (1, json.dumps({"id": 3, "name": "Three", "genre": "['A']", "director": "Bo"})),
    (1, '{"id": 4'),
]
EXPECTED_MOVIES = [
    (1, "One", 60.0, "N/A", "A|B"),
    (2, "Two", 60.0, "Ana", "N/A"),
    (3, "Three", 90.0, "Bo", "A"),
]


@pytest.fixture
def lake(spark):
    rows = [
        (i, day(offset), 1, f"movie_{i}.json", make_timestamp(), body)
        for i, (offset, body) in enumerate(FILES)
    ]
    return UploadTable(make_dataframe(spark, "lake_files", rows))


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetStore(spark, f"{tmp_path}/warehouse")


def read_loaded_movies(warehouse):
    catalog = Catalog.read(warehouse)
    movies_df = catalog.with_children(catalog.movies)
    return sorted(
        collect_tuples(movies_df, "movie_id", "name", "score", "directors", "genres")
    )


def read_etl_log(warehouse):
    return [entry[1:] for entry in sorted(collect_tuples(warehouse.read("etl_log")))]


@pytest.mark.parametrize("open_store", [ParquetStore])
def test_overlapping_load_inserts_only_new_movies(spark, lake, tmp_path, open_store):
    warehouse = open_store(spark, f"{tmp_path}/warehouse")
    loader = WarehouseLoader(lake, warehouse, str(tmp_path), "kim")
    assert loader.load([day(0)]) == [LoadResult(day(0), 2, 2, 3, 0)]
    assert loader.load([day(1), day(0)]) == [(day(0), 0, 0, 0, 0), (day(1), 1, 1, 1, 1)]
    assert read_loaded_movies(warehouse) == EXPECTED_MOVIES
    assert read_etl_log(warehouse) == [
        (day(offset), count, "SUCCESS", "kim")
        for offset, count in [(0, 2), (0, 0), (1, 1)]
    ]
    assert collect_tuples(loader.quarantine.read(), "rules", "body") == [
        (["corrupt"], '{"id": 4')
    ]
    assert scan_csv(spark, f"{tmp_path}/cleaned").count() == 4


def test_backfill_resumes_after_failure_between_table_writes(lake, warehouse, tmp_path):
    loader = WarehouseLoader(lake, warehouse, str(tmp_path), "kim")
    # The first day needs four appends, so the second day fails after writing movie_info.
    with failing(warehouse, "append", after=5):
        loader.backfill()
    assert read_loaded_movies(warehouse)[2] == (3, "Three", 90.0, None, None)
    assert loader.backfill() == [LoadResult(day(1), 0, 1, 1, 1)]
    assert read_loaded_movies(warehouse) == EXPECTED_MOVIES
    assert [entry[:3] for entry in read_etl_log(warehouse)] == [
        (day(0), 2, "SUCCESS"),
        (day(1), 0, "FAILED"),
        (day(1), 0, "SUCCESS"),
    ]
    assert loader.backfill() == []


def test_lake_read_error_is_logged_as_failure(lake, warehouse, tmp_path):
    with failing(lake, "files"):
        WarehouseLoader(lake, warehouse, str(tmp_path), "kim").load([day(0)])
    assert read_etl_log(warehouse) == [(day(0), 0, "FAILED", "kim")]


def test_load_listener_reconciles_out_of_order_events(spark, lake, warehouse, tmp_path):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    listener = LoadListener(lake, warehouse, f"{tmp_path}/loads", "kim")

    def publish_events(*timestamps):
        payloads = [
            json.dumps({"timestamp": str(timestamp)}) for timestamp in timestamps
        ]
        schema = "topic string, msg_key string, msg_value string"
        topics.send(
            make_dataframe(
                spark, schema, [("new_data", None, payload) for payload in payloads]
            )
        )

    publish_events(make_timestamp(1), "yesterday", make_timestamp(7))
    assert_same_rows(listener.catch_up(topics.stream()), [(2, day(1)), (3, day(1))])
    publish_events(make_timestamp(1, hours=5), make_timestamp(0))
    with failing(warehouse, "append", after=1, raised=StreamingQueryException):
        listener.catch_up(topics.stream())
    assert_same_rows(
        listener.catch_up(topics.stream()), [(1, day(0)), (2, day(0)), (3, day(1))]
    )
    assert read_loaded_movies(warehouse) == EXPECTED_MOVIES
    assert [entry[0] for entry in read_etl_log(warehouse) if "SUCCESS" in entry] == [
        day(1),
        day(0),
    ]
    assert [entry[:2] for entry in read_etl_log(warehouse) if "CORRECTED" in entry] == [
        (day(1), -1)
    ]
    assert collect_tuples(listener.unreadable.read(), "msg_value") == [
        ('{"timestamp": "yesterday"}',)
    ]


def test_imputation_counts_duplicate_movies_once(spark):
    movies = [(1, "2025", "90")] * 9 + [
        (2, "2001", "10"),
        (3, "2001", "20"),
        (4, None, None),
    ]
    rows = [
        {
            "id": movie_id,
            "release_year": year,
            "score": score,
            "page": page,
            "crawl_date": day(0),
        }
        for page, (movie_id, year, score) in enumerate(movies)
    ]
    crawl_df = make_dataframe(spark, "crawl_rows", rows)
    columns = ["release_year", "score"]
    for imputed_df in (
        cleaning.impute(crawl_df, columns),
        cleaning.clean_movies(crawl_df),
    ):
        assert collect_tuples(imputed_df.filter("id = 4"), *columns) == [(2001, 40.0)]


def test_catalog_rows_are_served_exactly_once_after_publish_and_listener_failures(
    spark, lake, warehouse, tmp_path
):
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    loader = WarehouseLoader(lake, warehouse, f"{tmp_path}/loads", "kim")
    listener = CatalogListener(warehouse, f"{tmp_path}/catalog", f"{tmp_path}/listener")
    with failing(topics, "send"):
        list(backfill_and_publish(loader, topics))
    assert loader.due_days() == [day(1)] and topics.read().isEmpty()
    for _ in backfill_and_publish(loader, topics):
        with failing(
            listener, "answer", completing=True, raised=StreamingQueryException
        ):
            listener.catch_up(topics.stream())
        listener.catch_up(topics.stream())
    assert list(backfill_and_publish(loader, topics)) == []

    topics.send(topics.read().select("topic", "msg_key", "msg_value"))
    first_key, second_key = (
        f"update_warehouse_{day(offset):%Y%m%d}000000" for offset in (0, 1)
    )
    assert_same_rows(
        listener.catch_up(topics.stream()).select("movie_id", "genre", "msg_key"),
        [
            (1, "A", first_key),
            (1, "B", first_key),
            (2, "N/A", first_key),
            (3, "A", second_key),
        ],
    )
    served_df = read_by_genre(spark, listener.path)
    assert_same_rows(served_df, collect_tuples(join_catalog(Catalog.read(warehouse))))
