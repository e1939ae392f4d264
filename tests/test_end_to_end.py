"""End-to-end tests for the daily ingestion run, including injected failures."""

import json

import pytest

from cinelake.plans.end_to_end import pages_to_recommendations
from cinelake.plans.events import announcements, decode_events
from cinelake.plans.ingest import RunLog, ingest_pages
from cinelake.plans.runs import task_status_report
from cinelake.queries import search
from cinelake.queries.definitions import expand_sql_template
from cinelake.queries.tables import read_pages
from cinelake.schemas import TABLES, TEXT_FIELDS
from cinelake.sources.lakes import DocumentLake
from cinelake.sources.stores import ParquetStore
from cinelake.sources.topics import FolderTopics
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    failing,
    read_rows,
    run_sql,
    collect_tuples,
    write_table,
)

LAKE_SEARCH_SQL = """
WITH landed AS (SELECT load_date FROM lake_files),
accepted AS {{accepted_movies landed}},
movie_info AS {{parent_rows accepted}},
director_info AS (SELECT id AS movie_id, director AS director_name FROM accepted),
movie_genres AS (
    SELECT id AS movie_id, trim(unnest(string_split(genre, ',')), ' ') AS genre FROM accepted)
SELECT * FROM {{recommend_movies}}
"""


def compute_expected_results(pages_dir, output_dir):
    """Ingest the pages with the brute-force crawler, then run the load and search in SQL."""
    pages = read_rows(pages_dir, "listing_pages"), read_rows(pages_dir, "detail_pages")
    files = [
        (
            i,
            record[-1],
            1,
            f"{i}.json",
            None,
            json.dumps(dict(zip(("id", *TEXT_FIELDS), record))),
        )
        for i, record in enumerate(brute_force.crawl_records(*pages))
    ]
    for table in TABLES:
        write_table(
            output_dir / f"{table}.parquet",
            table,
            files if table == "lake_files" else [],
        )
    _, expected = run_sql(output_dir, expand_sql_template(LAKE_SEARCH_SQL))
    assert expected
    return expected


@pytest.fixture
def daily_run(spark, odd_dir, tmp_path):
    return {
        "lake": DocumentLake(spark, f"{tmp_path}/lake"),
        "archive_path": f"{tmp_path}/archive",
        "topics": FolderTopics(spark, f"{tmp_path}/topics"),
        "log": RunLog(ParquetStore(spark, f"{tmp_path}/runs")),
        **dict(zip(("listing_pages", "detail_pages"), read_pages(spark, odd_dir))),
    }


def test_failed_lake_write_is_reported_and_publishes_no_event(daily_run):
    with failing(daily_run["lake"], "write"):
        ingest_pages(**daily_run)
    assert daily_run["topics"].read().isEmpty()
    report_df = task_status_report(daily_run["log"].store.read("task_events")).filter(
        "duration_s > 0"
    )
    assert_same_rows(
        collect_tuples(report_df, "task_id", "status", "error"),
        [
            ("craw_data", "success", None),
            ("convert_to_json", "success", None),
            ("load_to_datalake", "failed", "stopped by the test"),
        ],
    )


def test_crawl_spanning_midnight_publishes_event_for_crawl_date(daily_run):
    (run,) = ingest_pages(**daily_run, days=[day(1), day(8)]).collect()
    assert run["event_key"].startswith(f"new_data_{day(2):%Y%m%d}")
    messages_df = daily_run["topics"].read()
    assert collect_tuples(messages_df, "msg_key") == [(run["event_key"],)]
    assert collect_tuples(announcements(decode_events(messages_df))) == [(day(1),)]
    assert daily_run["lake"].days() == [day(1)]
    archive_counts_df = (
        messages_df.sparkSession.read.json(daily_run["archive_path"])
        .groupBy("snapshot")
        .count()
    )
    assert collect_tuples(archive_counts_df) == [
        (run["snapshot"], daily_run["lake"].files().count())
    ]
