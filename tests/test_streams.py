"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cinelake.queries.definitions import load_definition
from cinelake.queries.tables import read_table
from cinelake.streaming.crawls import LatestMovies, NewMovies, ScoreChanges
from cinelake.streaming.fetches import FetchMatches
from cinelake.streaming.requests import SearchSessions
from cinelake.streaming.runs import RunBoard
from tests.support import (
    make_dataframe,
    make_timestamp,
    collect_tuples,
    write_table,
)


def split_into_batches(rows, time_col):
    """Split rows into two batches in event-time order and a third of late arrivals from both."""
    rows = sorted(rows, key=lambda row: row[time_col])
    rng = Random(1)
    batches = ([], [], [])
    for i, row in enumerate(rows):
        is_late = i > len(rows) / 3 and rng.random() < 0.3
        batches[2 if is_late else i > len(rows) * 0.6].append(row)
    return batches


def make_observation_batch(days, score):
    crawl_metadata = {
        "crawl_date": make_timestamp(days).date(),
        "page": 1,
        "page_index": 1,
    }
    return [
        {"id": 1, "score": score, "time_craw": make_timestamp(days), **crawl_metadata}
    ]


def test_decimal_score_change_of_exactly_five_triggers_alert(spark, tmp_path):
    job = ScoreChanges(spark, str(tmp_path))
    rows = (
        make_observation_batch(0, "59.1")
        + make_observation_batch(1, "64.1")
        + make_observation_batch(2, "69.09999")
    )
    job.apply(job.prepare(make_dataframe(spark, "crawl_rows", rows)), 0)
    assert collect_tuples(job.result(), "score", "previous_score") == [(64.1, 59.1)]


def make_event(key, days, sequence_number):
    """Build a row for any streaming source table, using ``key`` as the movie, run or visitor ID."""
    return {
        **dict.fromkeys(
            ["id", "movie_id", "run_id", "visitor_id", "batch", "page_index"], key
        ),
        **dict.fromkeys(
            ["page", "upload_id", "event_id", "request_id", "fetch_id"], sequence_number
        ),
        **dict.fromkeys(
            ["time_craw", "ts", "requested_at", "fetched_at"], make_timestamp(days)
        ),
        **dict.fromkeys(["crawl_date", "load_date"], make_timestamp(days).date()),
        **{"score": None, "task_id": "task", "status": "success", "status_code": 200},
        **{"file_name": "movie.json", "body": "{}", "html": f'<a href="/movie/{key}">'},
    }


@pytest.mark.parametrize(
    ("make_job", "streamed", "rows_written"),
    [
        (LatestMovies, ["crawl_rows"], 1),
        (NewMovies, ["crawl_rows"], 2),
        (ScoreChanges, ["crawl_rows"], 3),
        (RunBoard, ["task_events"], 2),
        (SearchSessions, ["search_requests"], 2),
        (FetchMatches, ["listing_pages", "detail_pages"], 2),
    ],
)
def test_late_event_writes_only_changed_rows(
    spark, tmp_path, make_job, streamed, rows_written
):
    static_dfs = (
        [make_dataframe(spark, "movie_info", [])] if make_job is NewMovies else []
    )
    job = make_job(spark, str(tmp_path), *static_dfs)

    def apply_batch_and_list_files(batch_id, rows):
        input_dfs = [
            make_dataframe(spark, table, rows).withColumn("score", F.lit("70"))
            for table in streamed
        ]
        job.apply(job.prepare(*input_dfs), batch_id)
        return set(tmp_path.rglob("*.parquet"))

    files_before = apply_batch_and_list_files(
        0, [make_event(i % 40, i // 40, i) for i in range(200)]
    )
    files_after = apply_batch_and_list_files(1, [make_event(7, 0.5, 200)])
    assert files_before <= files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == rows_written
    )
