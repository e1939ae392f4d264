"""Test that jobs distribute skewed keys across tasks with adaptive query execution disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.operators.joins import counted_lookup
from cinelake.operators.unseen import top_unseen_items
from cinelake.plans.analytics import classify_by_score
from cinelake.plans.demand import answer_requests
from cinelake.plans.matching import duplicate_movie_groups
from cinelake.plans.pages import add_provenance
from cinelake.queries.tables import read_catalog, read_table
from cinelake.scratch import materialize
from tests.support import day, make_timestamp, collect_tuples

ROWS = 8000
TASKS = 16


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    return session


@pytest.fixture(autouse=True)
def too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(counted_lookup, "__defaults__", ("inner", 0))


def make_skewed_rows(session, id_col, **constants):
    """Build rows that differ only in ``id_col``, materialized to prevent constant folding."""
    df = session.range(ROWS, numPartitions=TASKS).toDF(id_col)
    return materialize(
        df.withColumns({name: F.lit(value) for name, value in constants.items()})
    )


def assert_balanced_and_count(df, *columns):
    """Assert each partition has under a third of the rows, then return counts by ``columns``."""
    rows = collect_tuples(df, F.spark_partition_id(), *columns)
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 3
    return Counter(row[1:] for row in rows)


def test_classify_by_score_balances_skewed_year_and_score(session):
    classified_df = classify_by_score(
        make_skewed_rows(session, "movie_id", release_year=2020, score=75.0)
    )
    assert assert_balanced_and_count(
        classified_df, "score_class", "year_percentile"
    ) == {("high", 1.0): ROWS}


def test_duplicate_movie_groups_balances_skewed_poster(session):
    movies_df = make_skewed_rows(
        session, "movie_id", image="/poster.jpg", name="N/A", release_year=2020
    )
    groups_df = duplicate_movie_groups(movies_df)
    assert assert_balanced_and_count(groups_df, "group_id", "group_size") == {
        (0, ROWS): ROWS
    }


def test_answer_requests_balances_skewed_search_criteria(session, odd_dir):
    empty_requests_df = read_table(session, odd_dir, "search_requests").limit(0)
    requests_df = make_skewed_rows(session, "request_id").unionByName(
        empty_requests_df, allowMissingColumns=True
    )
    results_df = answer_requests(requests_df, read_catalog(session, odd_dir))
    [((match_count,), request_count)] = assert_balanced_and_count(
        results_df, "matches"
    ).items()
    assert match_count > 0 and request_count == ROWS


def test_top_unseen_items_balances_skewed_item(session):
    members_df = make_skewed_rows(session, "user", club=0)
    seen_df = make_skewed_rows(session, "user", item=0)
    ranking_df = make_skewed_rows(session, "item", club=0).withColumn(
        "rank", F.col("item") + 1
    )
    recommendations_df = top_unseen_items(
        members_df, ranking_df, seen_df, 1, user="user", group="club", item="item"
    )
    assert assert_balanced_and_count(recommendations_df, "item") == {(1,): ROWS}


def test_add_provenance_balances_skewed_movie_id(session):
    listings_df = make_skewed_rows(
        session, "page", crawl_date=day(0), movie_id=7, page_index=1
    )
    fetches_df = make_skewed_rows(session, "fetch_id", crawl_date=day(0), movie_id=7)
    fetched_at = F.lit(make_timestamp()).cast("timestamp_ntz")
    fetches_df = fetches_df.withColumns(
        {"fetched_at": fetched_at, "version": F.col("fetch_id")}
    )
    provenance_df = add_provenance(listings_df, fetches_df)
    assert assert_balanced_and_count(provenance_df, "id", "version") == {
        (7, ROWS - 1): ROWS
    }
