"""Test top-N unseen item recommendations with and without broadcast joins."""

import pytest

from cinelake.operators.joins import counted_lookup
from cinelake.operators.unseen import top_unseen_items
from tests.support import (
    assert_same_rows,
    make_dataframe,
    measure_shuffled_rows,
    collect_tuples,
)


def collect_recommendations(members_df, ranking_df, seen_df):
    result_df = top_unseen_items(
        members_df, ranking_df, seen_df, 2, user="user", group="club", item="item"
    )
    return collect_tuples(result_df, "user", "place", "item")


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_handles_null_keys_duplicates_and_exhausted_rankings(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(counted_lookup, "__defaults__", ("inner", broadcast_rows))
    items_by_club = {"long": range(10, 30), "short": [11, 10], None: [None, 12, 13]}
    ranking_rows = [
        (club, item, rank)
        for club in items_by_club
        for rank, item in enumerate(items_by_club[club], 1)
    ]
    # Maps each user to (club, seen items, expected recommendations).
    cases = {
        1: ("long", [10, 11, 12, 13, 14], [15, 16]),
        2: ("long", [11, 11, 29, 99], [10, 12]),
        3: ("long", [], [10, 11]),
        4: ("short", [11], [10]),
        5: ("short", [10, 11], []),
        6: (None, [None], [12, 13]),
        7: ("unranked", [10], []),
        None: ("long", [10], [10, 11]),
    }
    member_rows = [(user, club) for user, (club, _, _) in cases.items()]
    seen_rows = [
        (user, item) for user, (_, items, _) in cases.items() for item in items
    ]
    actual = collect_recommendations(
        make_dataframe(spark, "user int, club string", member_rows),
        make_dataframe(spark, "club string, item int, rank bigint", ranking_rows),
        make_dataframe(spark, "user int, item int", [*seen_rows, (8, 10)]),
    )
    expected = [
        (user, *recommendation)
        for user in cases
        for recommendation in enumerate(cases[user][2], 1)
    ]
    assert_same_rows(actual, expected)


def test_empty_history_returns_top_items_and_empty_members_returns_no_rows(spark):
    members_df = make_dataframe(spark, "user int, club int", [(1, 0)])
    ranking_df = spark.range(5).selectExpr("0 AS club", "id AS item", "id + 1 AS rank")
    seen_df = make_dataframe(spark, "user int, item bigint", [])
    assert_same_rows(
        collect_recommendations(members_df, ranking_df, seen_df), [(1, 1, 0), (1, 2, 1)]
    )
    assert collect_recommendations(members_df.limit(0), ranking_df, seen_df) == []


def test_unreachable_ranks_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(counted_lookup, "__defaults__", ("inner", 2))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    members_df = session.range(4).selectExpr("id AS user", "id % 2 AS club")
    ranking_df = session.range(5000).selectExpr(
        "id % 2 AS club", "id AS item", "id DIV 2 + 1 AS rank"
    )
    seen_df = members_df.toDF("user", "item")
    actual, rows_shuffled = measure_shuffled_rows(
        spark, lambda: collect_recommendations(members_df, ranking_df, seen_df)
    )
    assert_same_rows(
        actual,
        [
            (user, position, user % 2 + 2 * position)
            for user in range(4)
            for position in (1, 2)
        ],
    )
    assert rows_shuffled < 500
