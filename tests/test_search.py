import re
from collections import Counter

import pytest

from cinelake.plans import demand, search
from cinelake.plans.search import Criteria
from cinelake.queries.definitions import load_definition
from cinelake.queries.tables import read_catalog, read_table
from tests.support import assert_same_rows, get_query_plan, run_sql, collect_tuples


@pytest.fixture
def catalog(spark, odd_dir):
    return read_catalog(spark, odd_dir)


@pytest.mark.parametrize(
    ("criteria", "condition"),
    [
        (Criteria("", 0, "", 0, 0), "true"),
        (
            Criteria(None, 2024, "Haskari"),
            "release_year = 2024 AND language = 'Haskari'",
        ),
        (Criteria(genre="drama", score=69.995), "genre = 'drama' AND score >= 70"),
        (Criteria(genre="DRAMA"), "false"),
    ],
)
def test_recommend_movies_filters_by_provided_criteria_and_sorts(
    catalog, odd_dir, criteria, condition
):
    columns, expected = run_sql(
        odd_dir,
        f"FROM ({load_definition('format_results')}) WHERE {condition} "
        "ORDER BY release_year DESC NULLS FIRST, movie_id, genre, director_name",
    )
    result_df = search.recommend_movies(catalog, criteria)
    assert (result_df.columns, collect_tuples(result_df)) == (columns, expected)


def test_pick_rows_avoids_take_ordered_for_large_offsets(catalog, odd_dir):
    _, sorted_rows = run_sql(odd_dir, load_definition("sort_newest_first"))
    selected_df = search.pick_rows(
        search.join_catalog(catalog), [0, 700, search.HEAD_ROWS]
    )
    assert "TakeOrdered" not in get_query_plan(selected_df)
    assert_same_rows(
        selected_df, [(offset, *sorted_rows[offset]) for offset in (0, 700)]
    )


def test_genre_partitions_are_pruned_on_read_and_dropped_when_empty(
    spark, catalog, tmp_path
):
    joined_df = search.join_catalog(catalog)
    search.publish_by_genre(catalog, str(tmp_path))
    for genre in ("drama", "", "a/b=c"):
        published_df = search.read_by_genre(spark, str(tmp_path), genre)
        assert "PartitionFilters: [isnotnull(genre_key" in get_query_plan(published_df)
        assert_same_rows(
            published_df, collect_tuples(joined_df.filter(joined_df["genre"] == genre))
        )
    heist_catalog = catalog._replace(genres=catalog.genres.filter("genre = 'Heist'"))
    search.publish_by_genre(heist_catalog, str(tmp_path))
    assert set(collect_tuples(search.read_by_genre(spark, str(tmp_path)), "genre")) == {
        ("Heist",)
    }


def test_skewed_join_key_causes_no_extra_shuffle_or_oversized_partition(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    catalog = read_catalog(session, odd_dir)
    movie_id = catalog.directed_movies().first()["movie_id"]
    skewed_df = session.range(200_000).selectExpr(
        f"{movie_id}L AS movie_id", "'Drama' AS genre"
    )
    result_df = search.recommend_movies(
        catalog._replace(genres=skewed_df), Criteria(genre="Drama")
    )
    shuffle_counts = Counter(
        re.findall(r"(hash|range)partitioning", get_query_plan(result_df))
    )
    assert shuffle_counts == {"hash": 3, "range": 1}
    partition_sizes = Counter(
        collect_tuples(result_df.selectExpr("spark_partition_id()"))
    )
    assert (
        partition_sizes.total() % 200_000 == 0
        and max(partition_sizes.values()) <= 0.4 * partition_sizes.total()
    )


def test_answer_requests_does_not_rescan_catalog_tables(spark, catalog, odd_dir):
    plan = get_query_plan(
        demand.answer_requests(read_table(spark, odd_dir, "search_requests"), catalog)
    )
    assert not re.search("movie_info|movie_genres|director_info", plan)
