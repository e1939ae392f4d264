"""Test reports that have no SQL definition against brute-force results or error bounds."""

import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from cinelake.functions.fields import MISSING_MARKERS
from cinelake.queries import catalog, profiles, suggestions
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_tuples

DAILY_VALUES_SQL = """
SELECT crawl_date, measure, list(value)
FROM (UNPIVOT {{parsed crawl_rows}} ON score, budget_usd, revenue_usd INTO NAME measure VALUE value)
GROUP BY ALL
"""


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def title(name):
    return name.lower().strip(" ")


def test_fuzzy_title_matches(spark, folder):
    movies = {movie["movie_id"]: movie for movie in read_rows(folder, "movie_info")}
    movie_ids_by_director = defaultdict(set)
    for row in read_rows(folder, "director_info"):
        movie_ids_by_director[row["director_name"]] |= {row["movie_id"]} & movies.keys()
    collected = read_rows(folder, "notebook_movies")
    expected = []
    for name, year, director in {
        (r["name"], r["released_year"], r["director"]) for r in collected
    }:
        if {name, director} & {None, *MISSING_MARKERS} or not re.fullmatch(
            "[0-9]{4}", year or ""
        ):
            continue
        candidates = [
            (
                brute_force.edit_distance(title(name), title(movies[movie_id]["name"])),
                abs(int(year) - (movies[movie_id]["release_year"] or 0)),
                movie_id,
            )
            for movie_id in movie_ids_by_director[director]
        ]
        matches = [match for match in candidates if match[0] <= 2 and match[1] <= 1]
        distance, _, best_match_id = min(matches, default=(None, None, None))
        expected.append((name, year, director, best_match_id, distance, len(matches)))
    assert_same_rows(catalog.match_titles_fuzzy(spark, folder), expected)


def test_duplicate_groups(spark, folder):
    movies = read_rows(folder, "movie_info")
    ids_by_match_key = defaultdict(list)
    for movie in movies:
        if movie["image"] not in ("", "N/A"):
            ids_by_match_key[movie["image"]].append(movie["movie_id"])
        if title(movie["name"]) not in ("", "n/a") and movie["release_year"]:
            ids_by_match_key[title(movie["name"]), movie["release_year"]].append(
                movie["movie_id"]
            )
    edges = [edge for ids in ids_by_match_key.values() for edge in pairwise(ids)]
    groups = brute_force.find_connected_components(
        [movie["movie_id"] for movie in movies], edges
    )
    group_sizes = Counter(groups.values())
    expected = [
        (movie_id, group, group_sizes[group]) for movie_id, group in groups.items()
    ]
    assert_same_rows(catalog.duplicate_movie_groups(spark, folder), expected)


def test_browsing_rank(spark, folder):
    visits = {
        (
            row["visitor_id"],
            row["requested_at"],
            row["request_id"],
            row["opened_movie_id"],
        )
        for row in read_rows(folder, "search_requests")
    }
    visits = sorted(visit for visit in visits if None not in visit)
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(visits) if a[0] == b[0] and a[3] != b[3]
    )
    inbound_counts = Counter(target for _, target in transitions.elements())
    expected_shares = brute_force.compute_stationary_distribution(
        {visit[3] for visit in visits}, transitions
    )
    ranked = collect_tuples(suggestions.rank_movies_by_browsing(spark, folder))
    assert {movie_id: share for movie_id, share, _ in ranked} == pytest.approx(
        expected_shares, rel=1e-5
    )
    assert all(count == inbound_counts[movie_id] for movie_id, _, count in ranked)


def test_approx_distinct_movies(spark, folder):
    observations = [
        (row["crawl_date"], row["id"]) for row in read_rows(folder, "crawl_rows")
    ]
    estimates = collect_tuples(profiles.approx_distinct_movies(spark, folder))
    assert_same_rows(
        [row[:2] for row in estimates],
        Counter(date for date, _ in observations).items(),
    )
    for crawl_date, _, *approx_counts in estimates:
        exact_counts = [
            len(
                {i for d, i in observations if 0 <= (crawl_date - d).days < window_days}
            )
            for window_days in (1, 7, 9999)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_frequent_values(spark, folder):
    rows = read_rows(folder, "crawl_rows")
    column_values = [
        (column, row[column])
        for row in rows
        for column in ("id", "director", "overview")
    ]
    exact_counts = Counter(
        (column, str(value)) for column, value in column_values if value is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(profiles.approx_frequent_values(spark, folder))
    }
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.005 * len(rows)
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= 0.0025 * len(rows) <= exact_counts[key]
        )
