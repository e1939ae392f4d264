"""Test stored-page queries against reference implementations built on the stdlib HTML parser."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.functions.markup import Selector, _ParsedPage, link_targets, select_values
from cinelake.plans import pages
from cinelake.queries import ingest, operations
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    apply_column_function,
    make_dataframe,
    make_timestamp,
    read_rows,
    collect_tuples,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def listings(folder):
    return read_rows(folder, "listing_pages")


@pytest.fixture
def details(folder):
    return read_rows(folder, "detail_pages")


def nullify_markers(null_markers, row):
    return tuple(None if value in null_markers else value for value in row)


def test_listing_ids_match_reference(spark, folder, listings):
    assert_same_rows(
        ingest.extract_listing_ids(spark, folder),
        brute_force.get_listed_movies(listings),
    )


@pytest.mark.parametrize(
    ("query", "extract"),
    [
        (ingest.extract_detail_fields, brute_force.detail_fields),
        (ingest.extract_labelled_facts, brute_force.facts),
    ],
)
def test_detail_page_fields_match_reference(spark, folder, details, query, extract):
    fetches = brute_force.get_successful_fetches(details)
    expected = [(f["fetch_id"], f["movie_id"], *extract(f["html"])) for f in fetches]
    assert_same_rows(query(spark, folder), expected)


def test_provenance_leaves_gaps_for_unfetched_movies(spark, folder, listings, details):
    records = brute_force.crawl_records(listings, details)
    expected = [(record[-1], record[0], *record[-4:-1]) for record in records]
    assert_same_rows(ingest.stamp_provenance(spark, folder), expected)


def test_crawl_csv_matches_reference(spark, folder, listings, details):
    expected = [
        nullify_markers([""], record)
        for record in brute_force.crawl_records(listings, details)
    ]
    assert_same_rows(ingest.crawl_pages_to_csv(spark, folder), expected)


def test_collection_csv_matches_reference(spark, folder, listings, details):
    fetches = [
        fetch for fetch, _, _ in brute_force.get_fetched_movies(listings, details)
    ]
    expected = [
        nullify_markers([""], brute_force.extract_raw_fields(fetch["html"]))
        for fetch in fetches
    ]
    assert_same_rows(ingest.collect_notebook_movies(spark, folder), expected)


def test_ingested_documents_match_reference(spark, folder, listings, details):
    records = list(brute_force.crawl_records(listings, details))
    daily_counts = Counter()
    expected = []
    for *values, crawl_date in records:
        daily_counts[crawl_date] += 1
        position = (
            crawl_date,
            daily_counts[crawl_date],
            (daily_counts[crawl_date] + 19) // 20,
        )
        latest_timestamp = max(
            record[-2] for record in records if record[-1] == crawl_date
        )
        run_identifiers = (
            f"json_data_{latest_timestamp:%Y%m%d%H%M%S}",
            f"new_data_{latest_timestamp:%Y%m%d%H%M%S}",
        )
        expected.append(
            (*position, *nullify_markers(["", "N/A", "NaN"], values), *run_identifiers)
        )
    assert_same_rows(ingest.ingest_pages(spark, folder), expected)


def test_crawl_coverage_lists_movies_to_refetch(spark, folder, listings, details):
    listed_movies = sorted(brute_force.get_listed_movies(listings), reverse=True)
    first_pages = {
        (crawl_date, movie_id): page for crawl_date, page, movie_id, _ in listed_movies
    }
    expected = []
    for (crawl_date, movie_id), page in first_pages.items():
        fetches = [
            f for f in brute_force.sort_fetches(details) if f["movie_id"] == movie_id
        ]
        statuses = [f["status_code"] for f in fetches if f["crawl_date"] == crawl_date]
        success_dates = [
            f["crawl_date"] for f in brute_force.get_successful_fetches(fetches)
        ]
        recovery_date = min(
            (date for date in success_dates if date > crawl_date), default=None
        )
        if 200 not in statuses:
            expected.append(
                (
                    crawl_date,
                    movie_id,
                    page,
                    len(statuses),
                    [None, *statuses][-1],
                    recovery_date,
                )
            )
    assert_same_rows(operations.crawl_coverage(spark, folder), expected)


def test_select_values_accepts_custom_selectors(spark):
    selectors = {
        "menu": Selector("nav", inner="a"),
        "lang": Selector("html", attribute="lang"),
    }
    html_pages = [
        "<html lang=vi><nav><a>One</a><a> Two <b>2</b>",
        "<p>nothing</p>",
        None,
    ]
    actual = apply_column_function(
        spark, lambda html: select_values(html, selectors), html_pages
    )
    assert [tuple(row) for row in actual] == [
        (["One", "Two2"], ["vi"]),
        (None, None),
        (None, None),
    ]


def test_large_pages_are_parsed_without_truncation(spark):
    padding = f"<script>{'x<y;' * 100_000}</script><a {'a=b ' * 20_000}><!--{'-' * 100_000}-->"
    assert apply_column_function(
        spark, link_targets, [f'{padding}<a href="/last">']
    ) == [["/last"]]


def test_unmatched_end_tags_in_unclosed_elements_parse_in_linear_time():
    start_time = time.process_time()
    page = _ParsedPage("<h2>" + "<b>" * 60_000 + "</i>" * 60_000 + "Title")
    assert page.select(Selector("h2")) == ["Title"]
    assert time.process_time() - start_time < 5


def test_superseded_fetches_are_not_parsed(spark, monkeypatch):
    def select_values_or_fail(html_col, selectors):
        checked_html = F.when(
            F.col(html_col) == "old", F.raise_error("parsed")
        ).otherwise(F.col(html_col))
        return select_values(checked_html, selectors)

    monkeypatch.setattr(pages, "select_values", select_values_or_fail)
    link = "<a href=/movie/5>"
    listing_df = make_dataframe(
        spark, "listing_pages", [(1, day(0), 1, "", 200, make_timestamp(), link)]
    )
    versions = enumerate(["old", "<h2>New"])
    fetches = [
        (fetch_id, day(0), 5, "", 200, make_timestamp(), html)
        for fetch_id, html in versions
    ]
    records_df = pages.build_crawl_records(
        listing_df, make_dataframe(spark, "detail_pages", fetches)
    )
    assert collect_tuples(records_df, "name") == [("New",)]
