"""Parse stored listing and detail pages into crawl rows."""

from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clock import truncate_to_second
from cinelake.functions.fields import NOT_AVAILABLE, format_list_literal, parse_id
from cinelake.functions.markup import Selector, link_targets, select_values
from cinelake.operators.joins import apply_bloom_filter, salted_lookup_join
from cinelake.operators.ranking import latest_per_key
from cinelake.schemas import TEXT_FIELDS
from cinelake.scratch import materialize

MOVIE_URL = "/movie/([0-9]+)"
FETCH_ORDER = ("fetched_at", "fetch_id")

# HTML selectors for each field on a detail page.
DETAIL_SELECTORS = {
    "name": Selector("h2"),
    "release_year": Selector("span", "release"),
    "genre": Selector("span", "genres", inner="a"),
    "runtime": Selector("span", "runtime"),
    "score": Selector("div", "user_score_chart", attribute="data-percent"),
    "director": Selector("li", "profile", inner="a"),
    "image": Selector("img", "poster", attribute="src"),
    "overview": Selector("div", "overview"),
}
FACTS_SELECTOR = Selector("section", "facts left_column", inner="p")
# Labels in the facts section, in the order they are matched against each paragraph.
FACT_LABELS = {
    "status": "Status",
    "language": "Original Language",
    "budget": "Budget",
    "revenue": "Revenue",
}

# The analysts' collection reads title and year from the heading and does not strip whitespace.
COLLECTION_SELECTORS = {
    "name": Selector("div", "title", inner="a", strip=False),
    "released_year": Selector("span", "release_date", strip=False),
    "genre": Selector("span", "genres", inner="a", strip=False),
    "director": Selector("li", "profile", inner="a", strip=False),
    "runtime": Selector("span", "runtime", strip=False),
    "score": DETAIL_SELECTORS["score"],
}
COLLECTION_MISSING_MARKER = " -"


def succeeded() -> Column:
    """Return whether a fetch completed with HTTP 200."""
    return F.col("status_code") == 200


def filter_by_crawl_dates(
    fetches: DataFrame, days: Collection[date] | None
) -> DataFrame:
    """Filter fetches to the crawl dates in ``days``, or return all fetches if it is ``None``."""
    return (
        fetches
        if days is None
        else fetches.filter(F.col("crawl_date").isin(list(days)))
    )


def extract_linked_movie_ids(html: Column | str) -> Column:
    """Return the distinct movie ids linked from a page, in ascending order."""
    ids = F.transform(
        link_targets(html), lambda url: parse_id(F.regexp_extract(url, MOVIE_URL, 1))
    )
    return F.sort_array(F.array_compact(F.array_distinct(ids)))


def extract_listing_ids(listing_pages: DataFrame) -> DataFrame:
    """Extract movie ids from each page's latest successful fetch, numbered by ``page_index``.

    Links are extracted before fetches are deduplicated, so ids are shuffled instead of HTML.
    """
    fetches = listing_pages.filter(succeeded()).select(
        "crawl_date",
        "page",
        *FETCH_ORDER,
        extract_linked_movie_ids("html").alias("movies")
    )
    return (
        latest_per_key(fetches, ["crawl_date", "page"], FETCH_ORDER)
        .select(
            "crawl_date", "page", F.posexplode("movies").alias("position", "movie_id")
        )
        .select(
            "crawl_date",
            "page",
            "movie_id",
            (F.col("position") + 1).alias("page_index"),
        )
    )


def extract_detail_fields(
    detail_pages: DataFrame, selectors: Mapping[str, Selector] = DETAIL_SELECTORS
) -> DataFrame:
    """Extract the detail fields from each successful fetch.

    The default fields are title, release date, genres, runtime, score, director, poster and
    overview.
    """
    extracted = _apply_selectors(detail_pages, selectors).withColumns(
        _detail_fields(selectors)
    )
    return extracted.select("fetch_id", "movie_id", *selectors).fillna(NOT_AVAILABLE)


def extract_labelled_facts(
    detail_pages: DataFrame, facts_selector: Selector = FACTS_SELECTOR
) -> DataFrame:
    """Extract status, language, budget and revenue from each successful fetch's facts section."""
    extracted = _apply_selectors(detail_pages, {"facts": facts_selector}).withColumns(
        _parse_facts(F.contains)
    )
    return extracted.select("fetch_id", "movie_id", *FACT_LABELS).fillna(NOT_AVAILABLE)


def add_provenance(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Join each listed movie to its latest fetch of the day, adding page, position and crawl time.

    Movies with no fetch in ``details`` are dropped, leaving a gap in ``page_index``. The join is
    salted to avoid skew from movies listed on many pages.
    """
    join_keys = ["crawl_date", "movie_id"]
    positions = materialize(listed.select(*join_keys, "page", "page_index"))
    return (
        salted_lookup_join(
            positions, latest_per_key(details, join_keys, FETCH_ORDER), join_keys
        )
        .withColumn("time_craw", truncate_to_second("fetched_at"))
        .withColumnRenamed("movie_id", "id")
        .drop(*FETCH_ORDER)
    )


def build_crawl_records(
    listing_pages: DataFrame,
    detail_pages: DataFrame,
    selectors: Mapping[str, Selector] = DETAIL_SELECTORS,
    facts_selector: Selector = FACTS_SELECTOR,
) -> DataFrame:
    """Build crawl rows from the stored pages, one per movie and listing page."""
    details = (
        _apply_selectors(
            _drop_superseded_fetches(detail_pages),
            {**selectors, "facts": facts_selector},
        )
        .withColumns(_detail_fields(selectors) | _parse_facts(F.contains))
        .drop("facts")
        .fillna(NOT_AVAILABLE)
    )
    return add_provenance(extract_listing_ids(listing_pages), details).select(
        "id", *TEXT_FIELDS, "page", "page_index", "time_craw", "crawl_date"
    )


def build_movie_collection(
    listing_pages: DataFrame, detail_pages: DataFrame
) -> DataFrame:
    """Build the analysts' collection: ten fields per movie and listing page, without ids."""
    fields = {name: F.get(name, 0) for name in COLLECTION_SELECTORS} | {
        "released_year": F.btrim(F.get("released_year", 0), F.lit("()")),
        "genre": format_list_literal(F.col("genre")),
        "runtime": _strip_whitespace(F.get("runtime", 0)),
        **_parse_facts(F.startswith),
    }
    selectors = {**COLLECTION_SELECTORS, "facts": FACTS_SELECTOR}
    extracted = _apply_selectors(_drop_superseded_fetches(detail_pages), selectors)
    details = (
        extracted.withColumns(fields).drop("facts").fillna(COLLECTION_MISSING_MARKER)
    )
    return add_provenance(extract_listing_ids(listing_pages), details).select(*fields)


def _drop_superseded_fetches(detail_pages: DataFrame) -> DataFrame:
    """Prune superseded fetches before parsing, using a Bloom filter to avoid shuffling HTML."""
    keys = ["crawl_date", "movie_id"]
    fetches = detail_pages.filter(succeeded()).select(*keys, *FETCH_ORDER)
    return apply_bloom_filter(
        detail_pages, latest_per_key(fetches, keys, FETCH_ORDER), ["fetch_id"]
    )


def _apply_selectors(
    detail_pages: DataFrame, selectors: Mapping[str, Selector]
) -> DataFrame:
    fetch_cols = ["crawl_date", "movie_id", *FETCH_ORDER]
    extracted = select_values("html", selectors).alias("found")
    return (
        detail_pages.filter(succeeded())
        .select(*fetch_cols, extracted)
        .select(*fetch_cols, "found.*")
    )


def _detail_fields(selectors: Mapping[str, Selector]) -> dict[str, Column]:
    return {name: F.get(name, 0) for name in selectors} | {
        "release_year": F.btrim(F.get("release_year", 0), F.lit("()")),
        "genre": format_list_literal(F.coalesce("genre", F.lit([NOT_AVAILABLE]))),
    }


def _parse_facts(matches: Callable[[Column, Column], Column]) -> dict[str, Column]:
    """Build columns that extract each label's value from its last matching ``facts`` paragraph."""

    def match_label(paragraph: Column) -> Column:
        return F.coalesce(
            *(
                F.when(matches(paragraph, F.lit(label)), label)
                for label in FACT_LABELS.values()
            )
        )

    def extract_value(label: str) -> Column:
        paragraphs = F.filter(
            "facts", lambda paragraph: match_label(paragraph) == label
        )
        return _strip_whitespace(
            F.split_part(
                F.try_element_at(paragraphs, F.lit(-1)), F.lit(label), F.lit(2)
            )
        )

    return {name: extract_value(label) for name, label in FACT_LABELS.items()}


def _strip_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s++|(?<!\s)\s++\z", "")
