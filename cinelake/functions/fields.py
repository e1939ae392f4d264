"""Parse raw crawl text into typed values. Unparseable text returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"
# Values treated as null when reading a CSV file.
BLANK_MARKERS = ("", NOT_AVAILABLE, "NaN")
# All missing-value markers used by the site and the crawlers.
MISSING_MARKERS = (*BLANK_MARKERS, "[]", "-", " -")

# Anchor with \z, because $ would also match before a trailing newline.
_NUMBER_PATTERN = r"^ *[0-9]+(\.[0-9]+)? *\z"
_TWO_INTEGERS_PATTERN = r"(?U)^\s*([0-9]+)\s+([0-9]+)\s*\z"
_DURATION_PATTERN = (
    r"(?iU)^\s*(?=[0-9])(?:([0-9]+)\s*h)?\s*(?:([0-9]+)\s*m(?:in)?)?\s*\z"
)


def as_column(value: Column | str) -> Column:
    """Return a Column from a column or its name, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def is_missing(text: Column | str) -> Column:
    """Check whether a value is null or exactly matches a missing-value marker."""
    text = as_column(text)
    return text.isNull() | text.isin(*MISSING_MARKERS)


def nullify(text: Column | str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match one of ``markers`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*markers), text)


def parse_number(text: Column | str) -> Column:
    """Parse an unsigned decimal number, accepting ``77`` and `` 77.0`` but not ``1e3``."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_money(text: Column | str) -> Column:
    """Parse a dollar amount such as ``$1,234.00``."""
    return parse_number(F.replace(F.replace(text, F.lit("$")), F.lit(",")))


def parse_id(text: Column | str) -> Column:
    """Parse a movie ID, limited to 18 digits so that it always fits in a ``bigint``."""
    text = as_column(text)
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


def parse_year(text: Column | str) -> Column:
    """Parse a string of exactly four digits as a year."""
    text = as_column(text)
    return F.when(text.rlike(r"^[0-9]{4}\z"), text.try_cast("int"))


def extract_release_year(text: Column | str) -> Column:
    """Take the first four consecutive digits of a release date such as ``05/02/2025 (GB``."""
    return F.regexp_extract(text, "[0-9]{4}", 0).try_cast("int")


def strip_title_year(title: Column | str) -> Column:
    """Remove the year suffix, such as ``(2024)``, that the site appends to a title."""
    return F.regexp_replace(title, r"\([0-9]{4}\)\z", "")


def parse_runtime_hours(text: Column | str, lenient: bool = False) -> Column:
    """Parse a runtime into hours, rounded to two decimals: ``1h 36m`` becomes 1.6.

    Hours and minutes are both required by default, as for every runtime already in the warehouse.
    ``lenient`` also accepts ``2h``, ``18m``, ``95 min`` and ``1H36M``.
    """
    if lenient:
        text, pattern = as_column(text), _DURATION_PATTERN
    else:
        text, pattern = (
            F.replace(F.replace(text, F.lit("h")), F.lit("m")),
            _TWO_INTEGERS_PATTERN,
        )
    hours, minutes = (
        F.concat(F.lit("0"), F.regexp_extract(text, pattern, group_index)).cast(
            "double"
        )
        for group_index in (1, 2)
    )
    return F.when(text.rlike(pattern), F.rint((hours + minutes / 60) * 100) / 100)


def clean_list_literal(text: Column | str) -> Column:
    """Turn ``['Drama', 'Heist']`` into ``Drama, Heist``."""
    return F.regexp_replace(text, r"[\[\]']+", "")


def format_list_literal(labels: Column) -> Column:
    """Write an array as ``['Drama', 'Heist']``, the form in which crawls store genres."""
    quoted = F.concat(F.lit("['"), F.array_join(labels, "', '"), F.lit("']"))
    return F.when(F.size(labels) == 0, "[]").otherwise(quoted)


def split_on_commas(text: Column | str) -> Column:
    """Split on commas and trim spaces, keeping empty and duplicate elements."""
    return F.split(F.trim(text), " *, *")


def genre_labels(raw_genre: Column | str) -> Column:
    """Return the distinct genres in a crawled genre list, excluding missing-value markers."""
    return F.array_except(
        split_on_commas(clean_list_literal(raw_genre)), F.lit(list(MISSING_MARKERS))
    )


def positive_or_null(value: Column | str) -> Column:
    """Replace non-positive values with null; the site uses 0 for missing ratings and amounts."""
    value = as_column(value)
    return F.when(value > 0, value)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def decade(year: Column | str) -> Column:
    """Round ``year`` down to the start of its decade."""
    return as_column(year) - F.pmod(year, F.lit(10))


def normalize_title(title: Column | str) -> Column:
    """Trim and lowercase a title for matching across sources."""
    return F.lower(F.trim(title))


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into distinct lowercase words (sequences of Unicode letters)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))
