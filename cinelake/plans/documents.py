"""Build the lake's JSON documents from crawl rows, parse them, and validate them before a load."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.clock import format_timestamp
from cinelake.functions.fields import (
    BLANK_MARKERS,
    clean_list_literal,
    split_on_commas,
    parse_id,
    strip_title_year,
)
from cinelake.functions.json_text import parse_object
from cinelake.operators.missing import nullify_sentinels
from cinelake.operators.ranking import latest_per_key
from cinelake.operators.sequences import number_rows
from cinelake.schemas import FILE_KEY, TEXT_FIELDS
from cinelake.scratch import broadcast_if_small, new_scratch_path

BATCH_SIZE = 20
# Maximum lengths of the warehouse's text columns, in characters. The genre limit is per label.
MAX_LENGTHS = {"name": 255, "status": 50, "language": 50, "director": 100, "genre": 100}
# A document that violates any of these rules is excluded from its daily batch.
KEY_RULES = ("corrupt", "bad_id", "repeated_id")

_VERSION_COLUMNS = ("load_date", "movie_id", "time_craw", "upload_id")


def assign_batches(crawl_rows: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Number each day's rows in crawl order (``record_no``) and assign each to a ``batch``."""
    numbered = number_rows(
        crawl_rows, ["crawl_date"], ["page", "page_index"], "record_no"
    )
    return numbered.withColumn("batch", F.ceil(F.col("record_no") / batch_size))


def nest_metadata(crawl_rows: DataFrame) -> DataFrame:
    """Move the crawl page, index and timestamp into a ``metadata`` struct."""
    metadata = F.struct(
        "page",
        F.col("page_index").alias("index"),
        format_timestamp("time_craw").alias("time_craw"),
    )
    return crawl_rows.withColumn("metadata", metadata).drop(
        "page", "page_index", "time_craw"
    )


def flatten_metadata(documents: DataFrame) -> DataFrame:
    """Flatten ``metadata`` into top-level columns, reversing :func:`nest_metadata`."""
    metadata_cols = {
        "page": F.col("metadata.page"),
        "page_index": F.col("metadata.index"),
        "time_craw": F.col("metadata.time_craw").try_cast("timestamp_ntz"),
    }
    return documents.withColumns(metadata_cols).drop("metadata")


def to_documents(crawl_rows: DataFrame) -> DataFrame:
    """Convert crawl rows to numbered lake documents, using the crawl date as ``load_date``."""
    documents = nest_metadata(
        assign_batches(nullify_sentinels(crawl_rows, BLANK_MARKERS))
    )
    load_date = F.col("crawl_date").alias("load_date")
    return documents.select(
        load_date, "record_no", "batch", "id", *TEXT_FIELDS, "metadata"
    )


def parse_documents(lake_files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` with an all-string schema; ``corrupt`` files yield null fields."""
    document = parse_object("body", ["id", *TEXT_FIELDS, "metadata"])
    parsed = lake_files.withColumn("document", document)
    # A string schema makes objects and numbers look like strings, so check types in the raw JSON.
    metadata_json = F.when(
        F.col("body").rlike(r'"metadata"\s*:\s*\{'), F.col("document.metadata")
    )
    is_string_time = F.col("document.metadata").rlike(r'"time_craw"\s*:\s*"')
    metadata = F.from_json(metadata_json, "page int, index int, time_craw string")
    return parsed.withColumn("metadata", metadata).select(
        "upload_id",
        *FILE_KEY,
        F.col("document").isNull().alias("corrupt"),
        *(f"document.{name}" for name in ("id", *TEXT_FIELDS)),
        "metadata.page",
        F.col("metadata.index").alias("page_index"),
        F.when(is_string_time, F.col("metadata.time_craw")).alias("time_craw"),
        "body",
    )


def length_rules(**columns: Column) -> dict[str, Column]:
    """Build a ``long_<name>`` rule per column that is true when it exceeds its maximum length."""
    return {
        f"long_{name}": F.length(col) > MAX_LENGTHS[name]
        for name, col in columns.items()
    }


def broken_rules(rules: dict[str, Column]) -> Column:
    """Return an array of the names of the ``rules`` whose violation condition is true."""
    return F.array_compact(
        F.array(*(F.when(violated, name) for name, violated in rules.items()))
    )


def validate_documents(
    lake_files: DataFrame,
    staging_path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return parsed documents with their ``movie_id`` and the warehouse ``rules`` they violate.

    The files are parsed once, and the output of ``transform`` is written as Parquet to the new
    directory ``staging_path``. ``transform`` must preserve ``load_date``, ``movie_id``,
    ``upload_id``, ``time_craw`` and ``rules``.

    Among a day's documents with the same id, all but the latest crawled violate ``repeated_id``.
    The latest is found by aggregation and joined back on upload id to avoid skew from hot ids.
    """
    has_valid_id = F.col("movie_id").isNotNull()
    row_rules = {
        "corrupt": F.col("corrupt"),
        "bad_id": ~F.col("corrupt") & ~has_valid_id,
        **length_rules(
            name=strip_title_year("name"),
            status=F.col("status"),
            language=F.col("language"),
            director=F.col("director"),
        ),
        "long_genre": F.exists(
            split_on_commas(clean_list_literal("genre")),
            lambda label: F.length(label) > MAX_LENGTHS["genre"],
        ),
    }
    parsed = parse_documents(lake_files).withColumn("movie_id", parse_id("id"))
    staged = transform(parsed.withColumn("rules", broken_rules(row_rules)))
    staged.write.parquet(staging_path)
    documents = lake_files.sparkSession.read.schema(staged.schema).parquet(staging_path)

    versions = documents.filter(has_valid_id).select(*_VERSION_COLUMNS)
    latest = latest_per_key(
        versions, ["load_date", "movie_id"], ["time_craw", "upload_id"]
    ).select("load_date", "upload_id", F.lit(True).alias("is_last"))
    duplicate_violations = broken_rules(
        {"repeated_id": has_valid_id & F.col("is_last").isNull()}
    )
    flagged = documents.join(
        broadcast_if_small(latest), ["load_date", "upload_id"], "left"
    )
    return flagged.withColumn("rules", F.concat(duplicate_violations, "rules")).drop(
        "is_last"
    )


def check_constraints(lake_files: DataFrame) -> DataFrame:
    """Return one row per file and violated warehouse key or length constraint."""
    staging_path = new_scratch_path(lake_files.sparkSession, "checks")
    validated = validate_documents(
        lake_files, staging_path, lambda df: df.select(*_VERSION_COLUMNS, "rules")
    )
    return validated.select(
        "upload_id", F.explode("rules").alias("rule"), "load_date", "movie_id"
    )
