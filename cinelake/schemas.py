"""Table schemas and the column groups shared across jobs."""

# Movie fields captured by the crawler, all as raw strings.
TEXT_FIELDS = (
    "name",
    "release_year",
    "genre",
    "runtime",
    "score",
    "director",
    "status",
    "language",
    "budget",
    "revenue",
    "image",
    "overview",
)
TEXT_COLUMNS = ", ".join(f"{field} string" for field in TEXT_FIELDS)

# A crawl writes each page position once, so rows that share this key are duplicates.
CRAWL_KEY = ("crawl_date", "page", "page_index")
# Sort key for a movie's crawl rows, from earliest to latest.
CRAWL_ORDER = ("time_craw", *CRAWL_KEY)
# Columns that make up a lake file's path.
FILE_KEY = ("load_date", "batch", "file_name")
# Sort key for the task status events of an ingest run.
TASK_ORDER = ("ts", "event_id")

# The parent table first, then its child tables.
WAREHOUSE_TABLES = ("movie_info", "director_info", "movie_genres")

TABLES = {
    "listing_pages": (
        "fetch_id bigint, crawl_date date, page int, url string, status_code int, "
        "fetched_at timestamp_ntz, html string"
    ),
    "detail_pages": (
        "fetch_id bigint, crawl_date date, movie_id bigint, url string, status_code int, "
        "fetched_at timestamp_ntz, html string"
    ),
    "crawl_rows": (
        f"id bigint, {TEXT_COLUMNS}, page int, page_index int, time_craw timestamp_ntz, "
        "crawl_date date"
    ),
    "lake_files": (
        "upload_id bigint, load_date date, batch int, file_name string, "
        "uploaded_at timestamp_ntz, body string"
    ),
    "notebook_movies": (
        "name string, released_year string, genre string, director string, runtime string, "
        "score string, status string, language string, budget string, revenue string"
    ),
    # Despite its name, runtime_minutes holds hours; the search form depends on the name and unit.
    "movie_info": (
        "movie_id bigint, name string, release_year int, runtime_minutes double, score double, "
        "status string, language string, budget double, revenue double, image string, "
        "overview string"
    ),
    "director_info": "movie_id bigint, director_name string",
    "movie_genres": "movie_id bigint, genre string",
    "etl_log": (
        "log_id bigint, execution_date date, num_records_processed int, status string, "
        "executed_by string"
    ),
    "control_events": (
        "event_id bigint, topic string, msg_key string, msg_value string, "
        "received_at timestamp_ntz"
    ),
    "task_events": (
        "event_id bigint, run_id bigint, task_id string, status string, ts timestamp_ntz, "
        "error string"
    ),
    "search_requests": (
        "request_id bigint, visitor_id bigint, requested_at timestamp_ntz, genre string, "
        "release_year int, language string, score int, runtime_minutes int, "
        "opened_movie_id bigint"
    ),
}
