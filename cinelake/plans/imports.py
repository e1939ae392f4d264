"""Import CSV files from multiple sources with different schemas into one raw movie table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cinelake.functions.fields import BLANK_MARKERS
from cinelake.operators.missing import nullify_sentinels
from cinelake.schemas import TABLES
from cinelake.sources.csv_files import scan_csv
from cinelake.sources.stores import TableStore

IMPORTED_TABLE = "imported_movies"
# Maps headers used by the crawler and the analysts to canonical column names.
HEADER_ALIASES = {"Released year": "release_year", "index": "page_index"}


def import_csv_sources(
    store: TableStore,
    path: str,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    null_values: Sequence[str] = BLANK_MARKERS,
) -> DataFrame:
    """Overwrite the imported table with the rows of all files under ``path`` and return it.

    Columns are matched by each file's own header, after applying ``aliases``. Unknown columns are
    ignored. Missing columns and values that exactly match one of ``null_values`` become null.
    """
    rows = scan_csv(store.spark, path, TABLES["crawl_rows"], aliases, mixed=True)
    store.replace(IMPORTED_TABLE, nullify_sentinels(rows, null_values))
    return store.read(IMPORTED_TABLE)
