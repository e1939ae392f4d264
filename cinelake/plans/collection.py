"""The analyst dataset: movies without ids, exchanged as CSV with human-readable headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.fields import clean_list_literal
from cinelake.operators.missing import nullify_sentinels
from cinelake.plans.cleaning import parse_measures
from cinelake.schemas import TABLES
from cinelake.sources.csv_files import scan_csv, sink_csv

# CSV header for each raw and processed column.
HEADERS = {
    "name": "Name",
    "released_year": "Released year",
    "genre": "Genre",
    "director": "Director",
    "runtime": "Runtime",
    "runtime_h": "Runtime (h)",
    "score": "Score",
    "status": "Status",
    "language": "Language",
    "budget": "Budget",
    "budget_usd": "Budget ($)",
    "revenue": "Revenue",
    "revenue_usd": "Revenue ($)",
}
_COLUMN_BY_HEADER = {header: name for name, header in HEADERS.items()}


def save_collection(movies: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV at ``path`` with raw or processed ``movies``, then read it back."""
    sink_csv(movies.toDF(*(HEADERS[name] for name in movies.columns)), path)
    return scan_csv(movies.sparkSession, path, movies.schema, _COLUMN_BY_HEADER)


def parse_collection(movies: DataFrame) -> DataFrame:
    """Parse raw text into typed columns for analysis, without dropping rows or imputing nulls."""
    genre = F.nullif(clean_list_literal("genre"), F.lit(""))
    parsed = nullify_sentinels(movies).withColumns({"genre": genre, **parse_measures()})
    output_names = {
        "runtime": "runtime_h",
        "budget": "budget_usd",
        "revenue": "revenue_usd",
    }
    return parsed.select(*(output_names.get(name, name) for name in movies.columns))


def preprocess_for_analysis(
    spark: SparkSession, source_path: str, target_path: str
) -> DataFrame:
    """Read the raw CSV at ``source_path``, parse it, and write it to ``target_path``."""
    raw_movies = scan_csv(
        spark, source_path, TABLES["notebook_movies"], _COLUMN_BY_HEADER
    )
    return save_collection(parse_collection(raw_movies), target_path)
