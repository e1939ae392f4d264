"""Helpers for building small test tables and comparing results."""

import math
from contextlib import closing, contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinelake.schemas import TABLES

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Daylight saving time starts in this time zone on the first test day, skipping an hour.
    "spark.sql.session.timeZone": "America/New_York",
    # Keep small inputs in multiple partitions under AQE, as large inputs would be.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    # Test queries are too short to benefit from the optimizing (C2) JIT compiler.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset):
    return date(2025, 3, 9) + timedelta(days=offset)


def make_timestamp(days=0, **offset):
    return datetime(2025, 3, 9) + timedelta(days=days, **offset)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, treating missing keys as null.

    ``schema`` is a table name or a DDL string.
    """
    columns = [column.split() for column in TABLES.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def apply_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each of ``values``."""
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("value")).collect()]


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    result, stages = _run_with_stage_metrics(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def measure_scanned_rows(spark, action):
    """Run ``action`` and return its result and the number of rows its jobs read from data files."""
    result, stages = _run_with_stage_metrics(spark, action)
    return result, sum(stage.inputRecords() for stage in stages)


def _run_with_stage_metrics(spark, action):
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(job_tag)
    tracker = sc.statusTracker()
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = scala_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, the status store evicts skipped stages first, so some may be missing.
    attempts = map(
        scala_sc.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return result, list(attempts)


@contextmanager
def failing(target, method, after=0, completing=False, raised=InterruptedError):
    """Inject one failure into a method after ``after`` calls, and expect the block to raise.

    If ``completing`` is true, the failing call runs the original method before raising.
    """
    original = getattr(target, method)
    call_counter = count()

    def inject_failure(*args, **kwargs):
        should_fail = next(call_counter) == after
        result = original(*args, **kwargs) if completing or not should_fail else None
        if should_fail:
            raise InterruptedError("stopped by the test")
        return result

    with patch.object(target, method, inject_failure), pytest.raises(
        raised, match="stopped by the test"
    ):
        yield


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with closing(duckdb.connect()) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point summation error."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_tuples(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value:.10e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
