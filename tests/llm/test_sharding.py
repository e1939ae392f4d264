import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.sharding import assign_slots, fit_shard_tree, write_shards
from tests.llm.corpus import make_documents, documents
from tests.support import assert_same_rows, collect_tuples


def validate_and_measure_shards(assignments, input_rows):
    """Assert that each row is assigned once and slots are contiguous, then return shard sizes."""
    encoded_rows = [(row["doc_id"], (row["text"] or "").encode()) for row in input_rows]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return shard_sizes


def test_query_balances_shards_and_colocates_duplicates(spark, sample_dir, sample_rows):
    assignments = queries.document_shards(spark, sample_dir).collect()
    shard_sizes = validate_and_measure_shards(assignments, sample_rows)
    assert sorted(shard_sizes) == list(range(8))
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(size - shard_sizes.total() / 8) < max_doc_size
        for size in shard_sizes.values()
    )
    assert len({(r.text_crc32, r.shard) for r in assignments}) == len(
        {r.text_crc32 for r in assignments}
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}


def test_splits_on_widest_dimension_until_target_size_is_reached(spark, tmp_path):
    docs = documents(spark, make_documents(f"{i:09}" for i in range(400)))
    grid_x = F.col("doc_id") % 20
    grid_y = F.floor(F.col("doc_id") / 20) * 1000
    write_shards(
        docs,
        fit_shard_tree(docs, [grid_x, grid_y], target_bytes=1000),
        f"{tmp_path}/out",
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    quadrants = [(i, 2 * (i % 20 >= 10) + (i >= 200)) for i in range(400)]
    assert sorted(collect_tuples(output_df, "doc_id", "shard")) == quadrants
    assert len(output_df.inputFiles()) == 4 and set(output_df.columns) == set(
        docs.columns
    )


def test_heavily_duplicated_text_is_split_across_odd_number_of_shards(spark):
    rows = make_documents(
        ["copy"] * 700 + [f"{i:04}" for i in range(200)], source="web"
    )
    docs = documents(spark, rows)
    assignments = assign_slots(
        docs, fit_shard_tree(docs, ["source"], shards=3)
    ).collect()
    assert validate_and_measure_shards(assignments, rows) == {0: 1500, 1: 1500, 2: 1500}


def test_identical_rows_do_not_skew_shard_sizes(spark):
    duplicate_row = {"doc_id": None, "text": "copy", "source": "web"}
    rows = [
        *[duplicate_row] * 700,
        *make_documents((f"{i:04}" for i in range(200)), source="web"),
    ]
    docs = documents(spark, rows)
    assignments = assign_slots(
        docs, fit_shard_tree(docs, ["source"], shards=3)
    ).collect()
    assert validate_and_measure_shards(assignments, rows) == {0: 1500, 1: 1500, 2: 1500}


def test_assigns_slot_to_every_edge_case_row(awkward, awkward_rows):
    non_finite_col = F.when(F.col("doc_id") < 5, float("nan")).otherwise(float("-inf"))
    tree = fit_shard_tree(
        awkward, ["n_chars", "lang", "doc_id", non_finite_col], shards=4
    )
    assignments = assign_slots(awkward, tree).collect()
    assert validate_and_measure_shards(assignments, awkward_rows).keys() <= {0, 1, 2, 3}


def test_empty_input_returns_no_rows(no_documents):
    assert assign_slots(
        no_documents, fit_shard_tree(no_documents, ["lang"], shards=2)
    ).isEmpty()
    with pytest.raises(ValueError, match="either"):
        fit_shard_tree(no_documents, ["lang"])
