import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import exact_dedup, queries
from cinelake.llm.exact_dedup import (
    find_exact_copies,
    open_snapshot,
    prefilter_digests,
    create_snapshot,
)
from cinelake.llm.kernels.fuse_filter import FuseFilter
from cinelake.llm.rows import filter_kept_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents, documents
from tests.support import make_arrow_table, assert_same_rows

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def run_reference_sql(rows):
    connection = duckdb.connect().register(
        "documents", make_arrow_table(DOCUMENTS_SCHEMA, rows)
    )
    return connection.execute(queries.read_sql_definition("exact_copies")).fetchall()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    members = np.arange(size) * 2
    non_members = np.arange(100_000) * 2 + 1
    fuse_filter = FuseFilter.build(np.tile(members, 2))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 1.3 / 256
    assert len(fuse_filter.cells) < 1.2 * size + 300


def test_query_matches_reference_sql(spark, sample_dir, sample_rows):
    assert_same_rows(
        queries.exact_copies(spark, sample_dir), run_reference_sql(sample_rows)
    )


def test_keeps_one_row_per_edge_case_text(awkward, awkward_rows):
    result = find_exact_copies(awkward, batches=3)
    expected = run_reference_sql(awkward_rows)
    assert_same_rows(result.drop("text_hash"), expected)
    deduplicated = filter_kept_rows(awkward, result)
    assert deduplicated.columns == awkward.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [row[:1] for row in expected if row[3]]
    )


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: F.unhex(F.left(F.md5(text), F.lit(1)))
    )
    rows = make_documents(f"text {i % 70}" for i in range(100))
    result = find_exact_copies(documents(spark, rows)).select(*DEDUP_COLUMNS)
    assert_same_rows(result, [row[:4] for row in run_reference_sql(rows)])


def test_new_batch_is_deduplicated_against_stored_snapshot(
    spark, tmp_path, monkeypatch
):
    old = documents(
        spark, [{"doc_id": 900, "text": "old news"}, {"doc_id": 901, "text": "other"}]
    )
    create_snapshot(old, str(tmp_path))
    snapshot = open_snapshot(old, str(tmp_path))
    batch = documents(
        spark, make_documents(["old\n\nnews", "fresh", "unique", *["fresh"] * 500])
    )
    expected = [(0, 900, 1, False), (1, 1, 501, True), (2, 2, 1, True)]
    expected += [(doc_id, 1, 501, False) for doc_id in range(3, 503)]
    assert_same_rows(
        find_exact_copies(batch, [snapshot], batches=1).select(*DEDUP_COLUMNS), expected
    )

    monkeypatch.setattr(exact_dedup, "KEYS_PER_TASK", 300)
    unseen_digests = spark.range(5000).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest"
    )
    probes = unseen_digests.union(snapshot.entries.select("digest"))
    positives = prefilter_digests(probes, 5002, snapshot).collect()
    assert set(snapshot.entries.select("bucket", "digest").collect()) <= set(positives)
    assert len(positives) < 50


def test_empty_input_with_empty_snapshot_returns_no_rows(no_documents, tmp_path):
    assert find_exact_copies(
        no_documents, [create_snapshot(no_documents, str(tmp_path))]
    ).isEmpty()
