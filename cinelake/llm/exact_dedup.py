"""Incremental exact deduplication, using binary fuse filters over immutable corpus snapshots.

A snapshot never changes, so its digests fit in static filters of about a byte per text, one filter
per bucket. A new batch is probed against the filters, and only the positives are joined with the
snapshot's digest index. Duplicate digests within the batch are found separately, by grouping. Both
kinds of candidate are then verified by comparing texts byte for byte; no other text is shuffled.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.kernels.fuse_filter import FuseFilter
from cinelake.llm.rows import IDENTITY_COLUMNS, mark_canonical_rows, text_hash
from cinelake.llm.text import collapse_whitespace
from cinelake.operators.joins import (
    counted_lookup,
    apply_bloom_filter,
    salted_lookup_join,
    get_shuffle_partitions,
)
from cinelake.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    stage,
)

KEYS_PER_TASK = 2**20

_ENTRY_SCHEMA = "bucket bigint, digest binary, text_hash bigint, doc_id bigint"
_FILTER_SCHEMA = "bucket bigint, seed bigint, segment bigint, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """Immutable ``documents``, their bucketed digest ``entries``, and one filter per bucket."""

    documents: DataFrame
    entries: DataFrame
    filters: DataFrame
    buckets: int


def create_snapshot(docs: DataFrame, folder: str) -> Snapshot:
    """Index ``docs`` in a new ``folder``. The documents must not change afterwards."""
    return _write_snapshot(docs, materialize(_compute_digests(docs)), folder)


def open_snapshot(docs: DataFrame, folder: str) -> Snapshot:
    """Load the snapshot of ``docs`` that :func:`create_snapshot` wrote to ``folder``."""
    spark = docs.sparkSession
    entries = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/entries")
    filters = spark.read.schema(f"{_FILTER_SCHEMA}, buckets int").parquet(
        f"{folder}/filters"
    )
    n_buckets = filters.agg(F.max("buckets")).first()[0] or 1
    return Snapshot(docs, entries, filters.drop("buckets"), n_buckets)


def find_exact_copies(
    docs: DataFrame, snapshots: Sequence[Snapshot] = (), batches: int = 2
) -> DataFrame:
    """Group exact duplicates and mark the canonical row of each group.

    Returns each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``text_hash``. ``group_size`` counts only rows of ``docs``.

    Documents are processed in ``batches`` of ascending ids, each snapshotted for the later ones;
    the batch count does not affect the result. The row with the lowest id in a group is kept, once
    even if that row is repeated. If a text already exists in ``snapshots``, none of its rows is
    kept and ``keep_id`` points to the existing document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    digests = materialize(_compute_digests(docs))
    prior_snapshots = list(snapshots)
    matches = []
    *earlier_ranges, last_range = _id_ranges(digests, batches)
    for id_range in earlier_ranges:
        batch = docs.filter(id_range)
        batch_digests = digests.filter(id_range)
        matches.append(_match_batch(batch, batch_digests, prior_snapshots))
        prior_snapshots.append(
            _write_snapshot(
                batch, batch_digests, new_scratch_path(docs.sparkSession, "snapshot")
            )
        )
    matches.append(
        _match_batch(
            docs.filter(last_range), digests.filter(last_range), prior_snapshots
        )
    )
    return mark_canonical_rows(
        reduce(DataFrame.unionByName, matches), ["digest", "keep_id"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("kept") & ~F.col("stored")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def prefilter_digests(digests: DataFrame, size: int, snapshot: Snapshot) -> DataFrame:
    """Return the digests that pass the snapshot's filters, out of ``size`` distinct ``digests``.

    The filters grow with the corpus, so they are cogrouped with the digests by bucket rather than
    broadcast. If the digests outnumber the snapshot's, each bucket is salted into several slices.
    """
    n_slices = max(1, math.ceil(size / (snapshot.buckets * KEYS_PER_TASK)))
    probes = _assign_buckets(digests.select("digest"), snapshot.buckets)
    probes = probes.withColumn("slice", F.pmod(F.hash("digest"), F.lit(n_slices)))
    slice_ids = F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))
    filters = snapshot.filters.withColumn("slice", slice_ids)
    cogrouped = probes.groupBy("bucket", "slice").cogroup(
        filters.groupBy("bucket", "slice")
    )
    return cogrouped.applyInArrow(_probe_filter, "bucket bigint, digest binary")


def _digest(normalized_text: Column) -> Column:
    return F.unhex(F.sha2(normalized_text, 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = _digest(collapse_whitespace("text")).alias("digest")
    return docs.select(F.col("doc_id").cast("long"), text_hash(), digest)


def _assign_buckets(digests: DataFrame, n_buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return digests.withColumns({"key": key, "bucket": F.pmod(key, F.lit(n_buckets))})


def _id_ranges(df: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split ids into ascending ranges of similar size, with nulls last."""
    doc_id, bounds = F.col("doc_id"), []
    if batches > 1:
        quantiles = [i / batches for i in range(1, batches)]
        bounds = sorted(
            set(df.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [])
        )
    lower_conditions = [
        F.lit(True),
        *(doc_id.isNull() | (doc_id > bound) for bound in bounds),
    ]
    upper_conditions = [*(doc_id <= bound for bound in bounds), F.lit(True)]
    return [lower & upper for lower, upper in zip(lower_conditions, upper_conditions)]


def _write_snapshot(docs: DataFrame, digests: DataFrame, folder: str) -> Snapshot:
    entries, n_entries = materialize_with_count(
        digests.groupBy("digest", "text_hash").agg(F.min("doc_id").alias("doc_id"))
    )
    n_buckets = max(math.ceil(n_entries / KEYS_PER_TASK), get_shuffle_partitions(docs))
    entries = _assign_buckets(entries, n_buckets)
    entries.drop("key").hint("rebalance", "bucket").write.parquet(f"{folder}/entries")
    keys = entries.select("bucket", "key")
    filters = keys.groupBy("bucket").applyInArrow(_build_filter, _FILTER_SCHEMA)
    filters.withColumn("buckets", F.lit(n_buckets)).write.parquet(f"{folder}/filters")
    return open_snapshot(docs, folder)


def _build_filter(keys: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(keys["key"].to_numpy())
    fields = {
        "seed": [fuse_filter.seed],
        "segment": [fuse_filter.segment],
        "cells": [fuse_filter.cells.tobytes()],
    }
    return pa.table({"bucket": keys["bucket"][:1], **fields})


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_positive = np.zeros(len(probes), bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment"], np.frombuffer(row["cells"], np.uint8)
        )
        is_positive |= fuse_filter.may_contain(probes["key"].to_numpy())
    return probes.select(["bucket", "digest"]).filter(is_positive)


def _lookup_entries(digests: DataFrame, size: int, snapshot: Snapshot) -> DataFrame:
    """Return the snapshot's entries for ``digests``, prefiltering to keep the shuffle small."""
    positives = materialize(prefilter_digests(digests, size, snapshot))
    join_keys = ["bucket", "digest"]
    return materialize(
        apply_bloom_filter(snapshot.entries, positives, join_keys).join(
            positives, join_keys
        )
    )


def _fetch_texts(docs: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Return the identity columns, normalized ``body`` and digest of each matching document."""
    keyed_docs = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    matched_docs = counted_lookup(
        keyed_docs, lookup_keys, lookup_keys.columns, "left_semi"
    )
    normalized_docs = matched_docs.select(
        *IDENTITY_COLUMNS, collapse_whitespace("text").alias("body")
    )
    return normalized_docs.withColumn("digest", _digest(F.col("body")))


def _match_batch(
    batch: DataFrame, digests: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Add ``keep_id`` to ``digests``, and ``stored`` to flag if that document is in a snapshot."""
    digest_counts, n_digests = materialize_with_count(digests.groupBy("digest").count())
    snapshot_hits = [
        _lookup_entries(digest_counts, n_digests, snapshot) for snapshot in snapshots
    ]
    duplicate_digests = digest_counts.filter(F.col("count") > 1).select("digest")
    candidate_digests = reduce(
        DataFrame.union,
        (hits.select("digest") for hits in snapshot_hits),
        duplicate_digests,
    )
    variants = digests.select("digest", "text_hash").distinct()
    candidate_hashes = materialize(
        variants.join(candidate_digests, "digest", "left_semi").select("text_hash")
    )

    batch_candidates = stage(_fetch_texts(batch, candidate_hashes), "suspects")
    all_candidates = batch_candidates.withColumn("stored", F.lit(False))
    for snapshot, hits in zip(snapshots, snapshot_hits):
        snapshot_candidates = _fetch_texts(
            snapshot.documents, hits.select(*IDENTITY_COLUMNS)
        )
        all_candidates = all_candidates.unionByName(
            snapshot_candidates.withColumn("stored", F.lit(True))
        )
    stored_id = F.min(F.when(F.col("stored"), F.col("doc_id")))
    groups = all_candidates.groupBy("digest", F.col("body").alias("group_body")).agg(
        F.when(F.bool_or("stored"), stored_id)
        .otherwise(F.min("doc_id"))
        .alias("keep_id"),
        F.bool_or("stored").alias("stored"),
    )
    verified = salted_lookup_join(batch_candidates, groups, ["digest"]).filter(
        F.col("body") == F.col("group_body")
    )
    unique = counted_lookup(digests, candidate_hashes, ["text_hash"], "left_anti")
    unique = unique.withColumns({"keep_id": F.col("doc_id"), "stored": F.lit(False)})
    return unique.unionByName(verified.drop("body", "group_body"))
