"""Near-duplicate detection using SimHash fingerprints and exact vantage-point tree search.

The upper levels of a tree partition the distinct fingerprints into shards. Each fingerprint is
indexed in one shard and queried against other shards that overlap its search radius. Within a
shard, a task builds the rest of the tree, runs the local and cross-shard queries, and emits a
spanning forest of the matches, which avoids materializing every pair in a dense cluster.

Over all 64 bits, most fingerprints lie within three bits of a median, so pruning is ineffective.
Two trees are used instead, one per 32-bit half: a matching pair differs by at most half the maximum
distance in one of the halves, and the smaller radius crosses far fewer partition boundaries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.kernels.blocks import lengths_to_offsets
from cinelake.llm.kernels.vantage_tree import (
    ALL_BITS,
    Metric,
    ShardIndex,
    VantagePointTree,
)
from cinelake.llm.rows import mark_canonical_rows, text_hash
from cinelake.llm.text import ascii_lower, bind, words
from cinelake.operators.graphs import connected_components
from cinelake.operators.joins import salted_lookup_join, get_shuffle_partitions
from cinelake.scratch import materialize, materialize_with_count

SHARD_SIZE = 2**19
MAX_TREE_SAMPLE = 2**21

_HALF_MASKS = (2**32 - 1, ALL_BITS - (2**32 - 1))
_SAMPLE_PER_SHARD = 32
_MIN_SHARD_SIZE = 512
_BATCHES_PER_TRAVERSAL = 16
_MAX_HASHES_PER_BLOCK = 2**15


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and signed 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in a strict majority of the text's shingle hashes; ties yield 0.
    Shingles, including duplicates, are ASCII-lowercased and hashed with XXH64 (seed 42). Text with
    fewer than ``shingle_words`` words forms one shingle, and text with no words has fingerprint 0.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle = [F.get(tokens, start + offset) for offset in range(shingle_words)]
            return F.xxhash64(F.concat_ws(" ", *shingle))

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0))
        )
        return F.when(F.size(tokens) > 0, F.transform(starts, hash_shingle_at))

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = _majority_bits(batch["hashes"])
            yield batch.drop_columns("hashes").append_column(
                "fingerprint", fingerprints
            )

    shingle_hashes = bind(words(ascii_lower("text")), hash_shingles).alias("hashes")
    hashed = docs.select(F.col("doc_id").cast("long"), text_hash(), shingle_hashes)
    return hashed.mapInArrow(
        compute_fingerprints, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicate documents and mark one canonical row per group.

    Returns the columns of :func:`fingerprint_documents` plus ``component_id``, ``group_size`` and
    ``kept``. Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id``
    is the lowest id in the connected component. Exactly one row per component is kept, even if that
    id is duplicated. Null texts and texts with no words share fingerprint 0 and form one component.
    """
    fingerprinted = materialize(fingerprint_documents(docs, shingle_words))
    edges = link_fingerprints(
        fingerprinted.select("fingerprint"), max_distance, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = salted_lookup_join(fingerprinted, roots, ["fingerprint"], "left")
    marked = mark_canonical_rows(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), ["root"]
    )
    component_id = F.col("first_id").alias("component_id")
    return marked.select(
        "doc_id", "fingerprint", component_id, "group_size", "kept", "text_hash"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) connecting fingerprints within ``max_distance``.

    The edges yield the same connected components as the full set of matching pairs. The routing
    trees are fitted on a sample of 32 fingerprints per shard, capped at ``MAX_TREE_SAMPLE``. The
    sample only determines shard boundaries; every fingerprint is indexed and queried.
    """
    distinct, num_distinct = materialize_with_count(fingerprints.distinct())
    num_partitions = get_shuffle_partitions(distinct)
    num_shards = max(
        math.ceil(num_distinct / shard_size),
        min(num_partitions, num_distinct // _MIN_SHARD_SIZE),
    )
    sample_size = min((num_shards - 1) * _SAMPLE_PER_SHARD, MAX_TREE_SAMPLE)
    sampled = distinct.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(max(num_distinct, 1))) < sample_size
    )
    sample = sampled.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    routing_trees = [
        VantagePointTree(sample, _build_metrics(half, max_distance), _SAMPLE_PER_SHARD)
        for half in (0, 1)
    ]
    routed_schema = "half int, shard int, visitor boolean, fingerprint bigint"
    return (
        distinct.mapInArrow(partial(_route_to_shards, routing_trees), routed_schema)
        .repartition(num_partitions, "half", "shard")
        .sortWithinPartitions("half", "shard", "visitor")
        .mapInArrow(
            partial(_search_shards, max_distance), "source bigint, target bigint"
        )
    )


def _build_metrics(half: int, max_distance: int) -> tuple[Metric, Metric]:
    """Return the metric for ``half`` and a 64-bit fallback for fingerprints equal on that half."""
    return Metric(_HALF_MASKS[half], max_distance // 2), Metric(ALL_BITS, max_distance)


def _majority_bits(hashes: pa.Array) -> pa.Array:
    hash_bytes = (
        hashes.flatten()
        .to_numpy()
        .astype("<i8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
    )
    offsets = lengths_to_offsets(hashes.value_lengths().fill_null(0).to_numpy())
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row, (row_start, row_end) in enumerate(
        zip(offsets.tolist(), offsets[1:].tolist())
    ):
        for start in range(row_start, row_end, _MAX_HASHES_PER_BLOCK):
            bits = np.unpackbits(
                hash_bytes[start : min(start + _MAX_HASHES_PER_BLOCK, row_end)]
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view("<i8"))


def _coalesce_batches(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate batches to amortize the fixed per-node cost of a tree traversal."""
    while buffered := list(islice(arrays, _BATCHES_PER_TRAVERSAL)):
        yield np.concatenate(buffered)


def _route_to_shards(
    tops: Sequence[VantagePointTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and lower-numbered shards in its search radius.

    Higher-numbered shards are skipped because each pair only needs to be found from one side.
    """
    for points in _coalesce_batches(
        batch["fingerprint"].to_numpy().view(np.uint64) for batch in batches
    ):
        for half, tree in enumerate(tops):
            primary_shards = np.empty(len(points), np.int32)
            for shard, indices in tree.descend(points, nearby=False):
                primary_shards[indices] = shard
            shards, indices = zip(*tree.descend(points, nearby=True))
            shards = np.repeat(
                np.int32(shards), [len(shard_indices) for shard_indices in indices]
            )
            indices = np.concatenate(indices)
            columns = {
                "half": np.full(len(indices), half, np.int32),
                "shard": shards,
                "visitor": shards != primary_shards[indices],
                "fingerprint": points[indices].view(np.int64),
            }
            yield pa.record_batch(columns).filter(shards <= primary_shards[indices])


def _iter_sorted_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray]]:
    """Split sorted batches into runs with the same (``half``, ``shard``, ``visitor``) key."""
    for batch in batches:
        *keys, points = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        keys = np.stack(keys, axis=1)
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        yield from zip(
            keys[starts].tolist(), np.split(points.view(np.uint64), starts[1:])
        )


def _search_shards(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search each shard's local fingerprints, then stream its cross-shard queries.

    Local fingerprints must sort first within each shard.
    """

    def find_edges(index: ShardIndex, queries: np.ndarray) -> pa.RecordBatch:
        endpoints = [nodes.view(np.int64) for nodes in index.spanning_links(queries)]
        return pa.record_batch(endpoints, ["source", "target"])

    for (half, _, is_cross_shard), runs in groupby(
        _iter_sorted_groups(batches), itemgetter(0)
    ):
        arrays = map(itemgetter(1), runs)
        if not is_cross_shard:
            local_points = np.concatenate(list(arrays))
            index = ShardIndex(
                local_points, _build_metrics(half, max_distance), max_distance
            )
            yield find_edges(index, local_points)
        for cross_shard_queries in _coalesce_batches(arrays):
            yield find_edges(index, cross_shard_queries)
