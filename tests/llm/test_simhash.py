import numpy as np
import pytest
import xxhash

from cinelake.llm import queries
from cinelake.llm.kernels.vantage_tree import (
    ALL_BITS,
    Metric,
    ShardIndex,
    VantagePointTree,
)
from cinelake.llm.simhash import find_near_copies, link_fingerprints
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, make_dataframe, collect_tuples


def simhash(text):
    tokens = split_words(text, lower=True)
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), seed=42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    labels, (left, right) = np.arange(num_nodes), np.array(edges, int).reshape(-1, 2).T
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels.tolist()


def cluster_fingerprints(fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return find_connected_components(len(fingerprints), np.argwhere(adjacency))


def expected_groups(rows):
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    fingerprints = [simhash(row["text"]) for row in rows]
    roots = cluster_fingerprints(fingerprints)
    for i, (row, root) in enumerate(zip(rows, roots)):
        yield row["doc_id"], fingerprints[i], rows[root]["doc_id"], roots.count(
            root
        ), i == root


def make_clustered_fingerprints():
    """Generate chains with 1-5 bit steps, a dense cluster, and a group sharing its upper bits."""
    rng = np.random.default_rng(0)

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_bits, replace=False)
        )

    fingerprints = rng.integers(0, 2**64, 700, np.uint64).tolist()
    for i in range(1400):
        fingerprints.append(flip_bits(fingerprints[i], 1 + i % 5))
    fingerprints += [flip_bits(fingerprints[0], i % 5) for i in range(600)]
    fingerprints += [flip_bits(fingerprints[1], 6, bit_width=16) for _ in range(300)]
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_overlapping_shards_preserve_connected_components(spark, distance):
    fingerprints = make_clustered_fingerprints()
    node_ids = {
        value: i for i, value in enumerate(fingerprints.view(np.int64).tolist())
    }
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in node_ids]
    )
    edges = collect_tuples(link_fingerprints(fingerprints_df, distance, shard_size=100))
    components = find_connected_components(
        len(fingerprints), [(node_ids[a], node_ids[b]) for a, b in edges]
    )
    assert components == cluster_fingerprints(fingerprints, distance)


def test_triangle_inequality_prunes_most_leaves():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    tree = VantagePointTree(
        fingerprints, (Metric(2**32 - 1, 1), Metric(ALL_BITS, 3)), leaf_size=32
    )
    leaf_visits = sum(
        len(probes) for _, probes in tree.descend(fingerprints, nearby=True)
    )
    assert leaf_visits / len(fingerprints) < 0.02 * len(tree.leaves)


def test_dense_cluster_yields_one_edge_per_non_root_fingerprint():
    fingerprints = np.array([1 << bit for bit in range(64)], np.uint64)
    sources, targets = ShardIndex(
        fingerprints, (Metric(ALL_BITS, 3),), 3
    ).spanning_links(fingerprints)
    assert len(sources) == 63 and set(targets.tolist()) == {1}


def test_query_matches_brute_force_comparison(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fp:016x}", *rest)
        for doc_id, fp, *rest in expected_groups(sample_rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_keeps_one_row_per_cluster_on_edge_case_input(awkward, awkward_rows):
    signed_rows = collect_tuples(find_near_copies(awkward).drop("text_hash"))
    unsigned_rows = [(doc_id, fp % 2**64, *rest) for doc_id, fp, *rest in signed_rows]
    assert_same_rows(unsigned_rows, expected_groups(awkward_rows))


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_copies(no_documents).isEmpty()
