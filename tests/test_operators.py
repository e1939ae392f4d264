"""Test the generic operators against brute-force reference implementations on skewed data."""

import math
from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators import cooccurrence, cosine, graphs, joins
from cinelake.operators.calendar import join_daily
from cinelake.operators.cooccurrence import get_top_cooccurrences
from cinelake.operators.cosine import find_similar_texts
from cinelake.operators.edit_distance import join_within_edits
from cinelake.operators.graphs import connected_components, page_rank
from cinelake.operators.joins import join_on_signature, lookup_join
from cinelake.operators.missing import compute_daily_defaults, fill_from_defaults
from cinelake.operators.quantiles import exact_quantiles
from cinelake.operators.sequences import forward_fill, number_rows, with_previous_row
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    get_query_plan,
    collect_tuples,
)


def test_number_rows_handles_duplicates_across_range_partitions(spark):
    rng = Random(1)
    rows = [("hot", 5)] * 300
    rows += [(rng.choice(["a", "hot", None]), rng.randrange(50)) for _ in range(200)]
    key_counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: row[1]):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    df = make_dataframe(spark, "key string, value int", rows).repartition(7)
    assert_same_rows(number_rows(df, ["key"], ["value"], "number"), expected)


def test_with_previous_row_crosses_range_partitions_but_not_keys(spark):
    sizes = {None: 3, "a": 1, "hot": 300, "z": 40}
    df = make_dataframe(
        spark, "key string, at int", [(k, i) for k in sizes for i in range(sizes[k])]
    )
    actual = collect_tuples(
        with_previous_row(df, "key", ["at"], ["at"]), "key", "at", "previous.at"
    )
    expected = [
        (key, i, i - 1 if i else None) for key in sizes for i in range(sizes[key])
    ]
    assert_same_rows(actual, expected)


def test_quantiles_are_interpolated_exactly(spark):
    rng = Random(2)
    groups = {
        "small": [1.0, 2.0, 3.0, 10.0],
        "single": [4.0],
        None: [7.0] * 200 + [rng.random() * 20 for _ in range(300)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = make_dataframe(spark, "key string, value double", [*rows, ("empty", None)])
    probabilities = {
        "least": 0.0,
        "low": 0.25,
        "middle": 0.5,
        "high": 0.95,
        "most": 1.0,
    }
    expected = [
        (key, *np.quantile(groups[key], [*probabilities.values()]).tolist())
        for key in groups
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", probabilities), expected)


def test_nulls_are_imputed_from_same_day_only(spark):
    rows = [
        (day(0), 2021, 10.0),
        (day(0), 2020, 20.0),
        (day(0), None, None),
        (day(1), None, None),
    ]
    movies_df = make_dataframe(spark, "day date, year int, score double", rows)
    imputed_df = fill_from_defaults(
        movies_df, compute_daily_defaults(movies_df, "day", ["year"], ["score"]), "day"
    )
    assert_same_rows(imputed_df, [*rows[:2], (day(0), 2020, 15.0), rows[3]])


def test_join_daily_rejects_non_date_join_key(spark):
    df = make_dataframe(spark, "id bigint", [(1,)])
    with pytest.raises(TypeError):
        join_daily(df, df, "id")


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(20_000, numPartitions=8)
    df = df.withColumn("key", F.when(F.col("id") % 20 == 0, F.col("id")))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 1000,
        19_000: 19_000,
    }
    assert "skew=true" in get_query_plan(joined_df)


def test_tiled_signature_join_emits_each_pair_once(spark):
    rows = [("popular", item) for item in range(25)] + [
        ("rare", 1),
        ("rare", 30),
        ("alone", 2),
    ]
    signatures_df = make_dataframe(spark, "mark string, item int", rows)
    pairs_df = join_on_signature(signatures_df, "mark", "item", tile_rows=4)
    assert_same_rows(
        collect_tuples(pairs_df, "a.item", "b.item"),
        [*combinations(range(25), 2), (1, 30)],
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = list(range(400))
    Random(3).shuffle(nodes)
    edges = list(zip(nodes[:199], nodes[1:200])) + [
        (nodes[200], node) for node in nodes[201:390]
    ]
    edges += [*permutations(nodes[390:393], 2), (nodes[399], nodes[399])]
    roots = brute_force.find_connected_components(nodes, edges)
    components_df = connected_components(
        make_dataframe(spark, "source bigint, target bigint", edges)
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_page_rank_handles_weights_dangling_nodes_isolated_nodes_and_split_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 1)
    weights = {(1, 2): 3, (1, 3): 1, (2, 3): 1, (3, 1): 2, (3, 4): 1}
    nodes_df = make_dataframe(spark, "node bigint", [(node,) for node in range(1, 6)])
    edges = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        nodes_df,
        make_dataframe(spark, "source bigint, target bigint, weight bigint", edges),
    )
    expected = brute_force.compute_stationary_distribution(range(1, 6), weights)
    assert dict(collect_tuples(ranks_df)) == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize("crowd", [1, 1000])
def test_find_similar_texts_returns_all_pairs_regardless_of_hot_word_threshold(
    spark, crowd
):
    rng = Random(4)
    texts = {
        i: {"all", *(f"w{int(rng.paretovariate(0.5)) % 60}" for _ in range(i % 9))}
        for i in range(200)
    }
    doc_freq = Counter(word for words in texts.values() for word in words)

    def squared_norm(words):
        return sum(math.log(len(texts) / doc_freq[word]) ** 2 for word in words)

    scores = {
        (a, b): squared_norm(texts[a] & texts[b])
        / math.sqrt(squared_norm(texts[a]) * squared_norm(texts[b]))
        for a, b in combinations([i for i in texts if squared_norm(texts[i])], 2)
    }
    df = make_dataframe(
        spark, "id bigint, words array<string>", [(i, [*texts[i]]) for i in texts]
    )
    expected = [(*pair, score) for pair, score in scores.items() if score >= 0.6]
    assert len(expected) > 100
    assert_same_rows(find_similar_texts(df, 0.6, crowd), expected)


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(1, 0), (2, 0), (2, 5), (2, 40), (3, 0), (3, 60)]
)
def test_join_within_edits_returns_all_matches_regardless_of_block_size_threshold(
    spark, max_edits, crowd
):
    rng = Random(5)

    def generate_titles():
        texts = ("".join(rng.choices("ab😀", k=rng.randrange(11))) for _ in range(250))
        return list({(rng.choice([1, 1, 1, 1, 1, 1, 1, 2]), text) for text in texts})

    left, right = generate_titles(), generate_titles()
    expected = [
        (block, a, b, distance)
        for block, a in left
        for other_block, b in right
        if block == other_block
        and (distance := brute_force.edit_distance(a, b)) <= max_edits
    ]
    input_dfs = make_dataframe(spark, "block int, a string", left), make_dataframe(
        spark, "block int, b string", right
    )
    assert_same_rows(
        join_within_edits(*input_dfs, ["block"], ("a", "b"), max_edits, crowd), expected
    )


@pytest.mark.parametrize(
    ("giant_size", "min_shared"), [(1000, 2), (30, 2), (3, 2), (30, 1)]
)
def test_top_cooccurrences_are_independent_of_large_basket_threshold(
    spark, giant_size, min_shared
):
    rng = Random(6)
    sizes = [110, 80, 50, *(rng.randint(1, 9) for _ in range(40))]
    baskets = [rng.sample(range(120), size) for size in sizes]
    cooccurrence_counts = defaultdict(Counter)
    for item, other in (pair for basket in baskets for pair in permutations(basket, 2)):
        cooccurrence_counts[item][other] += 1
    expected = [
        (item, rank, other, counts[other])
        for item, counts in cooccurrence_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda o: (-counts[o], o))[:5], 1
        )
        if counts[other] >= min_shared
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = make_dataframe(
        spark, "basket bigint, item bigint", basket_items + basket_items[:20]
    )
    top_pairs_df = get_top_cooccurrences(basket_items, 5, min_shared, giant_size)
    assert_same_rows(
        collect_tuples(top_pairs_df, "item", "place", "other", "shared"), expected
    )


def test_many_large_baskets_are_not_expanded_into_item_pairs(spark, monkeypatch):
    input_counts = []

    def spy_join(df, *args):
        input_counts.append(df.count())
        return join_on_signature(df, *args)

    monkeypatch.setattr(cooccurrence, "join_on_signature", spy_join)
    basket_items_df = spark.range(50 * 2000).selectExpr(
        "id % 50 AS basket", "id DIV 50 AS item"
    )
    top_pairs = collect_tuples(
        get_top_cooccurrences(basket_items_df, 1, 2), "item", "other", "shared"
    )
    assert_same_rows(top_pairs, [(item, int(item == 0), 50) for item in range(2000)])
    assert sorted(input_counts) == [0, 50]


def test_salting_splits_hot_key_without_adaptive_execution(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    df = session.range(32_000, numPartitions=32)
    df = df.withColumn("key", F.when(F.col("id") % 20 == 0, F.col("id")))
    joined_df = joins.counted_lookup(df, df.groupBy("key").count(), ["key"], max_rows=0)
    counts, partition_ids = zip(
        *collect_tuples(joined_df, "count", F.spark_partition_id())
    )
    assert Counter(counts) == {1: 1600, 30_400: 30_400}
    assert max(Counter(partition_ids).values()) < 32_000 / 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 256)
    df = spark.range(-5000, 5000)
    keys = {(key,) for key in range(-5000, 5000, 10)}
    keys_df = make_dataframe(spark, "id int", keys)
    candidates = set(collect_tuples(joins.apply_bloom_filter(df, keys_df, ["id"])))
    assert keys < candidates and len(candidates) < 1200
    for how, expected in (
        ("left_semi", keys),
        ("left_anti", set(collect_tuples(df)) - keys),
    ):
        assert_same_rows(
            joins.counted_lookup(df, keys_df, ["id"], how, max_rows=0), expected
        )


def test_forward_fill_crosses_range_partitions_but_not_keys(spark):
    rows = [("a", 0, 1), ("z", 0, None)] + [
        ("hot", i, {5: 7, 290: 8}.get(i)) for i in range(300)
    ]
    df = make_dataframe(spark, "key string, at int, value int", rows)
    filled_df = forward_fill(df, "key", ["at"], "value")
    expected = [("hot", i, None if i < 5 else 7 + (i >= 290)) for i in range(300)]
    assert_same_rows(filled_df, rows[:2] + expected)


def test_texts_sharing_one_word_produce_no_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def spy_join(*args):
        pairs_df = join_on_signature(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(cosine, "join_on_signature", spy_join)
    # Each word maps to a line (mod 31) in a 31x31 grid of texts, so two texts share at most one word.
    words_expr = "transform(sequence(0, 3), k -> concat(k, ':', (id + k * (id DIV 31)) % 31)) AS words"
    assert find_similar_texts(
        spark.range(31 * 31).selectExpr("id", words_expr), 0.6
    ).isEmpty()
    assert pair_counts == [0]
