import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinelake import scratch
from cinelake.llm import class_lm, queries
from cinelake.llm.kernels import exchange
from tests.llm.corpus import make_documents, documents, split_words
from tests.support import assert_same_rows, measure_shuffled_rows, collect_tuples

BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")
GRAMMAR = (
    ("the", "a", "one"),
    ("cat", "dog", "fox", "owl"),
    ("runs", "sleeps", "eats"),
)


def compute_unigram_scores(rows, train_rows):
    def tokenize(row):
        return [*split_words(row["text"], lower=True), None]

    counts = Counter(token for row in train_rows for token in tokenize(row))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [counts[token] for token in tokenize(row)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield row["doc_id"], len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choice(words) for words in GRAMMAR * 4) for _ in range(200)]
    return class_lm.fit_class_model(
        documents(spark, make_documents(texts)), classes=3, sweeps=2
    )


def test_exchange_clustering_recovers_parts_of_speech(grammar_model):
    tables = grammar_model.tables
    class_sets = [
        set(tables.classes[tables.units.of(pa.array(words))]) for words in GRAMMAR
    ]
    assert sorted(map(list, class_sets)) == [[1], [2], [3]]


def test_next_token_probabilities_sum_to_one(grammar_model):
    tables = grammar_model.tables
    word_classes = tables.classes[tables.units.of(tables.common_words)]
    for weights in 10**tables.steps:
        known_prob = weights[word_classes] @ (tables.common_counts + 0.5)
        assert known_prob + 0.5 * weights[1:].sum() + weights[
            exchange.BOUNDARY
        ] == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark, grammar_model):
    docs = documents(spark, make_documents(["The owl eats", "eats owl the"]))
    ordered, scrambled = sorted(class_lm.score_documents(docs, grammar_model).collect())
    assert ordered.base_score == pytest.approx(scrambled.base_score)
    assert ordered.score == pytest.approx(math.log10(1 / 3 / 4 / 3 / 4), abs=0.1)
    assert (
        scrambled.score < ordered.score - 5
        and scrambled.perplexity > ordered.perplexity
    )


def test_tiles_count_all_bigrams_and_exchange_steps_increase_likelihood():
    rng = np.random.default_rng(0)
    units = exchange.Units(pa.array(list("abc")))
    first, second = exchange.bigrams(
        rng.zipf(1.3, 5000) % 900 + 1, np.arange(0, 5001, 50)
    )
    tiles = exchange.build_count_tiles(units, first, second)
    classes = np.append(0, rng.integers(1, 6, len(units) - 1))
    likelihoods = []
    for shard in range(units.shards):
        counts = exchange.count_class_bigrams(units, classes, 6, [tiles])
        expected = np.bincount(classes[first] * 6 + classes[second], minlength=36)
        assert np.array_equal(counts.ravel(), expected)
        likelihoods.append(exchange.log_likelihood(counts))
        [(_, new_classes)] = exchange.run_exchange_step(
            units, classes, counts, [tiles[shard : shard + 1]]
        )
        classes[shard :: units.shards] = new_classes
    assert (np.diff(likelihoods) > 0).all()


def test_class_model_outperforms_unigram_on_held_out_documents(
    spark, sample_dir, sample_rows
):
    result = queries.language_model_scores(spark, sample_dir).collect()
    train_rows = [
        row for row in sample_rows if zlib.crc32(b"%d" % row["doc_id"]) % 5 != 1
    ]
    base_rows = [tuple(row[name] for name in BASE_COLUMNS) for row in result]
    assert_same_rows(base_rows, compute_unigram_scores(sample_rows, train_rows))
    assert np.mean([row.score > row.base_score for row in result if row.held_out]) > 0.9


def test_edge_case_scores_are_independent_of_common_word_limit(
    awkward, awkward_rows, monkeypatch
):
    def fit_and_score(**options):
        model = class_lm.fit_class_model(awkward, classes=8, sweeps=1, **options)
        return class_lm.score_documents(awkward, model)

    expected = collect_tuples(fit_and_score())
    assert_same_rows(
        [row[:5] for row in expected],
        compute_unigram_scores(awkward_rows, awkward_rows),
    )
    monkeypatch.setattr(class_lm, "_TILES_PER_SUM", 2)
    assert_same_rows(fit_and_score(common_words=2), expected)


def test_frequent_words_in_large_vocabulary_are_clustered_individually(spark):
    # Synthetic words with the same suffix, distinguishable only by their context.
    labels = random.Random(0).choices([0, 1], k=18_000)
    texts = [f"before{label} {i:05}ing after{label}" for i, label in enumerate(labels)]
    docs = documents(spark, make_documents(texts))
    model = class_lm.fit_class_model(docs.crossJoin(spark.range(20)))
    scores = [row.score for row in class_lm.score_documents(docs, model).collect()]
    # All texts are equally frequent. Assigning a word to a class that mixes both labels would
    # halve the probability of its text.
    assert min(scores) == pytest.approx(-math.log10(len(texts)), abs=0.1)


def test_joined_and_in_memory_vocabularies_give_same_classes_and_scores(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(f"w{word}" for word in rng.zipf(1.4, i % 40)) for i in range(400)]
    docs, train_docs = (
        documents(spark, make_documents(subset)) for subset in (texts, texts[:300])
    )
    in_memory_model, joined_model = (
        class_lm.fit_class_model(train_docs, classes=5, sweeps=1, common_words=limit)
        for limit in (10_000, 3)
    )
    assert (
        len(joined_model.tables.units.words)
        == 3
        < len(in_memory_model.tables.units.words)
    )
    assert_same_rows(
        joined_model.vocabulary, collect_tuples(in_memory_model.vocabulary)
    )
    expected = collect_tuples(class_lm.score_documents(docs, in_memory_model))
    assert_same_rows(class_lm.score_documents(docs, joined_model), expected)


def test_training_does_not_shuffle_or_retain_pooled_word_occurrences(
    spark, monkeypatch, tmp_path
):
    # Synthetic vocabulary: 2,000 words that occur ten times each, plus three frequent words.
    pooled_texts = [
        " ".join(f"w{i % 20}x{word}" for word in range(100)) for i in range(200)
    ]
    docs = documents(
        spark, make_documents([f"a b c {text}" for text in pooled_texts])
    ).coalesce(2)
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    model, shuffled_rows = measure_shuffled_rows(
        spark, lambda: class_lm.fit_class_model(docs, sweeps=0, common_words=1)
    )
    assert model.tokens == 200 * 104
    assert 2000 < shuffled_rows < model.tokens / 3
    assert list(tmp_path.glob("words-*")) and not list(tmp_path.glob("texts-*"))


def test_tile_packing_round_trips_small_and_large_counts():
    counts = np.array([1, 255, 256, 2**16, 2**32 + 5, 2**62])
    tiles = [
        (np.cumsum(counts[:size]), counts[:size]) for size in range(len(counts) + 1)
    ]
    packed = exchange._pack_tiles(range(len(tiles)), *zip(*tiles))
    for (_, *unpacked), tile in zip(
        exchange._unpack_tiles([packed]), tiles, strict=True
    ):
        assert np.array_equal(unpacked, tile)


def test_exchange_step_assigns_each_unit_to_max_likelihood_class():
    rng = np.random.default_rng(0)
    units = exchange.Units(pa.array(list("abc")))
    first, second = exchange.bigrams(
        rng.zipf(1.3, 3000) % 40 + 1, np.arange(0, 3001, 50)
    )
    classes = np.append(0, rng.integers(1, 6, len(units) - 1))
    tiles = exchange.build_count_tiles(units, first, second)
    counts = exchange.count_class_bigrams(units, classes, 6, [tiles])
    [(_, new_classes)] = exchange.run_exchange_step(
        units, classes, counts, [tiles[1:2]]
    )

    def assign_and_score(unit, target):
        classes[unit] = target
        return exchange.log_likelihood(
            exchange.count_class_bigrams(units, classes, 6, [tiles])
        )

    for unit in range(1, 41, units.shards):
        classes[unit] = 1 + np.argmax(
            [assign_and_score(unit, target) for target in range(1, 6)]
        )
    assert np.array_equal(new_classes, classes[1 :: units.shards])


def test_merge_tiles_sums_counts_with_millions_of_units():
    rng = np.random.default_rng(0)
    units = exchange.Units(pa.array(["a"]), joined=5_000_000)
    first = rng.integers(0, units.slots - 1, 1000) * units.shards
    second = rng.integers(0, len(units), 1000)
    classes = rng.integers(0, 3, len(units))
    merged = exchange.merge_tiles(
        [exchange.build_count_tiles(units, first, second)[:1]] * 7
    )
    counts = np.bincount(classes[first] * 3 + classes[second])
    assert np.array_equal(
        exchange.count_class_bigrams(units, classes, 3, [merged]).ravel(), 7 * counts
    )


def test_all_tokens_are_unknown_with_empty_training_set(
    awkward, awkward_rows, no_documents
):
    model = class_lm.fit_class_model(no_documents, sweeps=1)
    result = collect_tuples(class_lm.score_documents(awkward, model))
    assert_same_rows(
        [row[:5] for row in result], compute_unigram_scores(awkward_rows, [])
    )
    assert all(-math.inf < row[5] < 0 for row in result)
    assert class_lm.score_documents(no_documents, model).isEmpty()
