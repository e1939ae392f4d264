"""A class-based bigram language model (Brown et al., 1992), for scoring documents by perplexity.

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

Classes are learned with distributed exchange clustering (Uszkoreit and Brants, 2008): the bigram
counts are sharded, and each step reassigns the words in a third of the shards with the rest fixed.

Word counts are exact, so the vocabulary table grows with the corpus. The most common words are
shipped in the task closure and the rest are looked up with a join, which also keeps hot keys out
of the shuffle. Clustering identifies words only by rank, and its tasks share the current class
assignments as one byte per word (two beyond 255 classes).

Tokenization splits on ASCII whitespace, lowercases A to Z, and appends one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.kernels import exchange
from cinelake.llm.kernels.blocks import (
    to_list_array,
    iter_blocks,
    get_string_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_string_array,
    split_words,
)
from cinelake.llm.kernels.exchange import BOUNDARY, Units
from cinelake.llm.vocabulary import COUNT_BLOCK_BYTES, get_top_words, count_words
from cinelake.operators.joins import (
    apply_bloom_filter,
    salted_lookup_join,
    get_shuffle_partitions,
)
from cinelake.operators.sequences import number_rows
from cinelake.scratch import stage, stage_in, temporary_folder

MAX_COMMON_WORDS = 2**18
# Additive smoothing, applied to every word including the unknown word.
PSEUDO_COUNT = 0.5

_TILE_SCHEMA = "shard int, cells bigint, gaps binary, counts binary"
_TILES_PER_SUM = 256
_STEPS_PER_SWEEP = 3
_UNRESOLVED_WORDS_SCHEMA = "rare array<string>, contexts binary"
_PARTIAL_SCORES_SCHEMA = f"doc_id bigint, n_tokens bigint, class_score double, count_score double, {_UNRESOLVED_WORDS_SCHEMA}"
_CONTEXT_DTYPE = np.dtype(("<i4", 3))


@dataclass(frozen=True)
class ClassTables:
    """The model's in-memory lookup tables, whose size is bounded by its hyperparameters.

    ``steps[a, b]`` is the log10 of P(class ``b`` | class ``a``) divided by the smoothed token count
    of ``b``. Adding the log10 of a word's smoothed count gives the word's log10 probability.
    """

    units: Units
    classes: np.ndarray
    steps: np.ndarray
    common_words: pa.StringArray
    common_counts: np.ndarray

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's partial scores, and the ``rare`` words that need a vocabulary join."""
        log_counts = np.append(np.log10(self.common_counts + PSEUDO_COUNT), 0.0)
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                distinct_words, token_ids, offsets = _tokenize(batch["text"][block])
                classes = self.classes[self.units.of(distinct_words)][token_ids]
                ranks = (
                    pc.index_in(distinct_words, self.common_words)
                    .fill_null(-1)
                    .to_numpy()[token_ids]
                )
                n_tokens = np.diff(offsets) + 1
                is_rare = ranks < 0
                first, second, is_resolved = exchange.mask_unresolved_bigrams(
                    classes, offsets, is_rare
                )
                log_transitions = np.where(is_resolved, self.steps[first, second], 0.0)
                contexts = exchange.get_unresolved_contexts(
                    classes[is_rare], first, second
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block],
                        "n_tokens": n_tokens,
                        "class_score": _segment_sums(
                            log_transitions, lengths_to_offsets(n_tokens)
                        ),
                        "count_score": _segment_sums(log_counts[ranks], offsets),
                        **_pack_unresolved_words(
                            distinct_words.take(token_ids[is_rare]),
                            contexts,
                            is_rare,
                            offsets,
                        ),
                    }
                )

    def score_contexts(self, contexts: pa.Array, matches: pa.Array) -> pa.Array:
        """Sum each text's log transitions to and from rare words, with classes from ``matches``."""
        resolved, offsets = _fill(contexts, matches)
        first, second, context_ids = exchange.contexts_to_bigrams(resolved)
        return pa.array(
            _segment_sums(np.bincount(context_ids, self.steps[first, second]), offsets)
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained model: its lookup ``tables``, the ``vocabulary``, and corpus totals.

    The vocabulary has ``word``, ``count`` and ``class`` columns. ``class`` is null for words that
    take the class of their suffix bucket.
    """

    tables: ClassTables
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    min_count: int = 20,
    sweeps: int = 4,
    common_words: int = MAX_COMMON_WORDS,
) -> ClassModel:
    """Train a model on the ``text`` column of ``docs``, without deduplicating rows.

    Words that occur at least ``min_count`` times are clustered individually; rarer words are
    clustered by suffix bucket. Clustering runs ``sweeps`` passes, with ties going to the lowest
    class. ``common_words`` affects the query plan but not the scores. With empty input, all classes
    are equally likely and all words are unknown.
    """
    vocabulary = count_words(docs, lower=True)
    top_words = get_top_words(vocabulary, common_words)
    words = to_string_array(top_words["word"].combine_chunks())
    counts = top_words["count"].to_numpy()
    is_frequent = F.col("count") >= min_count
    ranked = number_rows(
        vocabulary.filter(is_frequent), [], [F.desc("count"), "word"], "unit"
    )
    frequent_words = stage(ranked, "units")
    infrequent_words = vocabulary.filter(~is_frequent)
    in_memory_units = Units(to_string_array(words[: np.sum(counts >= min_count)]))
    units = Units(
        in_memory_units.words, frequent_words.count() - len(in_memory_units.words)
    )

    tiles = _count_bigrams(docs, units, frequent_words)
    assignments, pairs = _cluster_units(tiles, units.unlisted(), classes + 1, sweeps)
    class_sizes = _class_sizes(
        infrequent_words, units.unlisted(), assignments, classes + 1
    )
    in_memory_classes = np.delete(
        assignments, slice(in_memory_units.first_pool, units.first_pool)
    )
    tables = ClassTables(
        in_memory_units,
        in_memory_classes,
        _compute_log_transitions(pairs, class_sizes),
        words,
        counts,
    )
    vocabulary = _with_classes(frequent_words, assignments).unionByName(
        infrequent_words, allowMissingColumns=True
    )
    n_texts = int(pairs[BOUNDARY].sum())
    return ClassModel(
        tables,
        vocabulary,
        n_texts,
        int(pairs.sum()),
        int(class_sizes.sum()) + (n_texts > 0),
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return each row's ``doc_id``, token counts, ``score`` (log10 probability) and ``perplexity``.

    ``n_known`` is how many of its ``n_tokens`` were seen in training, and ``train_tokens`` is the
    size of the training corpus. ``base_score`` is the log10 probability under a unigram model with
    the same counts. An empty text consists of just the end token.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    partial_scores = texts.mapInArrow(model.tables.score, _PARTIAL_SCORES_SCHEMA)
    joined = _join_rare_words(
        stage(_add_row_id(partial_scores), "texts"),
        model.vocabulary,
        "class",
        F.count("*").alias("n_found"),
        F.sum(F.log10(F.col("count") + PSEUDO_COUNT)).alias("found_score"),
    )
    rare_transition_score = F.arrow_udf(model.tables.score_contexts, "double")(
        "contexts", "found"
    )
    joined = joined.fillna(0, ["n_found", "found_score"]).withColumn(
        "rare_steps", rare_transition_score
    )

    n_tokens = F.col("n_tokens")
    n_unknown = F.col("rare") - F.col("n_found")
    word_score = (
        F.col("count_score") + F.col("found_score") + n_unknown * _log10(PSEUDO_COUNT)
    )
    unigram_mass = model.tokens + PSEUDO_COUNT * (model.distinct_tokens + 1)
    base_score = (
        word_score
        + _log10(model.texts + PSEUDO_COUNT)
        - n_tokens * _log10(unigram_mass)
    )
    score = word_score + F.col("class_score") + F.col("rare_steps")
    return joined.select(
        "doc_id",
        "n_tokens",
        (n_tokens - n_unknown - int(model.texts == 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _log10(value: float) -> float:
    return float(np.log10(value))


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(
        offsets_to_segment_ids(offsets), values, len(offsets) - 1
    ).astype(np.float64)


def _tokenize(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's index into them, and each text's token offsets."""
    tokens, offsets = split_words(pc.ascii_lower(texts))
    encoded = tokens.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _pack_unresolved_words(
    words: pa.StringArray,
    contexts: np.ndarray,
    is_unresolved: np.ndarray,
    offsets: np.ndarray,
) -> dict[str, pa.Array]:
    """Pack each text's unresolved ``words`` into a list and their ``contexts`` into bytes."""
    word_offsets = lengths_to_offsets(is_unresolved)[offsets]
    packed = [
        chunk.tobytes()
        for chunk in np.split(contexts.astype(_CONTEXT_DTYPE.base), word_offsets[1:-1])
    ]
    return {
        "rare": to_list_array(word_offsets, words),
        "contexts": pa.array(packed, pa.binary()),
    }


def _add_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row", F.monotonically_increasing_id())


def _join_rare_words(
    df: DataFrame,
    lookup: DataFrame,
    item: str,
    *aggregations: Column,
    screen: bool = False,
) -> DataFrame:
    """Join each row's ``rare`` words to ``lookup``, and replace ``rare`` with its length.

    ``df`` must be materialized so that its ``row`` ids are stable. ``found`` lists the position and
    ``item`` of each match whose ``item`` is not null. ``screen`` applies a Bloom filter to drop
    most unmatched words before the shuffle, which pays off when there are many.
    """
    rare_words = df.select("row", F.posexplode("rare").alias("place", "word"))
    if screen:
        rare_words = apply_bloom_filter(rare_words, lookup, ["word"])
    entry = F.when(
        F.col(item).isNotNull(), F.struct("place", F.col(item).alias("item"))
    )
    matches = salted_lookup_join(rare_words, lookup, ["word"]).groupBy("row")
    matches = matches.agg(F.collect_list(entry).alias("found"), *aggregations)
    return df.withColumn("rare", F.size("rare")).join(matches, "row", "left")


def _fill(contexts: pa.Array, matches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contexts with ``matches`` overriding suffix-bucket defaults, and text offsets."""
    data, offsets = get_string_buffers(pa.concat_arrays([contexts]).cast(pa.binary()))
    resolved = np.frombuffer(data, _CONTEXT_DTYPE).astype(np.int64)
    offsets = offsets // _CONTEXT_DTYPE.itemsize
    positions, items = (field.to_numpy() for field in matches.flatten().flatten())
    lengths = pc.list_value_length(matches).fill_null(0).to_numpy()
    resolved[np.repeat(offsets[:-1], lengths) + positions, 1] = items
    return resolved, offsets


def _count_bigrams(
    docs: DataFrame, units: Units, frequent_words: DataFrame
) -> DataFrame:
    """Count unit bigrams into a staged table with one tile per shard.

    If ``units`` does not hold all ``frequent_words`` in memory, bigrams containing any word outside
    its list are counted after a join.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for block in iter_blocks(batch["text"], COUNT_BLOCK_BYTES):
                distinct_words, token_ids, offsets = _tokenize(batch["text"][block])
                unit_ids = units.of(distinct_words)[token_ids]
                is_unresolved = (unit_ids >= units.first_pool) & (units.joined > 0)
                yield distinct_words.take(
                    token_ids[is_unresolved]
                ), unit_ids, offsets, is_unresolved

    def count_resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, unit_ids, offsets, is_unresolved in encode_blocks(batches):
            first, second, is_resolved = exchange.mask_unresolved_bigrams(
                unit_ids, offsets, is_unresolved
            )
            first = first[is_resolved]
            second = second[is_resolved]
            yield exchange.build_count_tiles(units, first, second)

    def extract_unresolved(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words, unit_ids, offsets, is_unresolved in encode_blocks(batches):
            first, second, _ = exchange.mask_unresolved_bigrams(
                unit_ids, offsets, is_unresolved
            )
            contexts = exchange.get_unresolved_contexts(
                unit_ids[is_unresolved], first, second
            )
            yield pa.record_batch(
                _pack_unresolved_words(words, contexts, is_unresolved, offsets)
            )

    def count_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["contexts"], COUNT_BLOCK_BYTES):
                resolved, _ = _fill(batch["contexts"][block], batch["found"][block])
                first, second, _ = exchange.contexts_to_bigrams(resolved)
                yield exchange.build_count_tiles(units, first, second)

    texts = docs.select("text")
    tiles = texts.mapInArrow(count_resolved, _TILE_SCHEMA)
    n_partitions = texts.rdd.getNumPartitions()
    if not units.joined:
        return _sum_tiles(tiles, n_partitions, units.shards)
    unit_lookup = frequent_words.filter(F.col("unit") > len(units.words)).select(
        "word", "unit"
    )
    with temporary_folder(docs.sparkSession, "texts") as folder:
        unresolved = stage_in(
            _add_row_id(texts.mapInArrow(extract_unresolved, _UNRESOLVED_WORDS_SCHEMA)),
            folder,
        )
        joined = _join_rare_words(unresolved, unit_lookup, "unit", screen=True)
        tiles = tiles.union(
            joined.select("contexts", "found").mapInArrow(count_joined, _TILE_SCHEMA)
        )
        return _sum_tiles(
            tiles,
            n_partitions + max(n_partitions, get_shuffle_partitions(docs)),
            units.shards,
        )


def _sum_tiles(tiles: DataFrame, n_partitions: int, shards: int) -> DataFrame:
    """Sum each shard's tiles by tree aggregation, so that no task has to read all of them."""

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield exchange.merge_tiles(batches)

    while True:
        n_partitions = -(-n_partitions // _TILES_PER_SUM) or 1
        salted = tiles.withColumn("part", F.spark_partition_id() % n_partitions)
        n_tasks = min(get_shuffle_partitions(tiles), n_partitions * shards)
        grouped = salted.repartition(n_tasks, "shard", "part").groupBy("shard", "part")
        tiles = grouped.applyInArrow(merge_group, _TILE_SCHEMA)
        if n_partitions == 1:
            return stage(tiles, "bigrams")


def _cluster_units(
    tiles: DataFrame, units: Units, size: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units into ``size`` classes; return the best assignment and its bigram counts."""

    def count_pairs(classes: np.ndarray, batches: Iterator) -> Iterator[pa.RecordBatch]:
        pairs = exchange.count_class_bigrams(units, classes, size, batches)
        yield pa.record_batch({"pairs": [pairs.tobytes()]})

    def reassign_units(
        classes: np.ndarray, pairs: np.ndarray, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        for shard, new_classes in exchange.run_exchange_step(
            units, classes, pairs, batches
        ):
            yield pa.record_batch(
                {"shard": [shard], "classes": [new_classes.tobytes()]}
            )

    def with_pair_counts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        partial_counts = tiles.mapInArrow(
            partial(count_pairs, classes), "pairs binary"
        ).collect()
        total = sum(
            (np.frombuffer(row["pairs"]) for row in partial_counts),
            np.zeros(size * size),
        )
        return classes, total.reshape(size, size)

    initial_classes = np.append(BOUNDARY, 1 + np.arange(len(units) - 1) % (size - 1))
    history = [with_pair_counts(initial_classes.astype(np.min_scalar_type(size - 1)))]
    for step in range(sweeps * _STEPS_PER_SWEEP):
        classes = history[-1][0].copy()
        active_tiles = tiles.filter(
            F.col("shard") % _STEPS_PER_SWEEP == step % _STEPS_PER_SWEEP
        )
        updates = active_tiles.mapInArrow(
            partial(reassign_units, *history[-1]), "shard long, classes binary"
        )
        for shard, new_classes in updates.collect():
            classes[shard :: units.shards] = np.frombuffer(new_classes, classes.dtype)
        history.append(with_pair_counts(classes))
    return max(history, key=lambda state: exchange.log_likelihood(state[1]))


def _with_classes(frequent_words: DataFrame, classes: np.ndarray) -> DataFrame:
    """Replace each frequent word's ``unit`` with its ``class`` and stage the result."""

    def lookup_classes(unit_ids: pa.Array) -> pa.Array:
        return pa.array(classes[unit_ids.to_numpy()], pa.int64())

    class_col = F.arrow_udf(lookup_classes, "bigint")("unit").alias("class")
    return stage(frequent_words.select("word", "count", class_col), "classes")


def _class_sizes(
    infrequent_words: DataFrame, units: Units, classes: np.ndarray, size: int
) -> np.ndarray:
    """Count the distinct words in each class, both frequent and infrequent."""

    def lookup_classes(words: pa.Array) -> pa.Array:
        return pa.array(classes[units.of(to_string_array(words))], pa.int64())

    class_sizes = np.bincount(classes[1 : units.first_pool], minlength=size)
    labelled = infrequent_words.select(
        F.arrow_udf(lookup_classes, "bigint")("word").alias("class")
    )
    for label, count in labelled.groupBy("class").count().collect():
        class_sizes[label] += count
    return class_sizes


def _compute_log_transitions(pairs: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return log10 of the Witten-Bell transition probabilities divided by the next class's mass.

    A class's mass is its smoothed token count, including one unknown word.
    """
    token_counts = pairs.sum(axis=0)
    unigram_probs = (token_counts + PSEUDO_COUNT) / (
        token_counts.sum() + PSEUDO_COUNT * len(token_counts)
    )
    n_successors = np.maximum(np.count_nonzero(pairs, axis=1), 1)[:, None]
    transitions = (pairs + n_successors * unigram_probs) / (
        pairs.sum(axis=1, keepdims=True) + n_successors
    )
    class_mass = token_counts + PSEUDO_COUNT * (class_sizes + 1)
    class_mass[BOUNDARY] = 1
    return np.log10(transitions / class_mass)
