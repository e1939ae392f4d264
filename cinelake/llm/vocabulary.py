"""Compute exact word counts and the most frequent words in a corpus."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.kernels.blocks import iter_blocks, split_words
from cinelake.scratch import stage

# Larger blocks improve map-side aggregation, which reduces shuffle volume.
COUNT_BLOCK_BYTES = 2**23


def count_words(docs: DataFrame, lower: bool) -> DataFrame:
    """Return a staged table of ``word`` and ``count``, ASCII-lowercasing first if ``lower``."""
    count_batches = partial(_count_batch_words, lower=lower)
    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word string, count bigint"
    )
    return stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )


def get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words seen more than once, ordered by descending count, then word."""
    repeated = counts.filter(F.col("count") > 1)
    # Top-k fetches up to ``limit`` rows from every partition, so filter out rare words first.
    histogram = repeated.groupBy(F.floor(F.log2("count")).alias("octave")).agg(
        F.count("*")
    )
    min_count, num_candidates = 0, 0
    for bucket, bucket_size in sorted(histogram.collect(), reverse=True):
        if num_candidates < limit:
            min_count = 2**bucket
            num_candidates = num_candidates + bucket_size
    candidates = repeated.filter(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _count_batch_words(
    batches: Iterator[pa.RecordBatch], lower: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["text"], COUNT_BLOCK_BYTES):
            yield _count_block_words(batch["text"][block], lower)


def _count_block_words(texts: pa.Array, lower: bool) -> pa.RecordBatch:
    """Count the words in a block.

    Tokenization runs on smaller chunks because it needs many times the input size in memory.
    """
    chunks = (
        pc.ascii_lower(texts[block]) if lower else texts[block]
        for block in iter_blocks(texts)
    )
    tokens = pa.chunked_array([split_words(chunk)[0] for chunk in chunks])
    return pa.record_batch(tokens.value_counts().flatten(), ["word", "count"])
