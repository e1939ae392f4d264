"""Convert raw documents to token ids: filter by quality, deduplicate, mix sources, and tokenize.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet before
the next stage reads it, so losing an executor recomputes at most part of one stage. All stages
except the last return only the columns of ``documents``. ``sf_dir`` contains ``documents.parquet``
and ``labels.parquet``.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import queries
from cinelake.llm.exact_dedup import find_exact_copies
from cinelake.llm.mixing import explode_copies
from cinelake.llm.quality_classifier import classify_quality
from cinelake.llm.rows import filter_kept_rows
from cinelake.llm.simhash import find_near_copies
from cinelake.scratch import stage
from cinelake.session import build_session
from cinelake.sources import files


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on the labels in ``sf_dir``."""
    classified = classify_quality(
        docs, queries.fit_default_quality_model(spark, sf_dir)
    )
    return _select_document_columns(classified.filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id."""
    return filter_kept_rows(_select_document_columns(docs), find_exact_copies(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group (SimHash Hamming distance <= 3)."""
    return filter_kept_rows(
        _select_document_columns(docs),
        find_near_copies(docs, shingle_words=3, max_distance=3),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document 0-3 times with its original id."""
    return _select_document_columns(explode_copies(queries.standard_mix(docs)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and decoded text."""
    return queries.run_default_tokenizer(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = queries.read_documents(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages as one Spark application, and write the tokens as Parquet."""
    parser = ArgumentParser(
        description="Turn a folder of raw documents into token ids."
    )
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    run(spark, args.corpus).write.parquet(args.output)


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in queries.DOCUMENT_COLUMNS if name in df.columns))


if __name__ == "__main__":
    main()
