"""Queries that run each operator on a full ``documents`` table with the default parameters.

A query is a function of ``(spark, data_dir)``. The directory contains ``documents.parquet`` and,
for the two quality queries, ``labels.parquet``. One fold of the documents, flagged as ``held_out``,
is excluded from model training so it can be used for evaluation.
"""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    bpe,
    class_lm,
    language_id,
    quality_classifier,
    quality_rules,
    sharding,
)
from cinelake.llm.exact_dedup import find_exact_copies
from cinelake.llm.mixing import mix_sources
from cinelake.llm.pii import detect_pii, format_spans
from cinelake.llm.rows import in_fold
from cinelake.llm.simhash import find_near_copies
from cinelake.llm.text import null_to_empty
from cinelake.operators.sequences import number_rows
from cinelake.scratch import materialize, new_scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few row groups to use all cores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if len(docs.inputFiles()) >= parallelism:
        return docs
    num_nonempty_partitions = docs.select(F.spark_partition_id()).distinct().count()
    return (
        docs.repartition(parallelism) if num_nonempty_partitions < parallelism else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` labels, which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")


def read_sql_definition(name: str) -> str:
    """Read ``sql/<name>.sql``, a DuckDB statement over a view named ``documents``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix the sources with a word budget equal to the corpus size.

    Weights cycle through 1, 2, 3 over the sources sorted by name, nulls last.
    """
    sources = docs.select("source").distinct()
    numbered = number_rows(sources, [], [F.asc_nulls_last("source")], "place")
    return mix_sources(
        docs, numbered.withColumn("weight", (F.col("place") - 1) % 3 + 1)
    )


def fit_default_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labels in ``data_dir``, holding out one of five folds."""
    labels = read_labels(spark, data_dir).filter(~in_fold(0, 5))
    return quality_classifier.fit_quality_model(read_documents(spark, data_dir), labels)


def run_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode with the word vocabulary in ``tokenizer_dir``, or in ``$TOKENIZER_DIR``."""
    model = bpe.load_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    lexicon = bpe.compile_lexicon(
        docs, model, new_scratch_path(docs.sparkSession, "lexicon")
    )
    return bpe.round_trip_documents(docs, model, lexicon).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    mixed = standard_mix(read_documents(spark, data_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return run_default_tokenizer(read_documents(spark, data_dir)).drop("token_ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    identifier = language_id.fit_language_identifier(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, identifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the class-based language model, holding out one of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 5)
    scores = class_lm.score_documents(
        docs, class_lm.fit_class_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace."""
    return find_exact_copies(read_documents(spark, data_dir)).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out one of five label folds."""
    model = fit_default_quality_model(spark, data_dir)
    scored = quality_classifier.classify_quality(read_documents(spark, data_dir), model)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's certified cutoffs."""
    metrics = materialize(
        quality_rules.compute_document_metrics(read_documents(spark, data_dir))
    )
    cutoffs = quality_rules.calibrate_cutoffs(metrics, read_labels(spark, data_dir))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality_rules.apply_cutoffs(metrics, cutoffs)
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "broken_rules"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of equal byte size.

    Shards are ranges over length, line count and fraction of multi-byte characters. Identical texts
    match on all three, so they land in the same shard.
    """
    docs = read_documents(spark, data_dir)
    text = null_to_empty("text")
    size = sharding.document_bytes()
    num_lines = size - F.octet_length(F.replace(text, F.lit("\n")))
    metadata = [F.log(size), F.log(num_lines), 1 - (F.length(text) + 1) / size]
    assignments = sharding.assign_slots(
        docs, sharding.fit_shard_tree(docs, metadata, shards=8)
    )
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    groups = find_near_copies(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", fingerprint_hex).drop("text_hash")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])
    counts = [
        F.size(certain_spans)
        - F.size(F.array_remove(certain_spans["kind"], entity_type))
        for entity_type in ("email", "ip", "card", "phone")
    ]
    names = ("n_email", "n_ip", "n_card", "n_phone")
    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count.cast("long").alias(name) for count, name in zip(counts, names)),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
