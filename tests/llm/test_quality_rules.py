import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinelake.llm import queries
from cinelake.llm.quality_rules import (
    RULES,
    apply_cutoffs,
    calibrate_cutoffs,
    compute_document_metrics,
)
from tests.llm.corpus import LABELS_SCHEMA, make_documents, documents, split_words
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_query_plan,
    collect_tuples,
)


def base_counts(row):
    text = row["text"] or ""
    tokens = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        row["doc_id"],
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_query_returns_exact_counts_and_keeps_good_documents(
    spark, sample_dir, sample_rows, sample_quality
):
    verdicts = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert_same_rows([row[:7] for row in verdicts], map(base_counts, sample_rows))
    assert not any(row.kept and row.base_failed for row in verdicts)
    confusion = Counter(
        (sample_quality.get(r.doc_id), r.kept) for r in verdicts if not r.base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_edge_case_rows_with_too_few_labels_use_only_base_checks(
    spark, awkward, awkward_rows
):
    metrics_df = compute_document_metrics(awkward)
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(15, 1), (15, 0), (16, None), (None, 1), (13, 0)]
    )
    verdicts_df = apply_cutoffs(metrics_df, calibrate_cutoffs(metrics_df, labels_df))
    assert "Python" not in get_query_plan(
        verdicts_df
    ) and "InArrow" not in get_query_plan(verdicts_df)
    expected = [(*row, not row[-1]) for row in map(base_counts, awkward_rows)]
    assert_same_rows(
        verdicts_df.drop("stratum", "n_lines", "n_capitals", "broken_rules"), expected
    )


def test_repeated_word_counts_are_exact_when_all_trigram_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    rows = make_documents(
        ["a b c d e a b c x y", "a b c d e f", "a a a", "a b a b a b c"]
    )
    counts_df = compute_document_metrics(documents(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert_same_rows(counts_df, [(0, 6), (1, 0), (2, 0), (3, 6)])


def test_cutoffs_are_validated_on_per_stratum_holdouts(spark):
    """Bad documents outnumber and overlap good ones, so only the false rejection bound limits cutoffs."""
    labeled_df = spark.range(24_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 60 THEN 'tiny' WHEN id % 2 = 0 THEN 'code' END AS stratum",
        "int(id % 3 = 0) AS quality",
        "pmod(xxhash64(id), 1000) / 1000 AS draw",
    )
    symbols_expr = (
        "IF(stratum = 'code', 3, 1) * IF(quality = 1, 300 * draw, 150 + 300 * draw)"
    )
    fixed_metrics = {
        "n_words": 1000,
        "word_chars": 5000,
        "n_lines": 9,
        "base_failed": False,
    }
    fixed_metrics |= dict.fromkeys(["n_dup_lines", "n_repeat_words", "n_capitals"], 0)
    literals = [F.lit(value).alias(name) for name, value in fixed_metrics.items()]
    metrics_df = labeled_df.select(
        "doc_id", "stratum", F.expr(symbols_expr).alias("n_symbols"), *literals
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labeled_df.filter("doc_id < 12000"), max_false_rejection=0.2
    )

    rows_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert rows_by_stratum.keys() == {"code", None}
    assert (
        rows_by_stratum["code"].cutoffs["symbols"]
        > 2 * rows_by_stratum[None].cutoffs["symbols"]
    )
    for row in rows_by_stratum.values():
        n, k = row.good_total, row.good_rejected
        exact_p_value = sum(math.comb(n, i) * 4 ** (n - i) for i in range(k + 1)) / 5**n
        assert k > 0 and row.p_value == pytest.approx(exact_p_value, rel=1e-6, abs=0)
        assert exact_p_value <= 0.05 / (3 * (len(RULES) + 1))
    test_df = apply_cutoffs(metrics_df.filter("doc_id >= 12000"), cutoffs_df)
    rates_df = test_df.groupBy("stratum", F.col("doc_id") % 3 == 0).agg(
        F.expr("avg(int(NOT kept))")
    )
    for _, is_good, rejection_rate in collect_tuples(rates_df):
        assert rejection_rate <= 0.2 if is_good else rejection_rate > 0.5


def test_empty_input_returns_no_rows(spark, no_documents):
    metrics_df = compute_document_metrics(no_documents)
    assert apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, make_dataframe(spark, LABELS_SCHEMA, [])),
    ).isEmpty()
