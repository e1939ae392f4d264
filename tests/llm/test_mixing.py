from collections import Counter

import pytest

from cinelake.llm import queries
from cinelake.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import make_documents, documents, split_words
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_query_plan,
    collect_tuples,
)

WEIGHTS_SCHEMA = "source string, weight double"


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(mixed_rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in mixed_rows:
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.copies * row.size
        )
        assert 0 <= row.copies <= (3 if row.size else 0)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = expected_targets(source_sizes)
    for row in mixed_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2 + 1e-6


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark, sample_rows):
    skewed_rows = [
        {**row, "source": f"s{len(bin(row['doc_id']))}"} for row in sample_rows
    ]
    mixed = queries.standard_mix(documents(spark, skewed_rows))
    assert "Python" not in get_query_plan(mixed) and "InArrow" not in get_query_plan(
        mixed
    )
    assert_meets_targets(mixed.collect())


def test_edge_case_mixing_is_independent_of_partitioning(awkward, awkward_rows):
    mixed = queries.standard_mix(awkward)
    rows = mixed.collect()
    assert len(rows) == len(awkward_rows) and {row["rank"] for row in rows} == {"clash"}
    assert_meets_targets(rows)
    assert explode_copies(mixed).count() == sum(row.copies for row in rows)
    remixed = queries.standard_mix(awkward.repartition(1))
    assert_same_rows(
        remixed.select("doc_id", "taken"), [(row.doc_id, row.taken) for row in rows]
    )


def test_duplicate_rows_are_sampled_individually(spark):
    duplicate = {"doc_id": None, "text": "one and the same", "source": "a"}
    rows = [
        *[duplicate] * 300,
        *make_documents((f"the text {i}" for i in range(600)), source="b"),
    ]
    assert_meets_targets(queries.standard_mix(documents(spark, rows)).collect())


def test_fixed_size_sample_respects_unequal_inclusion_probabilities(spark):
    rows = make_documents(["a b"] * 1500 + ["w " * 1000] * 1500, source="web")
    docs = documents(
        spark, [*rows, {"doc_id": -1, "text": "a", "source": "unweighted"}]
    )
    weights = make_dataframe(
        spark, WEIGHTS_SCHEMA, [("web", 1.0), ("absent", 5.0), ("unweighted", None)]
    )
    mixed = mix_sources(
        docs, weights, share=1.5, length_tilt=1.0, sample_unit="documents"
    )
    result = collect_tuples(mixed, "size", "inclusion", "copies")
    assert [copies for size, _, copies in result if size == 1] == [0]
    short, long = (
        [(p, copies - 1) for size, p, copies in result if size == n] for n in (2, 1000)
    )
    assert {extra for _, extra in short + long} == {0, 1}
    assert sum(extra for _, extra in short + long) == round(
        sum(p for p, _ in short + long)
    )
    assert short[0][0] < 0.15 and long[0][0] > 0.49
    for group in (short, long):
        assert sum(extra for _, extra in group) / 1500 == pytest.approx(
            group[0][0], abs=0.03
        )


def test_empty_input_returns_no_rows(no_documents):
    assert queries.standard_mix(no_documents).isEmpty()
