from collections import Counter

import pytest

import corpus_pipeline
from cinelake.llm.queries import DOCUMENT_COLUMNS
from cinelake.scratch import stage
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    make_documents,
    junk,
    prose,
)
from tests.support import collect_tuples, write_table

pytestmark = pytest.mark.usefixtures("tokenizer_file")

CLEAN = range(121)
JUNK = range(121, 181)
COPY = 181
NEAR_COPY = 182


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    long_text = prose(0, 2000)
    texts = [
        long_text,
        *(prose(seed, 20 + 15 * seed) for seed in CLEAN[1:]),
        *map(junk, JUNK),
    ]
    texts += [texts[5].replace(" ", "  ", 1), f"{long_text} on"]
    rows = [
        {**row, "source": "aab"[row["doc_id"] % 3]}
        for row in make_documents(texts, lang="en")
    ]
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, COPY, 2)]
    write_table(data_dir / "labels.parquet", LABELS_SCHEMA, labels)
    return str(data_dir)


def test_each_stage_outputs_expected_documents(
    spark, corpus_dir, tmp_path, monkeypatch
):
    id_counts_by_stage = []

    def stage_and_record_ids(df, name):
        staged_df = stage(df, name)
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_tuples(staged_df, "doc_id"))
        )
        return staged_df

    monkeypatch.setattr(corpus_pipeline, "stage", stage_and_record_ids)
    corpus_pipeline.main([corpus_dir, f"{tmp_path}/tokens"])
    tokens_df = spark.read.parquet(f"{tmp_path}/tokens")
    quality_filtered, exact_deduped, near_deduped, mixed, tokenized = id_counts_by_stage
    assert quality_filtered == Counter([*CLEAN, COPY, NEAR_COPY])
    assert exact_deduped == Counter([*CLEAN, NEAR_COPY])
    assert near_deduped == Counter(CLEAN)
    assert {mixed[doc_id] for doc_id in CLEAN if doc_id % 3 < 2} == {0, 1}
    assert min(mixed[doc_id] for doc_id in CLEAN[2::3]) == 2
    assert tokenized == mixed
    assert all(
        0 < 4 * row.n_tokens == len(row.token_ids) for row in tokens_df.collect()
    )


def test_fails_fast_if_output_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([f"{tmp_path}/no corpus", str(tmp_path)])
    assert "already exists" in capsys.readouterr().err


@pytest.mark.parametrize("table", ["awkward", "no_documents"])
@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_and_empty_inputs(
    spark, request, corpus_dir, table, name, apply
):
    docs = request.getfixturevalue(table)
    result_df = stage(apply(spark, docs, corpus_dir), name)
    if apply is corpus_pipeline.encode_tokens:
        assert Counter(collect_tuples(result_df, "doc_id")) == Counter(
            collect_tuples(docs, "doc_id")
        )
    else:
        output_rows = collect_tuples(result_df)
        input_rows = collect_tuples(docs, *DOCUMENT_COLUMNS)
        assert result_df.columns == list(DOCUMENT_COLUMNS)
        assert set(output_rows) <= set(input_rows) and bool(output_rows) == bool(
            input_rows
        )
        assert "dedup" not in name or len({row[1] or "" for row in output_rows}) == len(
            output_rows
        )
