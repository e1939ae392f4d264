import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm import queries
from cinelake.llm.kernels import svm
from cinelake.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        {"text": prose(seed, 5 + seed % 40, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(400 if lang == "en" else 40)
    ]
    return fit_language_identifier(documents(spark, rows), examples_per_side=60)


def test_pairwise_classifiers_are_trained_only_within_language_families(identifier):
    assert identifier.families.names == ["germanic", "romance", "slavic"]
    pair_counts = {
        family: len(model.weights) for family, model in identifier.languages.items()
    }
    assert pair_counts == {"germanic": 3, "romance": 1, "slavic": 0}


def test_distinguishes_related_languages_on_unseen_texts(identifier):
    examples = [
        (lang, prose(seed, 12, lang))
        for lang in SYLLABLES
        for seed in range(1000, 1030)
    ]
    predicted = identifier.predict(pa.array([text for _, text in examples])).field(
        "lang_pred"
    )
    assert predicted.to_pylist() == [lang for lang, _ in examples]


def test_prediction_uses_full_text(identifier):
    text = f"{prose(1, 3000, 'en')} {prose(1, 200_000, 'es')}"
    assert identifier.predict(pa.array([text]))[0]["lang_pred"].as_py() == "es"


def test_profiles_are_independent_of_batching_and_chunk_size(monkeypatch):
    texts = [prose(seed, 30, "de") for seed in range(3)]
    expected = np.vstack([svm.profiles(pa.array([text])) for text in texts])
    monkeypatch.setattr(svm, "_BYTES_AT_ONCE", 50)
    assert np.array_equal(svm.profiles(pa.array(texts)), expected)


def test_one_vs_one_tie_resolves_to_first_class():
    predictions, probabilities = svm.vote_one_vs_one(np.zeros((1, 3)), 3)
    assert (predictions.tolist(), probabilities.tolist()) == ([0], [0.5])


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows}
    result = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert (
        len(result) == len(labels)
        and len(is_correct) > 250
        and np.mean(is_correct) > 0.98
    )


def test_edge_cases_get_trained_language_or_undetermined(awkward, awkward_rows):
    result = identify_languages(awkward, fit_language_identifier(awkward)).collect()
    assert len(result) == len(awkward_rows)
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "de") and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_is_undetermined_with_empty_training_set(awkward, no_documents):
    identifier = fit_language_identifier(no_documents)
    assert set(
        collect_tuples(identify_languages(awkward, identifier), "lang_pred")
    ) == {("und",)}
    assert identify_languages(no_documents, identifier).isEmpty()
