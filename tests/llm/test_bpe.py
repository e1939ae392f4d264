from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cinelake.llm import bpe, queries
from cinelake.llm.kernels.transducer import Transducer, compile_transducer
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, make_dataframe, collect_tuples


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def model(tokenizer_file):
    return bpe.load_model(tokenizer_file)


def round_trip(tokenizer, row):
    ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return row["doc_id"], len(ids), np.array(ids, "<u4").tobytes(), decoded


def build_transducer(folder, entries):
    (folder / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(folder / "lexicon"))


def test_transducer_accepts_only_lexicon_words(tmp_path):
    entries = {
        "a": [1],
        "ab": [1, 2],
        "abc": [3],
        "b": [],
        "né": [1, 2, 3],
        "\x00": [9],
    }
    words = ["ab", "abcd", "n", "a", "né", "c", "b", "abc", "\x00", "\x7f"]
    accepted, ids = build_transducer(tmp_path, entries).look_up(pa.array(words))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries[word] for word in words if word in entries]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    stems = ("walk", "talk", "balk")
    suffixes = {"ing": 7, "ed": 8}
    entries = {
        stem + end: [i, j]
        for i, stem in enumerate(stems)
        for end, j in suffixes.items()
    }
    assert len(build_transducer(tmp_path, entries).keys) == len(
        "wtb" + "alk" + "ing" + "ed" + " "
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("aaeehlnost'!.1 ́Σ\xa0", max_size=80))
def test_bpe_encoding_matches_reference_tokenizer(model, library, text):
    token_ids = model.encode_words(split_words(text)).flatten().to_pylist()
    assert token_ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("max_words", [0, 50])
def test_edge_cases_match_reference_tokenizer_for_any_lexicon_size(
    awkward, awkward_rows, model, library, tmp_path, max_words
):
    lexicon = bpe.compile_lexicon(awkward, model, str(tmp_path), max_words)
    result = bpe.decode_documents(bpe.encode_documents(awkward, model, lexicon), model)
    assert_same_rows(result, [round_trip(library, row) for row in awkward_rows])


def test_token_digests_match_reference_tokenizer(
    spark, sample_dir, sample_rows, library
):
    reference_rows = [round_trip(library, row) for row in sample_rows]
    expected = [
        (doc_id, count, sha256(ids).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, count, ids, text in reference_rows
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_decoding_skips_null_and_unknown_ids(spark, model):
    hex_rows = [(1, None), (2, np.array([256, 2**31, 256], "<u4").tobytes().hex())]
    encoded = make_dataframe(spark, "doc_id bigint, ids string", hex_rows)
    encoded = encoded.selectExpr("doc_id", "0L AS n_tokens", "unhex(ids) AS token_ids")
    assert collect_tuples(bpe.decode_documents(encoded, model), "decoded") == [
        ("",),
        ("!</w> !</w>",),
    ]


def test_rejects_whitespace_preserving_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="word ends"):
        bpe.load_model(tokenizer_file.with_name("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(no_documents, tokenizer_file):
    assert queries.run_default_tokenizer(
        no_documents, str(tokenizer_file.parent)
    ).isEmpty()
