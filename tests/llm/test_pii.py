"""All names, addresses, numbers and keys here are synthetic test data."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import Row

from cinelake.llm import queries
from cinelake.llm.pii import detect_pii, fit_span_model, redact_documents
from cinelake.llm.pii.model import estimate_accuracies
from tests.llm.corpus import make_documents, documents
from tests.support import assert_same_rows, get_query_plan, collect_tuples


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def certain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in HIGH_CONFIDENCE_RULES.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_high_confidence_spans(pii_df):
    return [
        (doc_id, [s[:3] for s in spans if s.certain])
        for doc_id, spans in pii_df.collect()
    ]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_span_model(queries.read_documents(spark, sample_dir))


def test_high_confidence_spans_match_regex_on_fuzzed_and_edge_case_texts(
    spark, awkward_rows
):
    parts = [*"a_%@@..--++  (😀é\n0159", "255", "256", "007", "1.2.3.4", "x@y.z"]
    parts.append("4111 1111 1111 1111")
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices([*parts, "+1 (202) 555-0143"], k=30)) for _ in range(1500)
    ]
    rows = [*make_documents([*fuzzed_texts, "a@b.c_d@e.f"]), *awkward_rows]
    expected = [(row["doc_id"], certain_spans(row["text"])) for row in rows]
    assert_same_rows(
        collect_high_confidence_spans(detect_pii(documents(spark, rows))), expected
    )


def test_long_tokens_and_large_span_lists_are_not_truncated(spark, model):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é x@y.zz " * 5000,
    ]
    spans_by_doc = dict(
        collect_high_confidence_spans(
            detect_pii(documents(spark, make_documents(texts)), model)
        )
    )
    assert spans_by_doc == {
        0: [],
        1: [],
        2: [("email", 0, 200_003)],
        3: certain_spans(texts[3]),
    }


def test_classifier_redacts_additional_pii_without_false_positives(spark, model):
    redactions = {
        "Write to kim [at] example [dot] org today": "Write to [EMAIL] today",
        "Call (202) 555-0143 or +1 (202) 555-0188.": "Call [PHONE] or [PHONE].",
        "Dear Jane Smith, see Dr. Okoro": "Dear [NAME], see [NAME]",
        "They live at 12 Elm Street": "They live at [ADDRESS]",
        "SSN: 078-05-1120": "SSN: [ACCOUNT]",
        f'token = "{"0123abcd" * 5}"': 'token = "[SECRET]"',
        "log in with password=hunter22! now": "log in with password=[SECRET] now",
        f"use AKIA{'MADEUPXX' * 2}.": "use [SECRET].",
        "visa card 4111 1111 1111 1112": "visa card [CARD]",
        "😀 host 2001:db8::8a2e:7334 and 10.0.0.1@x.org!": "😀 host [IP] and [EMAIL]!",
    }
    non_pii_texts = [
        "Licensed under the GNU General Public License, version 3.",
        "The The The Of Of Of, at 12:30:45 in 1999 2000 2001 2002",
        "colour=ff00aa and size: 1080px",
        "order 0000 1234 5678 9011 of version 10.300.1.2",
        "",
        None,
    ]
    redacted_df = redact_documents(
        documents(spark, make_documents([*redactions, *non_pii_texts])), model
    )
    assert "Python" not in get_query_plan(
        redacted_df
    ) and "InArrow" not in get_query_plan(redacted_df)
    texts = [text for _, text in sorted(collect_tuples(redacted_df, "doc_id", "text"))]
    assert texts == [*redactions.values(), *non_pii_texts]


def test_serial_numbers_failing_luhn_check_are_not_flagged_as_cards(spark):
    rng = random.Random(0)
    serials = [f"{rng.randrange(10**16):016}" for _ in range(300)]
    cards = filter(is_card, (f"4{rng.randrange(10**15):015}" for _ in range(3000)))
    numbers = [*serials, *cards]
    pii_df = detect_pii(
        documents(spark, make_documents(f"see {number} there" for number in numbers))
    )
    flagged = [bool(spans) for _, spans in sorted(collect_tuples(pii_df))]
    assert flagged == [is_card(number) for number in numbers]


def test_adjacent_numbers_are_detected_separately(spark, model):
    redactions = {
        "a 2353820953013740 4111111111111111 b": "a 2353820953013740 [CARD] b",
        "a 4111111111111111 5555555555554444 b": "a [CARD] [CARD] b",
        "a +1 (202) 555-0143 10.20.30.40 b": "a [PHONE] [IP] b",
    }
    docs = documents(spark, make_documents(redactions))
    redacted_rows = sorted(
        collect_tuples(redact_documents(docs, model), "doc_id", "text")
    )
    assert redacted_rows == list(enumerate(redactions.values()))
    assert_same_rows(
        collect_high_confidence_spans(detect_pii(docs, model)),
        enumerate(map(certain_spans, redactions)),
    )


def test_estimates_labeling_function_accuracies_from_agreement_alone():
    rng = random.Random(0)
    accuracies = [0.95, 0.6, 0.8, 0.7]

    def sample_votes(label):
        return tuple(
            (rng.random() < 0.7) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )

    counts = Counter(sample_votes(rng.choice([1, -1, -1])) for _ in range(30_000))
    patterns = [
        {"votes": votes, "certain": False, "count": count}
        for votes, count in counts.items()
    ]
    assert estimate_accuracies([Row(**p) for p in patterns]) == pytest.approx(
        accuracies, abs=0.02
    )


def test_query_finds_all_high_confidence_spans_and_none_in_prose(
    spark, sample_dir, sample_rows
):
    results_by_doc = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert len(results_by_doc) == len(sample_rows)
    for row in sample_rows:
        spans, actual = certain_spans(row["text"]), results_by_doc[row["doc_id"]]
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert list(actual[1:5]) == [
            sum(span[0] == pii_type for span in spans)
            for pii_type in HIGH_CONFIDENCE_RULES
        ]
        assert (
            actual.base_sha256
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(actual.spans.split(","))
        assert not actual.spans or re.search("[0-9@]", row["text"])


def test_empty_input_returns_no_rows(no_documents):
    assert detect_pii(no_documents).isEmpty()
