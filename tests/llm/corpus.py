"""Builders for small document tables. All text and personal data in these tests is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "size target taken copies rank draw row count score predicted kept keep_id group_size digest "
    "text_hash fingerprint shard slot place stratum n_words n_tokens spans word label _salt _serial"
).split()

SYLLABLES = {
    "en": "th er on an ing ed wh sh ly ou",
    "de": "en ch sch ung ei tz keit ü ä pf",
    "nl": "en ch sch ing ij oo aa heid ui tje",
    "fr": "eau que ment oi é è eux ier ou ç",
    "es": "ción que mente ado ñ os as ll rr ía",
    "ru": "ов ст но ени ая ый пр то ч ж",
}


def prose(seed, length=120, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )
    return " ".join(words)


def junk(seed):
    tokens = prose(seed, 60 + seed % 90).split()
    noisy_variants = (
        [f"{token}$$$" for token in tokens],
        [f"{token.upper()}!!" for token in tokens],
        [f"{token} |" for token in tokens],
    )
    return " ".join(noisy_variants[seed % 3])


def split_words(text, lower=False):
    text = (text or "").translate(
        str.maketrans(ascii_uppercase, ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_documents(texts, **columns):
    return [{"doc_id": i, "text": text, **columns} for i, text in enumerate(texts)]


def documents(spark, rows):
    """Build a multi-partition DataFrame with extra columns that collide with operator columns."""
    extra = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")) | {
        "odd.name": F.expr("map(1, 2)")
    }
    return (
        make_dataframe(spark, DOCUMENTS_SCHEMA, rows).repartition(3).withColumns(extra)
    )


def make_edge_case_documents():
    """Build edge-case rows.

    Covers nulls in every column, blank and very long texts, ties, duplicate rows and duplicate ids.
    """
    texts = [
        None,
        "",
        " ",
        " \t\n\x0b\x0c\r ",
        "one",
        "One  two",
        "one two\n",
        "one\ttwo ",
        "a a a a",
        "1234 5678 !?",
        "no\xa0break space \x00 \x1c \x85",
        "ÉCOLE école ΟΔΟΣ İstanbul 漢字かな 😀😀 it's <|endoftext|>x<|startoftext|>",
        "same line\nsame line\n\n \nsame line\r\n<b>#1</b>",
        prose(1, 60_000),
        "x" * 30_000,
        prose(2),
        prose(2),
    ]
    rows = [
        {
            "doc_id": i,
            "text": text,
            "lang": ("en", "de", None)[i % 3],
            "source": ("web", None, "Books", "ünï")[i % 4],
            "n_chars": len(text) if text else None,
        }
        for i, text in enumerate(texts)
    ]
    last_row = rows[-1]
    return [
        *rows,
        rows[-2],
        rows[4],
        {**last_row, "text": prose(3)},
        {**last_row, "doc_id": None},
        {**last_row, "doc_id": -(2**63), "text": prose(4)},
        {**last_row, "doc_id": 2**63 - 1, "text": prose(4)},
        {**last_row, "doc_id": None, "text": prose(5)},
        dict.fromkeys(last_row),
    ]
