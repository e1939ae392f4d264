"""Hierarchical language identification: predict the family, then the language within it.

Families are easy to separate, but closely related languages differ in only a few spellings that a
single model over all languages would miss. A separate linear SVM is therefore trained for each pair
of families and each pair of languages within a family. The SVMs train in parallel, one per task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.kernels.blocks import iter_blocks
from cinelake.llm.kernels.svm import NUM_FEATURES, fit_svm, profiles, vote_one_vs_one
from cinelake.scratch import materialize_with_count

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_LETTER_PATTERN = r"\p{L}"
_PROFILE_BLOCK_LIMITS = {"max_bytes": 2**17, "max_rows": 64}


@dataclass(frozen=True)
class OneVsOneModel:
    """A one-vs-one classifier with class ``names`` and one row of ``weights`` per class pair."""

    names: Sequence[str]
    weights: np.ndarray

    def decide(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class name and its probability for each feature vector."""
        predictions, probs = vote_one_vs_one(vectors @ self.weights.T, len(self.names))
        return np.array(self.names, object)[predictions], probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier combined with one language classifier per family."""

    families: OneVsOneModel
    languages: Mapping[str, OneVsOneModel]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred``, ``score`` and ``family`` for each text."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        is_classifiable = has_letters.to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        for block in iter_blocks(texts, **_PROFILE_BLOCK_LIMITS):
            if not is_classifiable[block].any():
                continue
            rows = block.start + np.flatnonzero(is_classifiable[block])
            vectors = profiles(texts.take(rows))
            families[rows], scores[rows] = self.families.decide(vectors)
            for family in set(families[rows]):
                mask = families[rows] == family
                languages[rows[mask]], probs = self.languages[family].decide(
                    vectors[mask]
                )
                scores[rows[mask]] *= probs
        columns = [
            pa.array(languages, pa.string()),
            scores,
            pa.array(families, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "family"])


def fit_language_identifier(
    labeled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    examples_per_side: int = 2000,
    cost: float = 10.0,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, sampled deterministically by text hash.

    Each class of a pairwise classifier gets at most about ``examples_per_side`` full texts, split
    evenly across a family's languages. Rows with a null language or no letters are ignored, and
    texts are deduplicated per language. Raises ``ValueError`` for more than ``MAX_LANGUAGES``
    labels, because the model holds one SVM per pair and is sent to every executor.
    """
    sample_df, languages = _sample_per_language(labeled_df, examples_per_side)
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family = defaultdict(list)
    for language in sorted(languages):
        codes_by_family[family_by_code.get(language, language)].append(language)
    class_maps = [
        codes_by_family,
        *({code: [code] for code in codes} for codes in codes_by_family.values()),
    ]
    class_pairs = [list(combinations(classes.values(), 2)) for classes in class_maps]
    all_weights = _train_pairwise_classifiers(
        sample_df,
        [pair for pairs in class_pairs for pair in pairs],
        examples_per_side,
        cost,
    )
    weights = np.split(
        all_weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    family_model, *language_models = (
        OneVsOneModel(list(classes), rows) for classes, rows in zip(class_maps, weights)
    )
    return LanguageIdentifier(family_model, dict(zip(codes_by_family, language_models)))


def identify_languages(docs_df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``family`` columns predicted from ``text``.

    Null texts and texts with no letters get ``und`` with a score of 0, as do all texts if the model
    has no languages. Ties are broken by language code order.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return identifier.predict(texts)

    prediction = F.arrow_udf(predict, "lang_pred string, score double, family string")(
        "text"
    )
    return docs_df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "family")}
    )


def _sample_per_language(
    labeled_df: DataFrame, limit: int
) -> tuple[DataFrame, list[str]]:
    """Sample up to ``limit`` texts with the lowest hashes per language.

    Returns the sample, ranked in the ``place`` column, and the list of languages.
    """
    valid_df = labeled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    valid_df = valid_df.select(F.col("lang").cast("string"), "text", draw.alias("draw"))
    # Downsample first so the window sorts roughly ``limit`` texts, however common the language is.
    rate = F.greatest(
        1.2 * limit / F.approx_count_distinct("draw"), F.min("draw")
    ).alias("rate")
    rates_df, num_languages = materialize_with_count(valid_df.groupBy("lang").agg(rate))
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{num_languages} different languages; at most {MAX_LANGUAGES} can be learned"
        )
    sample_df = valid_df.join(F.broadcast(rates_df), "lang").filter(
        F.col("draw") <= F.col("rate")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    ranked_df = (
        sample_df.select("lang", "text", "draw")
        .distinct()
        .withColumn("place", row_number)
    )
    return ranked_df.filter(F.col("place") <= limit), [
        row["lang"] for row in rates_df.collect()
    ]


def _train_pairwise_classifiers(
    sample_df: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    examples_per_side: int,
    cost: float,
) -> np.ndarray:
    """Return one row of SVM weights per class pair, treating the first class as positive."""

    def train(examples: pa.Table) -> pa.Table:
        return _train_binary_classifier(examples, cost)

    assignments = [
        (pair_id, language, label, -(-examples_per_side // len(languages)))
        for pair_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]
    assignments = sample_df.sparkSession.createDataFrame(
        assignments, "duel int, lang string, sign int, quota int"
    )
    examples_df = sample_df.join(F.broadcast(assignments), "lang").filter(
        F.col("place") <= F.col("quota")
    )
    weights_df = (
        examples_df.select("duel", "lang", "place", "sign", "text")
        .repartition(max(len(class_pairs), 1) * 4, "duel")
        .groupBy("duel")
        .applyInArrow(train, "duel int, weights binary")
    )
    weights = np.zeros((len(class_pairs), NUM_FEATURES), np.float32)
    for pair_id, weight_bytes in weights_df.collect():
        weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _train_binary_classifier(examples: pa.Table, cost: float) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    texts = examples["text"].combine_chunks()
    sparse_vectors = []
    for block in iter_blocks(texts, **_PROFILE_BLOCK_LIMITS):
        sparse_vectors += [
            (indices := np.flatnonzero(vector), vector[indices])
            for vector in profiles(texts[block])
        ]
    weights = fit_svm(sparse_vectors, examples["sign"].to_numpy(), cost)
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [np.float32(weights).tobytes()]}
    )
