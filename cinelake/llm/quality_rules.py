"""Heuristic quality rules with a bounded false rejection rate, built on DataFrame functions.

Implements Learn then Test (Angelopoulos et al., 2021). Candidate cutoffs are fixed independently of
the labels: one grid whose steps tighten all rules together, plus one grid omitting each rule, for
strata that the rule does not suit. The ``ladder`` column identifies the grid. A step is certified
for a stratum if an exact binomial test on the stratum's good holdout documents shows a false
rejection rate of at most ``max_false_rejection``. The steps of a grid are nested, so fixed-sequence
testing needs no correction; a Bonferroni correction is applied across strata and grids. The
guarantee therefore holds for all certified steps simultaneously, and each stratum can select the
one that performs best on its holdout set.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.text import WORD_PATTERN, bind, null_to_empty, words
from cinelake.operators.joins import counted_lookup
from cinelake.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CUTOFF_GRID_STEPS = 16


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``measure`` exceeds a cutoff.

    ``measure`` is a SQL expression over the output of :func:`compute_document_metrics`. Candidate
    cutoffs decrease geometrically from ``loosest`` to ``strictest``.
    """

    name: str
    measure: str
    loosest: float
    strictest: float

    def cutoff(self, step: Column) -> Column:
        """Return the cutoff at the zero-based grid ``step``."""
        return self.loosest * F.pow(
            self.strictest / self.loosest, step / (CUTOFF_GRID_STEPS - 1)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.5, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.8, 0.35),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.95, 0.3),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.8, 0.2),
)


def compute_document_metrics(
    docs: DataFrame, stratum: Column | str = "lang"
) -> DataFrame:
    """Return each document's ``doc_id``, ``stratum``, the counts below, and ``base_failed``.

    * ``n_words`` and ``word_chars``: words and their total length in code points;
    * ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and uppercase letters;
    * ``n_lines`` and ``n_dup_lines``: lines containing a word, and those repeating an earlier one;
    * ``n_repeat_words``: words covered by a trigram that occurs more than once.

    ``base_failed`` is true for documents with fewer than 50 words or with over half their words
    repeated. This includes null and empty texts, whose counts are all 0.
    """
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column, word_lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(word_lines) - F.size(F.array_distinct(word_lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(word_lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    metrics_col = bind(
        words("text"),
        lambda tokens: bind(
            lines, lambda word_lines: build_metrics(tokens, word_lines)
        ),
    )
    stratum = F.col(stratum) if isinstance(stratum, str) else stratum
    metrics = docs.select(
        "doc_id", stratum.alias("stratum"), F.inline(F.array(metrics_col))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the ``cutoffs`` by rule name and their holdout statistics for each ``stratum``.

    With probability ``confidence``, the cutoffs of every stratum reject at most
    ``max_false_rejection`` of its good documents that pass the base checks. Selects the certified
    step that maximises bad rejections minus good rejections, breaking ties towards the loosest.
    Strata with too few labels to certify any step are omitted.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored,
    documents with conflicting labels count as good, and duplicate rows count once.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "need max_false_rejection between 0 and 1, confidence between 0.5 and 1"
        )
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    holdout = metrics.filter(~F.col("base_failed")).dropna(subset="doc_id").distinct()
    steps = materialize(
        _count_rejections_by_step(holdout.join(doc_labels, "doc_id"), rules)
    )
    num_tests = max(1, steps.select("stratum", "ladder").distinct().count())

    errors = F.col("good_rejected")
    trials = F.col("good_total")
    p_value = _binomial_cdf(errors, trials, max_false_rejection)
    sort_key = F.struct(
        F.col("bad_rejected") - errors, -F.col("ladder"), -F.col("step")
    )
    cutoffs = F.map_from_arrays(
        F.lit([rule.name for rule in rules]),
        F.array(*_mask_omitted_rule([rule.cutoff(F.col("step")) for rule in rules])),
    )
    step_result = F.struct(
        cutoffs.alias("cutoffs"), trials, errors, "bad_rejected", "p_value"
    )
    return (
        steps.withColumn(
            "p_value", F.when(errors < trials * max_false_rejection, p_value)
        )
        .filter(F.col("p_value") <= (1 - confidence) / num_tests)
        .groupBy("stratum")
        .agg(F.max_by(step_result, sort_key).alias("best"))
        .select("stratum", "best.*")
    )


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and ``broken_rules``, the comma-separated names of violated rules.

    Null is treated as its own stratum. Strata without cutoffs are subject only to the base checks,
    and a metric equal to its cutoff passes.
    """
    violated = F.concat_ws(
        ",",
        *(F.when(F.expr(r.measure) > F.col("cutoffs")[r.name], r.name) for r in rules)
    )
    return (
        counted_lookup(
            metrics, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
        )
        .withColumns(
            {"kept": ~F.col("base_failed") & (violated == ""), "broken_rules": violated}
        )
        .drop("cutoffs")
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long (hash in the high bits, position in the low bits) for cheap
    sorting. Only trigrams that share a hash are then sorted by their text, so the count is exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_trigrams = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 31) + start,
    )
    candidates = _find_duplicates(
        packed_trigrams, lambda packed: F.shiftright(packed, 31)
    )
    repeats = _find_duplicates(
        F.transform(candidates, unpack_trigram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeats, lambda ngram: F.sequence(ngram["start"], ngram["start"] + 2)
    )
    return F.when(
        F.size(tokens) > 3, F.size(F.array_distinct(F.flatten(covered)))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicated ``key``. The key must be a prefix of their sort order."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return bind(F.sort_array(items), keep_adjacent_duplicates)


def _mask_omitted_rule(values: Sequence[Column]) -> list[Column]:
    """Null out the value of the rule omitted by the row's grid (``ladder``); grid 0 omits none."""
    return [F.when(F.col("ladder") != i, value) for i, value in enumerate(values, 1)]


def _count_rejections_by_step(holdout: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rejected good and bad documents per stratum, grid and step."""
    all_steps = F.sequence(F.lit(0), F.lit(CUTOFF_GRID_STEPS - 1))

    def find_first_failing_step(rule: Rule) -> Column:
        return F.array_min(
            F.filter(all_steps, lambda i: F.expr(rule.measure) > rule.cutoff(i))
        )

    first_steps_by_rule = [F.col("firsts")[i] for i in range(len(rules))]
    first_failing_step = F.least(
        *_mask_omitted_rule(first_steps_by_rule), F.lit(CUTOFF_GRID_STEPS)
    )
    step_counts = (
        holdout.groupBy(
            "stratum", F.array(*map(find_first_failing_step, rules)).alias("firsts")
        )
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .withColumn("ladder", F.explode(F.sequence(F.lit(0), F.lit(len(rules)))))
        .groupBy("stratum", "ladder", first_failing_step.alias("step"))
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    grid_window = Window.partitionBy("stratum", "ladder")
    totals = {
        "good_total": F.sum("good").over(grid_window),
        "good_rejected": F.sum("good").over(grid_window.orderBy("step")),
        "bad_rejected": F.sum("bad").over(grid_window.orderBy("step")),
    }
    return step_counts.withColumns(totals).filter(F.col("step") < CUTOFF_GRID_STEPS)


def _binomial_cdf(errors: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``errors`` in ``trials``, summed in log space."""

    def add_term(acc: Column, count: Column) -> Column:
        term = (
            acc["term"]
            + F.log((trials - count + 1) / count)
            + math.log(rate / (1 - rate))
        )
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    log_prob_no_errors = trials * math.log1p(-rate)
    counts = F.array_remove(F.sequence(F.lit(0), errors), 0)
    initial = F.struct(
        log_prob_no_errors.alias("term"), log_prob_no_errors.alias("total")
    )
    return F.exp(F.aggregate(counts, initial, add_term)["total"])
