"""Document quality scoring by weak supervision, using only native Spark expressions.

Each labelling rule votes good or bad on a document, or abstains. No ground-truth labels are needed:
expectation-maximisation estimates each rule's accuracy from the agreement between rules across the
corpus, and the accuracy-weighted votes give the probability that a document is good. A single
failed rule therefore need not reject a document that the other rules vote good.

The model follows Ratner et al., "Data Programming" (2016), with a learned class balance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.sql_text import column
from tallyframe.llm.batches import sanitize_text
from tallyframe.plans.staging import collect_with_limit, stage

# Prior on each rule's accuracy, expressed as a pseudo-count of votes at this accuracy.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

# Upper bound on the distinct vote patterns of twelve rules, regardless of corpus size.
_MAX_VOTE_PATTERNS = 3**12


@dataclass(frozen=True)
class LabellingRule:
    """Two SQL predicates on the ``compute_text_signals`` columns; abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


LENGTH_RULE = LabellingRule("length", bad="n_words < 20")
REPETITION_RULE = LabellingRule("repetition", bad="100 * n_repeat_words > 30 * n_words")

RULES = (
    LENGTH_RULE,
    REPETITION_RULE,
    LabellingRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
    ),
    LabellingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabellingRule("capitals", bad="n_capitals > 0.5 * word_chars"),
    LabellingRule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabellingRule("vocabulary", bad="n_distinct_words < pow(n_words, 0.7)"),
    LabellingRule("doubled_words", bad="n_doubled_words > 0.3 * n_words"),
    LabellingRule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    LabellingRule("sentences", bad="n_words >= 100 * n_sentences"),
    LabellingRule(
        "letters",
        "n_non_letters > 0.2 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    LabellingRule(
        "function_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
)

# Signals that count regex matches. In Java, \s matches only ASCII whitespace.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"[^\p{L}\s\p{M}]",
    "n_sentences": r"[.!?](?<=[\p{L}\p{N}].)(?!\S)",
    "n_short_words": r"\s\p{L}{1,3}+(?!\S)",
    "n_letterless_words": r"\s[^\p{L}\s]++(?!\S)",
    "n_doubled_words": r"\s(\S++)(?=\s\1(?!\S))",
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents, and each rule's accuracy when it does not abstain."""

    rules: Sequence[LabellingRule]
    accuracies: Sequence[float]
    good_share: float

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its signals."""
        weights = _logit(np.array(self.accuracies)).tolist()
        weighted_votes = sum(
            rule.vote() * weight for rule, weight in zip(self.rules, weights)
        )
        return 1 / (
            1 + F.exp(-(weighted_votes + F.lit(float(_logit(self.good_share)))))
        )


def score_quality(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the ``compute_text_signals`` columns plus votes (one per rule), p_good and good.

    good is true when p_good is at least ``min_probability``. Texts are scanned once and never
    truncated; a null or empty text is scored with all counts 0. Every row, including duplicates,
    contributes to the accuracy estimates and appears in the output. Other columns are ignored, and
    empty input gives empty output.
    """
    signals_df = stage(compute_text_signals(docs, key, text))
    probability = fit_label_model(signals_df, rules).probability()
    scored_df = signals_df.withColumns(
        {"votes": _build_vote_array(rules), "p_good": probability}
    )
    return scored_df.withColumn("good", F.col("p_good") >= min_probability)


def compute_text_signals(
    docs: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's key and the counts used by the labelling rules. Other columns are ignored.

    Words are split on ASCII whitespace. n_lines counts non-blank lines, and n_dup_lines counts
    those that duplicate an earlier line. n_repeat_words counts the words covered by 8-word windows
    that occur more than once. All counts are 0 for a null or empty text; null keys are preserved.
    """
    tokenized_df = docs.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    ).select(
        "key",
        F.concat(F.lit(" "), "text").alias("padded"),
        F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    # Doubling the width three times hashes the 8-word windows in linear time. In a million-word
    # text, the probability of a 64-bit hash collision between distinct windows is below 1e-7.
    windows_df = tokenized_df.withColumn("windows", F.col("words"))
    for width in (1, 2, 4):
        windows_df = windows_df.withColumn(
            "windows", _hash_doubled_windows(F.col("windows"), width)
        )

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_repeat_words": _count_repeated_words(F.col("windows"), width=8),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        **{
            name: F.regexp_count("padded", F.lit(pattern))
            for name, pattern in _SIGNAL_PATTERNS.items()
        },
    }
    signal_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    return windows_df.select(F.col("key").alias(key), *signal_cols)


def fit_label_model(
    signals: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies by expectation-maximisation.

    Spark aggregates document counts per vote pattern, which is all that the iterations need.
    Accuracies are clipped to at least 0.5, so a vote never counts towards the opposite label.
    """
    pattern_counts_df = signals.groupBy(_build_vote_array(rules).alias("votes")).count()
    rows = sorted(
        collect_with_limit(pattern_counts_df, _MAX_VOTE_PATTERNS, "patterns of votes")
    )
    votes = np.array([row["votes"] for row in rows]).reshape(len(rows), len(rules))
    counts = np.array([row["count"] for row in rows], dtype=float)

    accuracies = np.full(len(rules), _PRIOR_ACCURACY)
    good_share = 0.5
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts / (
            1 + np.exp(-(votes @ _logit(accuracies) + _logit(good_share)))
        )
        correct_votes = (
            good_counts @ (votes > 0)
            + (counts - good_counts) @ (votes < 0)
            + _PRIOR_VOTES * _PRIOR_ACCURACY
        )
        previous_params = np.append(accuracies, good_share)
        accuracies = np.maximum(
            correct_votes / (counts @ (votes != 0) + _PRIOR_VOTES), 0.5
        )
        good_share = (good_counts.sum() + 1) / (counts.sum() + 2)
        if (
            np.abs(np.append(accuracies, good_share) - previous_params).max()
            < _TOLERANCE
        ):
            break
    return LabelModel(rules, accuracies.tolist(), float(good_share))


def _build_vote_array(rules: Sequence[LabellingRule]) -> Column:
    return F.array(*[rule.vote() for rule in rules])


def _hash_doubled_windows(windows: Column, width: int) -> Column:
    """Combine adjacent windows of ``width`` words into hashes of windows twice as wide."""
    num_windows = F.greatest(F.size(windows) - width, F.lit(0))
    halves = F.slice(windows, 1, num_windows), F.slice(windows, 1 + width, num_windows)
    return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))


def _count_repeated_words(windows: Column, width: int) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicate_pairs = F.zip_with(
            sorted_windows,
            F.slice(sorted_windows, 2, F.size(sorted_windows)),
            lambda left, right: F.when(
                left.hash == right.hash, F.array(left.start, right.start)
            ),
        )
        return F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        new_words = F.least(F.lit(width), start + width - acc.end)
        return F.struct(
            (acc.words + new_words).alias("words"), (start + width).alias("end")
        )

    indexed_windows = F.transform(
        windows, lambda w, i: F.struct(w.alias("hash"), i.alias("start"))
    )
    # The one-element array binds the sorted windows to a lambda variable, so they are sorted once.
    starts = F.transform(F.array(F.sort_array(indexed_windows)), find_duplicate_starts)[
        0
    ]
    initial_acc = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates, F.aggregate(starts, initial_acc, accumulate_coverage).words
    ).otherwise(0)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
