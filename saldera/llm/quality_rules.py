"""Quality filtering by weak supervision, with DataFrame functions only.

Each rule votes for a document, votes against it or abstains. No rule has a veto. How far each can be trusted is
estimated from how the rules agree over the whole corpus, without labels, and their weighted votes give the probability
that a document is good (Dawid and Skene, 1979; Ratner et al., "Data programming", 2016).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldera.llm.frames import let, valid_utf8_text, word_windows
from saldera.storage.scratch import materialize

REPEAT_WORDS = 5
# The fit fetches one row per combination of votes, of which there are at most 3 to this power.
MAX_RULES = 12

# The fit starts from this accuracy, and counts it as this many votes, so that a rule which seldom votes stays near it.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.8, 20
_MAX_STEPS, _TOLERANCE = 500, 1e-9


class Rule(NamedTuple):
    """SQL conditions on the signals of :func:`text_signals`. Where neither holds, the rule abstains."""

    name: str
    against: str
    in_favour: str = "false"


DEFAULT_RULES = (
    Rule("length", "n_words < 10"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(
        "symbols",
        "n_symbols > 0.1 * n_words",
        "n_symbols < 0.01 * n_words AND n_sentences > 0.02 * n_words",
    ),
    Rule(
        "letters",
        "n_non_letters > 0.12 * word_chars",
        "n_non_letters < 0.08 * word_chars",
    ),
    Rule("odd_words", "n_odd_words > 0.2 * n_words", "n_odd_words < 0.05 * n_words"),
    Rule("capitals", "n_capitals > 0.3 * word_chars"),
    Rule("sentences", "n_words > 100 * (n_sentences + 1)"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
    Rule("vocabulary", "n_distinct_words < 2 * sqrt(n_words) AND n_words >= 10"),
)


class LabelModel(NamedTuple):
    """The share of good documents, and for each rule the probability that a vote of it is right."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: Column) -> Column:
        """The probability that a document is good, given its array of votes."""
        weighted = (
            votes[number] * float(weight)
            for number, weight in enumerate(_log_odds(self.accuracies))
        )
        return 1 / (1 + F.exp(-sum(weighted, F.lit(float(_log_odds(self.prior))))))


def text_signals(text: Column) -> Column:
    """A struct of counts. Words lie between ASCII white space, and lines count only if they have a word.

    ``n_dup_lines`` are equal to an earlier line. ``n_repeat_words`` lie in a run of five words that the text has twice
    or more. ``n_odd_words`` end in two marks or are a mark on their own.
    """

    def matches(within: Column, pattern: str) -> Column:
        return F.regexp_count(within, F.lit(pattern))

    def counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": matches(marks, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_non_letters": matches(marks, r"[^\p{L}\s\p{M}]"),
            "n_capitals": matches(marks, r"\p{Lu}"),
            "n_odd_words": matches(text, r"\p{Punct}(?!\S)(?<![^\s\p{Punct}].)"),
            "n_sentences": matches(marks, r"[.!?](?!\S)(?<!\p{Punct}.)"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in signals.items())
        )

    # Most counts need only the few stretches between small letters, each with the space that may end it.
    stretches = F.regexp_extract_all(
        F.concat(text, F.lit(" ")), F.lit(r"[^\p{Ll}\s]+\s?"), 0
    )
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(r"\S+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.concat(F.array_join(stretches, "x"), F.lit("x")).alias("marks"),
    )
    return let(parts, counts)


def score_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    carried: Sequence[str] = ("*",),
) -> DataFrame:
    """Add ``signals``, the rules' ``votes`` (1, -1 or 0) and ``quality_probability`` to the ``carried`` columns.

    The text is analysed once and the rows are stored while the accuracies are fitted, so carry only what is needed.
    A null or empty text has all counts 0. Repeated rows each count in the fit. A rule whose conditions both hold votes
    against, and a document on which all rules abstain gets the estimated share of good documents.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    # From a generator the signals come once, however many rules refer to them.
    signals = F.explode(F.transform(F.array(valid_utf8_text()), text_signals))
    measured = docs.select(F.struct(*carried).alias("row"), signals.alias("signals"))
    votes = F.array(
        *(
            F.when(F.expr(rule.against), -1)
            .when(F.expr(rule.in_favour), 1)
            .otherwise(0)
            for rule in rules
        )
    )
    voted = materialize(
        measured.select("*", "signals.*").select("row", "signals", votes.alias("votes"))
    )
    tallies = sorted(voted.groupBy("votes").count().collect())
    patterns = np.array([tally["votes"] for tally in tallies]).reshape(-1, len(rules))
    model = fit_label_model(patterns, np.array([tally["count"] for tally in tallies]))
    row = (
        F.col("row")
        .withField("signals", F.col("signals"))
        .withField("votes", F.col("votes"))
    )
    scored = row.withField("quality_probability", model.posterior(F.col("votes")))
    return voted.select(scored.alias("row")).select("row.*")


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Expectation-maximisation on the distinct ``patterns`` of votes and the ``counts`` of documents that have them."""
    prior = 0.5
    accuracies = np.full(patterns.shape[1], _ASSUMED_ACCURACY)
    for _ in range(_MAX_STEPS):
        good = 1 / (1 + np.exp(-_log_odds(prior) - patterns @ _log_odds(accuracies)))
        right = (counts * good) @ (patterns > 0) + (counts * (1 - good)) @ (
            patterns < 0
        )
        estimates = (right + _ASSUMED_ACCURACY * _ASSUMED_VOTES) / (
            counts @ (patterns != 0) + _ASSUMED_VOTES
        )
        # A rule that does worse than chance is ignored, not inverted, so good and bad cannot trade places.
        before = accuracies
        accuracies = np.maximum(estimates, 0.5)
        prior = float((counts @ good + 1) / (counts.sum() + 2))
        if np.abs(accuracies - before).max() < _TOLERANCE:
            break
    return LabelModel(prior, accuracies)


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together. Each repeated one adds the words up to the next, or its five."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return entry["window"].isin(
                F.get(ranked, at - 1)["window"], F.get(ranked, at + 1)["window"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def covered(places: Column) -> Column:
        added = F.transform(
            places,
            lambda place, at: F.least(
                F.get(places, at + 1) - place, F.lit(REPEAT_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    def in_repeats(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, at: F.struct(window.alias("window"), at.alias("start")),
        )
        any_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            any_repeat, let(let(F.sort_array(placed), repeated_starts), covered)
        ).otherwise(0)

    return let(word_windows(words, REPEAT_WORDS), in_repeats)


def _log_odds(probability):
    return np.log(probability) - np.log1p(-probability)
