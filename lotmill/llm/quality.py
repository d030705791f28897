"""Score document quality with weak supervision.

Each rule is a labelling function that votes good or bad, or abstains. No ground-truth labels are used:
expectation-maximisation (Dawid and Skene, 1979) estimates each rule's accuracy on good and bad texts from
the votes across the corpus. Documents are then scored by their posterior probability of being good, so a
single unreliable rule cannot reject a document, as it could if every rule had to pass.

Text metrics are computed once, with Spark expressions. Fitting needs only the count of each vote pattern,
and there are at most 3 ** n_rules patterns.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    exp,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lotmill.llm.support.expressions import (
    NON_SPACE_PATTERN,
    indexes,
    let,
    or_empty,
    row_struct,
    words,
)
from lotmill.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_ended_lines",
    "n_short_words",
    "n_stutters",
    "n_marks",
    "n_capitals",
)
RESULT_COLUMNS = (*METRIC_COLUMNS, "votes", "base_failed", "quality", "kept")

# With more rules, the vote pattern counts might not fit on the driver.
_MAX_RULES = 12

# Each prior has a pseudo-count of `_PRIOR_DOCUMENTS`. This stabilises estimates on small or entirely clean corpora.
_PRIOR_DOCUMENTS = 20
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_RIGHT_ON_GOOD = 0.97
_PRIOR_RIGHT_ON_BAD = 0.6


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares a metric derived from `METRIC_COLUMNS` with two thresholds.

    Votes good at or beyond `good` and bad at or beyond `bad`. Abstains between the thresholds or when
    the metric is null. Either threshold may be the higher one.
    """

    name: str
    figure: Callable[[], Column]
    good: float
    bad: float

    def vote(self) -> Column:
        direction = math.copysign(1, self.bad - self.good)
        signed_metric = self.figure() * direction
        return (
            when(signed_metric >= self.bad * direction, BAD)
            .when(signed_metric <= self.good * direction, GOOD)
            .otherwise(0)
        )


def ratio(
    numerator: str, denominator: str, min_denominator: int = 1
) -> Callable[[], Column]:
    """Build the rule metric `numerator / denominator`, which is null if the denominator is below `min_denominator`."""
    return lambda: when(
        col(denominator) >= min_denominator, col(numerator) / col(denominator)
    )


RULES = (
    Rule("enough_words", lambda: col("n_words"), good=50, bad=MIN_WORDS - 1),
    Rule("few_symbols", ratio("n_symbols", "n_words"), good=0.03, bad=0.1),
    Rule("little_punctuation", ratio("n_marks", "word_chars"), good=0.08, bad=0.11),
    Rule("not_shouting", ratio("n_capitals", "word_chars"), good=0.15, bad=0.3),
    Rule(
        "few_repeated_passages",
        ratio("n_repeat_words", "n_words", MIN_WORDS),
        good=0.1,
        bad=0.25,
    ),
    Rule(
        "no_stuttering", ratio("n_stutters", "n_words", MIN_WORDS), good=0.08, bad=0.2
    ),
    Rule("few_repeated_lines", ratio("n_dup_lines", "n_lines", 3), good=0.1, bad=0.3),
    Rule("lines_end_sentences", ratio("n_ended_lines", "n_lines"), good=0.6, bad=0.3),
    Rule(
        "has_function_words",
        ratio("n_short_words", "n_words", MIN_WORDS),
        good=0.2,
        bad=0.1,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Sequence[tuple[Sequence[int], int]],
        n_rules: int,
        max_iterations: int = 200,
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation on (vote pattern, document count) pairs."""
        model = cls(
            _PRIOR_GOOD_SHARE,
            (_PRIOR_RIGHT_ON_GOOD,) * n_rules,
            (_PRIOR_RIGHT_ON_BAD,) * n_rules,
        )
        for _ in range(max_iterations):
            previous = model
            model = model._improved(pattern_counts)
            if math.dist(previous._parameters(), model._parameters()) < 1e-7:
                break
        return model

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return a vote's contribution to the log odds that a document is good."""
        good_accuracy = self.right_on_good[rule_index]
        bad_accuracy = self.right_on_bad[rule_index]
        if vote == ABSTAIN:
            return 0.0
        return (
            math.log(good_accuracy / (1 - bad_accuracy))
            if vote == GOOD
            else math.log((1 - good_accuracy) / bad_accuracy)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_index in range(len(self.right_on_good)):
            evidence_by_vote = lit(
                [self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)]
            )
            log_odds += evidence_by_vote[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _parameters(self) -> tuple[float, ...]:
        return self.good_share, *self.right_on_good, *self.right_on_bad

    def _improved(
        self, pattern_counts: Sequence[tuple[Sequence[int], int]]
    ) -> "LabelModel":
        good_counts, bad_counts = [], []
        for votes, count in pattern_counts:
            log_odds = self._prior_log_odds() + sum(
                self.evidence(*indexed_vote) for indexed_vote in enumerate(votes)
            )
            expected_good = count / (1 + math.exp(-log_odds))
            good_counts.append((votes, expected_good))
            bad_counts.append((votes, count - expected_good))

        def estimate_accuracy(
            weighted_patterns: list, rule_index: int, label: int, prior: float
        ) -> float:
            weighted_votes = [
                (votes[rule_index], weight)
                for votes, weight in weighted_patterns
                if votes[rule_index] != ABSTAIN
            ]
            return _smoothed_rate(
                sum(w for vote, w in weighted_votes if vote == label),
                sum(w for _, w in weighted_votes),
                prior,
            )

        rule_indexes = range(len(self.right_on_good))
        good_accuracies = tuple(
            estimate_accuracy(good_counts, i, GOOD, _PRIOR_RIGHT_ON_GOOD)
            for i in rule_indexes
        )
        # Clamp so a rule is at worst uninformative: a bad vote must never raise a document's score.
        bad_accuracies = tuple(
            max(
                estimate_accuracy(bad_counts, i, BAD, _PRIOR_RIGHT_ON_BAD),
                1 - good_accuracies[i],
            )
            for i in rule_indexes
        )
        good_share = _smoothed_rate(
            sum(w for _, w in good_counts),
            sum(count for _, count in pattern_counts),
            _PRIOR_GOOD_SHARE,
        )
        return LabelModel(good_share, good_accuracies, bad_accuracies)


def _smoothed_rate(successes: float, total: float, prior: float) -> float:
    return (successes + prior * _PRIOR_DOCUMENTS) / (total + _PRIOR_DOCUMENTS)


@dataclass(frozen=True)
class Assessment:
    """A scored corpus and the label model fitted to it."""

    model: LabelModel
    _judged: DataFrame

    def report(self) -> DataFrame:
        """Return all rows with `RESULT_COLUMNS`, which replace any passthrough columns of the same name."""
        passthrough_columns = [
            name
            for name in self._judged.schema["row"].dataType.names
            if name.lower() not in RESULT_COLUMNS
        ]
        return self._judged.select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            *RESULT_COLUMNS,
        )

    def kept(self) -> DataFrame:
        """Return the rows that pass the quality filter, with only their passthrough columns."""
        return self._judged.filter("kept").select("row.*")


def assess_quality(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
) -> Assessment:
    """Score each row's `text`, passing through the `carry` columns (all columns by default).

    `quality` is the posterior probability of being good. A row is `kept` if it scores at least `min_quality`,
    unless `base_failed` is set: it has fewer than 20 words, or over 30% of its words are in repeated 8-grams.

    Null or empty texts have no words and therefore fail. Duplicate rows each count towards the fit and get the
    same result. Only `text` is inspected, so other columns may be null or have any name. Empty input produces
    empty results.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    row = row_struct(docs if carry is None else docs.select(*carry))
    with_metrics = _compute_metrics(
        docs.select(row.alias("row"), or_empty("text").alias("text"))
    )
    with_votes = materialize(with_metrics).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    model = LabelModel.fit(
        sorted(with_votes.groupBy("votes").count().collect()), len(rules)
    )

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    scored = with_votes.withColumns(
        {
            "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
            "quality": model.posterior(col("votes")),
        }
    )
    return Assessment(
        model,
        scored.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_quality)
        ),
    )


def _compute_metrics(texts: DataFrame) -> DataFrame:
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE_PATTERN))
    split_texts = texts.select(
        "row", "text", words(text).alias("words"), lines.alias("lines")
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": F.length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_ended_lines": size(
            F.filter(
                "lines", lambda line: substring(line, -3, 3).rlike(r"[.!?。！？]\W*$")
            )
        ),
        "n_short_words": size(
            F.filter("words", lambda word: octet_length(word).isin(2, 3))
        ),
        "n_stutters": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
        "n_marks": regexp_count(text, lit(r"\p{Punct}")),
        "n_capitals": regexp_count(text, lit("[A-Z]")),
    }
    return split_texts.select(
        "row", *(metrics[name].cast("bigint").alias(name) for name in METRIC_COLUMNS)
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by 64-bit hash."""

    def merge_adjacent_ngrams(ngrams: Column, width: int) -> Column:
        """Hash each n-gram of length `2 * width` by combining its two halves."""
        count = size(ngrams) - width
        return zip_with(
            F.slice(ngrams, 1, count),
            F.slice(ngrams, width + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).digest == ngram.digest) | (
                get(sorted_ngrams, i + 1).digest == ngram.digest
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = arrays_zip(hashes, indexes(hashes)).cast(
            "array<struct<digest: bigint, start: int>>"
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(
                let(sort_array(indexed_hashes), find_duplicate_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    eight_grams = let(
        let(
            merge_adjacent_ngrams(text_words, 1),
            lambda bigrams: merge_adjacent_ngrams(bigrams, 2),
        ),
        lambda four_grams: merge_adjacent_ngrams(four_grams, 4),
    )
    return when(
        size(text_words) > WINDOW_WORDS, let(eight_grams, count_from_hashes)
    ).otherwise(0)
