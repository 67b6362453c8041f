"""Quality filtering with a learned decision list.

Sequential covering (Cohen, "Fast effective rule induction", 1995) learns one rule at a time. It
grows a conjunction of thresholds on two thirds of the examples, prunes it on the remaining third,
removes the covered examples, and repeats. Each step is a Spark aggregation, and the final list
compiles to a single CASE expression, so no Python runs on the executors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import log2

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.functions.columns import literal, aliased_columns, unpivot
from touchline.llm.sampling import sample_labelled_docs
from touchline.llm.text_statistics import with_text_statistics
from touchline.scratch import ScratchSpace

# Texts with fewer words, or a higher percentage of words in repeats, fail regardless of the learned rules.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to the rules, as SQL expressions over the text statistics.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "word_count": "double(n_words)",
}

# Candidate thresholds lie between log-scale bins about 3% wide, giving under a thousand per feature.
HISTOGRAM_BIN_EXPR = "floor(32 * log1p(1000 * value))"


@dataclass(frozen=True)
class Threshold:
    feature: str
    comparison: str
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.value}"

    @property
    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {self.comparison} {self.value}D"


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules. A text is rejected by the first rule whose thresholds all match, and kept otherwise."""

    rules: tuple[Rule, ...]

    @property
    def sql(self) -> str:
        """SQL expression over the text statistics that returns the first matching rule's description, or null."""
        cases = (
            f"WHEN {_rule_to_sql(rule)} THEN {literal(' and '.join(map(str, rule)))}"
            for rule in self.rules
        )
        return f"CASE {' '.join(cases)} END" if self.rules else "string(null)"


@dataclass(frozen=True)
class RuleLearningConfig:
    """Hyperparameters for rule learning. `max_examples` caps the sample of labelled documents."""

    max_examples: int = 10_000
    max_rules: int = 12
    max_thresholds: int = 4
    min_support: int = 2
    min_precision: float = 0.8


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: RuleLearningConfig = RuleLearningConfig(),
) -> DecisionList:
    """Learn rules that reject `docs` (doc_id, text) like those labelled 0. The list is empty if no label is 0."""
    sample = with_text_statistics(
        sample_labelled_docs(
            docs, labels, label_col, config.max_examples, balanced=False
        )
    )
    flag_cols = aliased_columns(
        bad="int(label) = 0", growing="pmod(xxhash64(text), 3) > 0"
    )
    rules: list[Rule] = []
    with ScratchSpace(docs.sparkSession, "quality-rules") as scratch:
        uncovered = scratch.keep(sample.select("*", *flag_cols).drop("text", "label"))
        while len(rules) < config.max_rules:
            rule = _prune_rule(
                _grow_rule(uncovered.filter("growing"), config), uncovered, config
            )
            if not rule:
                break
            rules.append(rule)
            uncovered = uncovered.filter(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, `base_failed`, `rejected_by` (the matching rule, or null) and `kept` to `docs`.

    Each row is evaluated independently, including duplicates. Null and empty texts fail the minimum
    word count. Other columns pass through, unless an added column of the same name replaces them.
    """
    too_short_or_repetitive = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    evaluated = with_text_statistics(docs).withColumns(
        {
            "base_failed": F.expr(too_short_or_repetitive),
            "rejected_by": F.expr(rules.sql),
        }
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND rejected_by IS NULL")
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(threshold.sql for threshold in rule) or "true"


def _grow_rule(examples: DataFrame, config: RuleLearningConfig) -> Rule:
    """Greedily add the threshold with the highest information gain until none improves the rule."""
    unpivot_expr = unpivot(
        {"feature": literal(name), "value": expr} for name, expr in FEATURES.items()
    )
    rule: Rule = ()
    while len(rule) < config.max_thresholds:
        bins = (
            examples.filter(_rule_to_sql(rule))
            .selectExpr("bad", unpivot_expr)
            .groupBy("feature", F.expr(HISTOGRAM_BIN_EXPR))
            .agg(
                *aliased_columns(
                    n_bad="count_if(bad)",
                    n="count(*)",
                    low="min(value)",
                    high="max(value)",
                )
            )
        )
        histograms = groupby(sorted(bins.collect()), key=lambda row: row.feature)
        splits = [
            split
            for _, histogram in histograms
            for split in _iter_candidate_splits(list(histogram))
        ]
        if not splits:
            break
        _, threshold, is_pure = max(splits, key=lambda split: split[0])
        rule += (threshold,)
        if is_pure:
            break
    return rule


def _iter_candidate_splits(
    bins: Sequence[Row],
) -> Iterator[tuple[tuple[float, float], Threshold, bool]]:
    """Yield (score, threshold, is_pure) for each split of one histogram that has positive gain.

    A pure split covers only bad examples. Ties in gain go to the split in the widest relative gap.
    """
    total_bad = sum(row.n_bad for row in bins)
    total_examples = sum(row.n for row in bins)
    n_bad_below = n_below = 0
    for lower, upper in pairwise(bins):
        n_bad_below = n_bad_below + lower.n_bad
        n_below = n_below + lower.n
        side_counts = {
            "<=": (n_bad_below, n_below),
            ">": (total_bad - n_bad_below, total_examples - n_below),
        }
        for comparison, (n_bad, n_covered) in side_counts.items():
            if n_bad * total_examples > total_bad * n_covered:
                gain = n_bad * log2(n_bad * total_examples / (n_covered * total_bad))
                threshold = Threshold(
                    lower.feature,
                    comparison,
                    _round_number_between(lower.high, upper.low),
                )
                yield (gain, 1 - lower.high / upper.low), threshold, n_bad == n_covered


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of [low, high]."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(value for value in rounded if abs(value - midpoint) <= (high - low) / 4)


def _prune_rule(rule: Rule, examples: DataFrame, config: RuleLearningConfig) -> Rule:
    """Return the shortest prefix of `rule` that scores best on the pruning set.

    The result is empty if no prefix meets the minimum support and precision.
    """
    if not rule:
        return rule
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    prefix_stats = (
        examples.selectExpr(
            "*",
            f"posexplode(array({', '.join(map(_rule_to_sql, prefixes))})) AS (start, covered)",
        )
        .filter("covered")
        .groupBy("start")
        .agg(
            *aliased_columns(
                support="count_if(bad)",
                precision="count_if(bad) / count(*)",
                worth="(count_if(bad AND NOT growing) + 1) / (count_if(NOT growing) + 2)",
            )
        )
        .filter(
            f"support >= {config.min_support} AND precision >= {config.min_precision}"
        )
        .collect()
    )
    return (
        prefixes[max(prefix_stats, key=lambda row: (row.worth, -row.start)).start]
        if prefix_stats
        else ()
    )
