import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_documents, generate_random_text
from tests.support import to_records, to_sorted_tuples
from touchline.llm import queries
from touchline.llm.quality_rules import (
    DecisionList,
    Threshold,
    apply_quality_rules,
    learn_quality_rules,
)
from touchline.llm.words import WORD_PATTERN

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_RULE = DecisionList(((Threshold("symbol_share", ">", 0.1),),))


def reference_text_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_reference(spark):
    texts = [
        "a a a a",
        "a a a",
        "a b c x a b c y a b",
        "x\nx\n \n \nx\r\n\n",
        "<a> #1 & 50% | $*",
        "ab c d a bc d",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    evaluated = to_records(
        apply_quality_rules(documents(spark, rows), DecisionList(()))
    )
    assert len(evaluated) == len(rows)
    for row in evaluated:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_text_counts(
            row["text"]
        )


def test_fixed_thresholds_use_strict_comparisons(spark):
    repeated = f"{generate_random_text(1, 25)} " * 2
    rows = [
        (1, generate_random_text(2, 49)),
        (2, generate_random_text(2, 50)),
        (3, repeated + generate_random_text(3, 50)),
        (4, repeated + generate_random_text(3, 49)),
    ]
    evaluated = apply_quality_rules(documents(spark, rows), DecisionList(()))
    assert to_sorted_tuples(evaluated, "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]


def test_sequential_covering_learns_conjunction_and_second_rule(spark):
    def make_labelled_doc(doc_id: int) -> tuple[int, str, int]:
        is_uppercase = doc_id % 2
        has_digits = doc_id % 3 == 0
        has_symbols = doc_id % 11 == 0
        text = generate_random_text(
            doc_id, 60, "abcdefgh" + "12345" * has_digits + "#$%" * has_symbols
        )
        return (
            doc_id,
            text.upper() if is_uppercase else text,
            int(not (is_uppercase and has_digits or has_symbols)),
        )

    docs = documents(
        spark,
        list(map(make_labelled_doc, range(600))),
        "doc_id long, text string, quality int",
    )
    rules = learn_quality_rules(docs, docs.where("doc_id < 400"))
    rule_features = sorted(
        sorted(threshold.feature for threshold in rule) for rule in rules.rules
    )
    assert rule_features == [["capital_share", "digit_share"], ["symbol_share"]]
    assert apply_quality_rules(docs, rules).where("kept != (quality = 1)").isEmpty()


def test_uninformative_or_missing_labels_produce_no_rules(spark):
    docs = documents(
        spark,
        [(n, generate_random_text(n, 60)) for n in range(300)] + edge_case_documents(),
    )
    noise_labels = docs.select(
        "doc_id",
        F.expr("if(doc_id % 50 = 1, null, int(doc_id % 29 > 0))").alias("quality"),
    )
    assert learn_quality_rules(docs, noise_labels).rules == ()
    assert learn_quality_rules(docs.limit(0), noise_labels.limit(0)).rules == ()
    assert apply_quality_rules(docs.limit(0), SYMBOL_RULE).isEmpty()


def test_conflicting_columns_are_preserved_or_overwritten(spark):
    conflicting_columns = {
        "words": F.lit("mine"),
        "n_words": F.lit("old"),
        "kept": F.lit("old"),
    }
    docs = documents(spark, [(1, generate_random_text(1, 60))]).withColumns(
        conflicting_columns
    )
    assert to_sorted_tuples(
        apply_quality_rules(docs, SYMBOL_RULE), "words", "n_words", "kept"
    ) == [("mine", 60, True)]


def test_filter_plan_is_single_pass_without_python_udfs_or_shuffles(spark, sample_data):
    docs = queries.read_table(spark, f"{sample_data}/sf0.001", "documents")
    plan = (
        apply_quality_rules(docs, SYMBOL_RULE)
        .where("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("sort_array") == 1


def test_quality_predictions_match_labels(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.01"
    predictions = queries.evaluate_quality(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    assert (
        predictions.where("NOT base_failed")
        .agg(F.expr("avg(int(kept = (quality = 1)))"))
        .first()[0]
        >= 0.99
    )
