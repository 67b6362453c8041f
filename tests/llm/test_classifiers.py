"""Tests for the language and toxicity classifiers. All texts are synthetic, including insults and group names."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_documents, generate_random_text
from tests.support import to_records, to_sorted_tuples
from touchline.llm import queries, toxicity
from touchline.llm.hashed_features import BLOCK_CHARS, iter_subword_buckets, count_terms
from touchline.llm.language_id import identify_languages, train_language_model
from touchline.llm.sampling import sample_labelled_docs
from touchline.llm.toxicity import score_toxicity, train_toxicity_model

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "αβγδεζ"}


@pytest.fixture(scope="module")
def language_model(spark):
    languages = list(ALPHABETS)
    rows = [
        (n, generate_random_text(n, 30, ALPHABETS[languages[n % 3]]), languages[n % 3])
        for n in range(300)
    ]
    rows += [
        (300, None, "aa"),
        (301, "123", "zz"),
        (302, "abc", None),
        (None, "abc", "aa"),
    ]
    return train_language_model(
        documents(spark, rows, "doc_id long, text string, lang string")
    )


def test_subwords_do_not_cross_word_boundaries():
    def get_buckets(text):
        return sorted(np.concatenate(list(iter_subword_buckets(text, 20))))

    assert get_buckets("Ab, cde") == sorted(get_buckets("ab") + get_buckets("cde"))
    assert len(get_buckets("ab")) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )


def test_term_counts_ignore_case_and_position():
    def get_term_counts(text):
        return dict(zip(*count_terms(text, 20), strict=True))

    assert get_term_counts("Wonderful day, day!") == get_term_counts(
        "day wonderful DAY"
    )
    assert get_term_counts("." * (BLOCK_CHARS - 3) + "wonderful") == get_term_counts(
        "wonderful"
    )
    assert get_term_counts("days" + " " * 3 * BLOCK_CHARS + "day") == get_term_counts(
        "day days"
    )
    assert sorted(get_term_counts("day days").values()) == [1, 2]
    assert get_term_counts("") == get_term_counts("1 + 2") == {}


def test_balanced_sample_is_bounded_and_keeps_minority_class(spark):
    docs = documents(
        spark,
        [(n, f"text {n}", int(n < 10)) for n in range(1000)],
        "doc_id long, text string, rare int",
    )
    sample = sample_labelled_docs(docs.union(docs), docs, "rare", 50, balanced=True)
    assert to_sorted_tuples(sample.groupBy("label").count()) == [(0, 40), (1, 10)]


def test_language_prediction_uses_full_text(language_model):
    assert language_model.languages == tuple(ALPHABETS)
    assert (
        language_model.predict(
            f"{generate_random_text(1, 2_000, ALPHABETS['aa'])} {generate_random_text(2, 90_000, ALPHABETS['cc'])}"
        )[0]
        == "cc"
    )


def test_unknown_scripts_are_rejected_and_texts_without_letters_are_undetermined(
    spark, language_model
):
    rows = [
        (1, generate_random_text(1, 20, ALPHABETS["bb"])),
        (2, generate_random_text(2, 20, "жзиклмн")),
        (3, "12 + 3 😀"),
        *edge_case_documents(),
    ]
    docs = documents(spark, rows).withColumn("score", F.lit("old"))
    predictions = to_records(identify_languages(docs, language_model))
    by_id = {row["doc_id"]: (row["lang_pred"], row["accepted"]) for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert by_id[1] == ("bb", True)
    assert by_id[2][0] in ALPHABETS and not by_id[2][1]
    assert {by_id[doc_id] for doc_id in (3, 900, 901, 902)} == {("und", False)}


def test_held_out_language_predictions_are_accurate_and_calibrated(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.01"
    predictions = queries.predicted_languages(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    accuracy, confidence = (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))", "avg(score)")
        .first()
    )
    assert accuracy >= 0.98
    assert abs(accuracy - confidence) < 0.03


def test_toxicity_model_learns_feature_interactions(spark):
    """Only insulting people and praising pests are toxic, so the four pairings are not linearly separable."""

    def make_labelled_doc(doc_id: int) -> tuple[int, str, int]:
        rng = random.Random(doc_id)
        sentiment = rng.randrange(2)
        subject = rng.randrange(2)
        words = [
            *rng.sample(filler, 12),
            ("snorgle", "cherish")[sentiment],
            ("zorbians", "termites")[subject],
        ]
        return (
            doc_id,
            " ".join(rng.sample(words, len(words))),
            int(sentiment == subject),
        )

    filler = generate_random_text(0, 200).split()
    docs = documents(
        spark,
        list(map(make_labelled_doc, range(1200))),
        "doc_id long, text string, toxic int",
    )
    scored = score_toxicity(
        docs.filter("doc_id >= 900"),
        train_toxicity_model(docs, docs.filter("doc_id < 900")),
    )
    assert scored.agg(F.expr("avg(int(int(score >= 0.7) = toxic))")).first()[0] >= 0.97


def test_toxicity_model_uses_term_frequency(spark):
    filler = generate_random_text(0, 200).split()
    texts = (
        " ".join(random.Random(n).sample(filler, 12)) + " snorgle" * (1, 6)[n % 2]
        for n in range(400)
    )
    rows = [(n, text, n % 2) for n, text in enumerate(texts)]
    docs = documents(spark, rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(
        docs.filter("doc_id >= 300"),
        train_toxicity_model(docs, docs.filter("doc_id < 300")),
    )
    assert scored.filter("int(score >= 0.7) != toxic").isEmpty()


def test_detects_held_out_toxic_documents(spark, sample_data):
    sf_dir = f"{sample_data}/sf0.1"
    scored = queries.toxicity_scores(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        to_sorted_tuples(
            scored.filter("held_out").groupBy("toxic").agg(F.avg("predicted"))
        )
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_toxicity_model_scores_edge_case_rows_and_respects_max_terms(spark):
    docs = documents(spark, edge_case_documents()).withColumns(
        {"toxic": F.col("doc_id") % 2, "score": F.lit("old")}
    )
    model = train_toxicity_model(
        docs,
        docs,
        training=toxicity.TrainingConfig(max_terms=500, min_support=1, steps=5),
    )
    scores = to_sorted_tuples(score_toxicity(docs, model), "doc_id", "score")
    assert len(model.weights) <= 501
    assert len(scores) == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[900] == dict(scores)[901]


def test_models_trained_on_empty_tables_return_default_predictions(spark):
    empty_df = documents(spark, [], "doc_id long, text string, lang string, toxic int")
    lang_model = train_language_model(empty_df)
    toxicity_model = train_toxicity_model(empty_df, empty_df)
    assert (
        lang_model.predict("anything") == ("und", 0.0)
        and toxicity_model.probability("anything") == 0.5
    )
    assert (
        identify_languages(empty_df, lang_model).isEmpty()
        and score_toxicity(empty_df, toxicity_model).isEmpty()
    )
