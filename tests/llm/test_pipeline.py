from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_documents, generate_random_text
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import to_sorted_tuples
from touchline.scratch import materialize

CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "row",
    "key",
    "removed",
    "size",
    "length",
    "offset",
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_random_text(0, 120)
    rows = [(n, generate_random_text(n, 80)) for n in range(1, 21)] + [
        (n, generate_random_text(n, 80, "ab#$%")) for n in range(21, 31)
    ]
    rows += [(31, generate_random_text(1, 80).replace("a", "A"))]
    rows += [
        (32, f"{generate_random_text(32, 200)}({passage})"),
        (33, f"[{passage}]{generate_random_text(33, 200)}"),
    ]
    rows += [(34, passage), *edge_case_documents()]
    columns = {
        "source": F.expr("if(doc_id % 2 = 0, 'even', null)"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = documents(spark, rows).withColumns(
        columns | {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    labels = documents(
        spark, [(n, int(n < 21)) for n in range(1, 29)], "doc_id long, quality int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered, near_deduped, passage_deduped, mixed, packed = results

    def count_ids(result):
        return Counter(doc_id for (doc_id,) in to_sorted_tuples(result, "doc_id"))

    assert all(
        result.dtypes == docs.dtypes
        for result in (filtered, near_deduped, passage_deduped, mixed)
    )
    assert to_sorted_tuples(mixed.select(*CONFLICTING_COLUMNS).distinct()) == [
        ("mine",) * len(CONFLICTING_COLUMNS)
    ]
    assert count_ids(docs) - count_ids(filtered) == Counter(
        [*range(21, 31), *range(900, 905)]
    )
    assert count_ids(filtered) - count_ids(near_deduped) == Counter([31, 907])
    assert count_ids(near_deduped) - count_ids(passage_deduped) == Counter([34])
    expected_modified = {
        (32, f"{generate_random_text(32, 200)}()"),
        (33, f"[]{generate_random_text(33, 200)}"),
    }
    assert (
        set(to_sorted_tuples(passage_deduped, "doc_id", "text")) - set(rows)
        == expected_modified
    )
    assert passage_deduped.filter("n_chars != length(text)").isEmpty()
    assert (
        count_ids(mixed).keys() <= count_ids(passage_deduped).keys()
        and max(count_ids(mixed).values()) > 1
    )
    assert count_ids(packed.filter("piece = 0")) == count_ids(mixed)
    assert (
        validate_and_count_sequences(
            to_sorted_tuples(packed, "sequence_id", "offset", "length"), 1024
        )
        > 0
    )


def test_removes_duplicate_passages_meeting_word_or_byte_threshold(spark, tmp_path):
    def make_passage(prefix: str, count: int, separator: str = " ") -> str:
        return separator.join(f"{prefix}{n}" for n in range(count))

    cases = [
        (f"één {make_passage('a', 51)} two", "één  two"),
        (f"three {make_passage('a', 51, chr(10))}", "three "),
        (f"four {make_passage('b', 50)}", f"four {make_passage('b', 50)}"),
        (f"{make_passage('b', 50)} five", f"{make_passage('b', 50)} five"),
        (f"({make_passage('c' * 50, 10)})", "()"),
        (f"[{make_passage('c' * 50, 10)}]", "[]"),
        (f"{make_passage('d', 95)} six {make_passage('d', 95)}", " six "),
        ("seven " + "e " * 60 + "eight", "seven  eight"),
        ("", ""),
        (None, None),
    ]
    docs = documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    deduped = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert to_sorted_tuples(deduped) == [
        (n, expected_text) for n, (_, expected_text) in enumerate(cases)
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    schema = "doc_id long, text string, source string, n_chars long"
    documents(spark, [], schema).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
