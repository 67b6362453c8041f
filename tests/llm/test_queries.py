"""Check the predefined queries on the sample tables against SQL or Python reference implementations."""

from hashlib import sha256

import duckdb
import pyarrow.parquet as pq

from tests.llm.corpus import documents
from tests.llm.test_suffix_dedup import (
    reference_duplicate_passages,
    reference_removed_spans,
)
from tests.support import assert_tables_equal, to_sorted_tuples
from touchline.llm import plain_sql, queries


def test_text_statistics_match_reference_sql(spark, sample_data):
    with duckdb.connect() as db:
        db.register(
            "documents", pq.read_table(sample_data / "sf0.001/documents.parquet")
        )
        expected = db.sql(plain_sql.TEXT_STATISTICS_SQL).to_arrow_table()
    assert_tables_equal(
        queries.evaluate_quality(spark, f"{sample_data}/sf0.001").drop(
            "kept", "rejected_by"
        ),
        expected,
    )


def test_archived_pages_match_reference_sql(spark, sample_data, tmp_path):
    with duckdb.connect() as db:
        db.sql(f"CREATE TABLE pages AS FROM '{sample_data}/sf0.001/pages.parquet'")
        db.sql(
            "INSERT INTO pages SELECT -1 - page_id, NULL, if(page_id % 3 > 0, html, NULL) FROM pages"
        )
        db.table("pages").write_parquet(f"{tmp_path}/pages.parquet")
        expected = db.sql(plain_sql.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert "revisit" in expected["record_type"].to_pylist()
    assert_tables_equal(queries.archived_pages(spark, str(tmp_path)), expected)


def test_removed_repeats_match_brute_force_reference(spark, sample_data):
    docs = to_sorted_tuples(
        pq.read_table(sample_data / "sf0.001/documents.parquet"), "doc_id", "text"
    )
    removed = reference_removed_spans([text for _, text in docs], 400)
    expected = []
    passages = reference_duplicate_passages([text for _, text in docs], 51)
    for doc_id, text in docs:
        deduped = bytearray(text.encode())
        size = len(text.encode())
        for start, end in reversed(removed[text]):
            del deduped[start:end]
        passage_stats = sum(end - start for start, end in passages[text]), len(
            passages[text]
        )
        expected.append(
            (
                doc_id,
                size,
                size - len(deduped),
                len(removed[text]),
                sha256(deduped).hexdigest(),
                *passage_stats,
            )
        )
    assert any(removed.values())
    assert (
        to_sorted_tuples(queries.removed_repeats(spark, f"{sample_data}/sf0.001"))
        == expected
    )


def test_reports_duplicate_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passage_51, passage_50 = (
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("a", 51), ("b", 50))
    )
    cases = [
        (f"één {passage_51} two", len(passage_51), 1),
        (f"three {passage_51}".replace(" ", "\n"), len(passage_51), 1),
        (f"four {passage_50}", 0, 0),
        (f"{passage_50} five", 0, 0),
        (None, 0, 0),
    ]
    documents(spark, [(n, case[0]) for n, case in enumerate(cases)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, (text, *passage_stats) in enumerate(cases):
        text_bytes = (text or "").encode()
        expected.append((doc_id, 0, sha256(text_bytes).hexdigest(), *passage_stats))
    report = queries.removed_repeats(spark, str(tmp_path))
    assert (
        to_sorted_tuples(
            report,
            "doc_id",
            "n_removed",
            "kept_sha256",
            "n_passage_bytes",
            "n_passages",
        )
        == expected
    )
