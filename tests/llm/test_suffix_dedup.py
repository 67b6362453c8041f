import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_documents, generate_random_text
from tests.support import to_records, to_sorted_tuples
from touchline.llm.suffix_array import Segment, find_maximal_repeats
from touchline.llm.suffix_dedup import remove_repeats, find_repeat_groups

LETTERS = "abcdefghijklmnop"


def reference_removed_spans(
    texts: list[str | None], min_length: int
) -> dict[str | None, list[tuple[int, int]]]:
    def byte_ngrams(text):
        data = (text or "").encode()
        return [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]

    ngram_counts = Counter(ngram for text in texts for ngram in byte_ngrams(text))
    removed_spans = {}
    for text in texts:
        mask = bytearray(len((text or "").encode()))
        for start, ngram in enumerate(byte_ngrams(text)):
            if ngram_counts[ngram] > 1:
                mask[start : start + min_length] = b"x" * min_length
        removed_spans[text] = [match.span() for match in re.finditer(b"x+", mask)]
    return removed_spans


def reference_duplicate_passages(
    texts: list[str | None], min_words: int
) -> dict[str | None, list[tuple[int, int]]]:
    def word_ngrams(text):
        words = list(re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode()))
        windows = (words[i : i + min_words] for i in range(len(words) - min_words + 1))
        return [
            (b" ".join(word[0] for word in window), window[0].start(), window[-1].end())
            for window in windows
        ]

    ngram_counts = Counter(ngram for text in texts for ngram, _, _ in word_ngrams(text))
    passages = {}
    for text in texts:
        mask = bytearray(len((text or "").encode()))
        for ngram, start, end in word_ngrams(text):
            if ngram_counts[ngram] > 1:
                mask[start:end] = b"x" * (end - start)
        passages[text] = [match.span() for match in re.finditer(b"x+", mask)]
    return passages


def edge_case_texts(min_length: int) -> list[str]:
    rng = random.Random(min_length)
    passage = generate_random_text(1, 4 * min_length, LETTERS)
    at_limit = passage[:min_length]
    below_limit = passage[-min_length + 1 :]
    shared = passage[min_length : 4 * min_length]
    near_duplicates = [
        shared[:pos] + "#" + shared[pos + 1 :]
        for pos in rng.sample(range(len(shared)), 25)
    ]
    spans = [sorted(rng.sample(range(len(shared)), 2)) for _ in range(25)]
    return [
        *(f"<{at_limit}>", f"[{at_limit}]", f"<{below_limit}>", f"[{below_limit}]"),
        *("a" * min_length, "b" * (min_length + 1), "x" + "tick tock " * 4000 + "y"),
        f"{generate_random_text(2, min_length)} and again {generate_random_text(2, min_length)}",
        *(
            f"é{generate_random_text(3, min_length)}é",
            f"©{generate_random_text(3, min_length)}è",
        ),
        *near_duplicates,
        *(
            f"{generate_random_text(start, 9)}{shared[start:end]}{generate_random_text(end, 9)}"
            for start, end in spans
        ),
        generate_random_text(905, 60_000)[30_000:33_000],
    ]


@pytest.mark.parametrize(
    ("min_length", "max_bucket"), [(400, 2048), (20, 1)], ids=["usual", "crowded"]
)
def test_remove_repeats_matches_brute_force_reference(spark, min_length, max_bucket):
    rows = [*enumerate(edge_case_texts(min_length)), *edge_case_documents()]
    expected = reference_removed_spans([text for _, text in rows], min_length)
    docs_df = documents(spark, rows).withColumns(
        {"spans": F.col("text"), "removed": F.lit("old")}
    )
    result = to_records(remove_repeats(docs_df, min_length, max_bucket))
    assert Counter((row["doc_id"], row["spans"]) for row in result) == Counter(rows)
    for row in result:
        original = row["spans"]
        expected_bytes = bytearray((original or "").encode())
        assert row["n_bytes"] == len(expected_bytes)
        assert [(span["start"], span["end"]) for span in row["removed"]] == expected[
            original
        ]
        for start, end in reversed(expected[original]):
            del expected_bytes[start:end]
        assert row["kept_bytes"] == expected_bytes
        assert row["text"] == original or expected[original]


@pytest.mark.parametrize("max_bucket", [2048, 1], ids=["usual", "crowded"])
def test_reports_duplicate_passages_without_removing_them(spark, max_bucket):
    rows = [*enumerate(edge_case_texts(20)), *edge_case_documents()]
    texts = [text for _, text in rows]
    expected_removed = reference_removed_spans(texts, 400)
    expected_passages = reference_duplicate_passages(texts, 12)
    assert any(expected_passages[text] and not expected_removed[text] for text in texts)
    docs_df = documents(spark, rows).withColumn("word_spans", F.col("text"))
    result = to_records(
        remove_repeats(docs_df, 400, max_bucket, min_words=12, cut_words=False)
    )
    assert Counter((row["doc_id"], row["word_spans"]) for row in result) == Counter(
        rows
    )
    for row in result:
        original = row["word_spans"]
        assert [
            (span["start"], span["end"]) for span in row["passages"]
        ] == expected_passages[original]
        assert [
            (span["start"], span["end"]) for span in row["removed"]
        ] == expected_removed[original]
        assert row["text"] == original or expected_removed[original]


def test_groups_all_occurrences_of_repeated_passage(spark):
    passage = generate_random_text(1, 500, LETTERS)
    rows = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2"),
        (3, f"333{passage}34{passage}"),
        (4, generate_random_text(2, 500)),
    ]
    groups = to_sorted_tuples(
        find_repeat_groups(documents(spark, rows)),
        "doc_id",
        "start",
        "length",
        "group_id",
    )
    occurrences = [(1, 1), (2, 2), (3, 3), (3, 5 + len(passage))]
    assert groups == [
        (doc_id, start, len(passage), groups[0][3]) for doc_id, start in occurrences
    ]


def test_outer_repeat_is_not_split_by_more_frequent_inner_repeat(spark):
    inner = generate_random_text(1, 300, LETTERS)
    outer = f"{generate_random_text(2, 300, LETTERS)}({inner}){generate_random_text(3, 300, LETTERS)}"
    rows = [(1, f"1{outer}1"), (2, f"22{outer}2"), (3, f"333{inner}3")]
    assert to_sorted_tuples(
        find_repeat_groups(documents(spark, rows)), "length", "doc_id", "start"
    ) == [
        (len(repeat), doc_id, text.index(repeat))
        for repeat in (inner, outer)
        for doc_id, text in rows
        if repeat in text
    ]


@pytest.mark.parametrize("max_bucket", [2048, 2], ids=["usual", "crowded"])
def test_groups_are_maximal_complete_and_cover_removed_spans(spark, max_bucket):
    texts = [
        *edge_case_texts(20),
        None,
        "",
        generate_random_text(7, 90),
        generate_random_text(7, 90),
    ]
    data = [(text or "").encode() for text in texts]
    groups = defaultdict(list)
    masks = [bytearray(len(content)) for content in data]
    for group_id, length, doc_id, start in to_sorted_tuples(
        find_repeat_groups(documents(spark, [*enumerate(texts)]), 20, max_bucket)
    ):
        groups[group_id, data[doc_id][start : start + length]].append(
            (doc_id, start, start + length)
        )
        masks[doc_id][start : start + length] = b"x" * length

    assert all(
        len(set(key_values)) == len(groups) for key_values in zip(*groups, strict=True)
    )
    for (_, repeat), occurrences in groups.items():
        pattern = re.compile(b"(?=(%s))" % re.escape(repeat))
        assert occurrences == [
            (n, *match.span(1))
            for n, content in enumerate(data)
            for match in pattern.finditer(content)
        ]
        assert (
            len({data[n][start - 1] if start else (n,) for n, start, _ in occurrences})
            > 1
        )
        assert len({data[n][end : end + 1] or n for n, _, end in occurrences}) > 1
    expected_removed = reference_removed_spans(texts, 20)
    assert [[match.span() for match in re.finditer(b"x+", mask)] for mask in masks] == [
        expected_removed[text] for text in texts
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_repeat_groups(documents(spark, [])).isEmpty()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=4), st.text("ab", max_size=4)),
        min_size=1,
        max_size=7,
        unique=True,
    )
)
def test_find_maximal_repeats_matches_brute_force_reference(contexts):
    bucket = [
        Segment(bytes([n]), f"{left}|{right}".encode(), len(left), 1)
        for n, (left, right) in enumerate(contexts)
    ]
    occurrences_by_substring = defaultdict(set)
    for segment_id, data, anchor, _ in bucket:
        for start in range(anchor + 1):
            for end in range(max(anchor + 1, start + 3), len(data) + 1):
                prev_byte = data[:start][-1:] or segment_id
                next_byte = data[end:][:1] or segment_id
                occurrences_by_substring[data[start:end]].add(
                    (segment_id, start, prev_byte, next_byte)
                )
    expected = [
        (len(repeat), sorted(occurrence[:2] for occurrence in occurrences))
        for repeat, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    ]
    subtrees = find_maximal_repeats(bucket, 3)
    actual = [
        (length, sorted(suffixes[first:end]))
        for suffixes, repeats in subtrees
        for length, first, end in repeats
    ]
    assert sorted(actual) == sorted(expected)
