import os
import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_documents
from tests.support import to_sorted_tuples
from touchline.llm.packing import pack_best_fit
from touchline.llm.queries import TOKENIZER_FILE, chunk_with_defaults
from touchline.llm.tokenizing import ByteLevelEncoder, tokenize_and_chunk

SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000"]
FRAGMENTS = [
    *SPACES,
    "'s",
    "'",
    "a",
    "the",
    "é",
    "€",
    "あ",
    "12",
    "!",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert sorted (sequence_id, offset, length) rows are contiguous and within capacity, and count the sequences."""
    sequences = [
        list(chunks) for _, chunks in groupby(placements, key=lambda chunk: chunk[0])
    ]
    for chunks in sequences:
        *starts, end = accumulate((length for _, _, length in chunks), initial=0)
        assert [offset for _, offset, _ in chunks] == starts and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("special_strings", [True, False])
def test_byte_level_encoder_matches_reference_tokenizer(definition, special_strings):
    encoder = ByteLevelEncoder(definition, special_strings)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = not special_strings

    @settings(max_examples=200, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @example(["a " + "x" * 100_000 + " " * 1_100_000 + "b<|endoftext|> c"])
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected

    assert_token_ids_match()


def test_splits_only_oversized_documents_with_remainder_in_first_chunk(
    spark, definition
):
    rows = [
        (size, " a" * size) for size in (1022, 1023, 1024, 2047)
    ] + edge_case_documents()
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected[
                doc_id, chunk_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    assert (
        Counter(to_sorted_tuples(chunk_with_defaults(documents(spark, rows))))
        == expected
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_chunk(
            documents(spark, []),
            f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
            8,
            2,
        )


@pytest.mark.parametrize(
    "lengths",
    [
        [random.Random(n).randint(1, 256) for n in range(2000)],
        [3] * 2000 + [200] * 5,
        [],
    ],
    ids=["spread", "tied", "empty"],
)
def test_packing_is_valid_and_within_one_percent_of_sequential_best_fit(spark, lengths):
    chunks = documents(spark, [(length,) for length in lengths], "length long")
    placements = to_sorted_tuples(
        pack_best_fit(chunks, 256), "sequence_id", "offset", "length"
    )
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert validate_and_count_sequences(placements, 256) <= 1.01 * best_fit_decreasing(
        lengths, 256
    )


def test_packing_picks_tightest_fit_and_leaves_invalid_lengths_unassigned(spark):
    chunks = documents(
        spark, [(length,) for length in (6, 7, 3, 10, 11, 0, None)], "length long"
    )
    packed = pack_best_fit(
        chunks.withColumns({"offset": F.lit("old"), "piece_key": F.lit("mine")}), 10
    )
    placements = {
        length: rest
        for length, *rest in to_sorted_tuples(
            packed, "length", "sequence_id", "offset", "piece_key"
        )
    }
    assert placements[3] == [placements[7][0], 7, "mine"]
    assert len({placements[length][0] for length in (6, 7, 10)}) == 3
    assert placements[11] == placements[0] == placements[None] == [None, None, "mine"]
