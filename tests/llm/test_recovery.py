"""Check that queries return the same rows when shuffle output is lost during execution."""

import pytest

from tests.losses import losing_shuffles
from tests.support import to_sorted_tuples
from touchline.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.packed_pieces,
        queries.near_duplicate_texts,
        queries.archived_pages,
        queries.removed_repeats,
        queries.near_duplicate_vectors,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_data, query):
    sf_dir = f"{sample_data}/sf0.001"
    with losing_shuffles(spark):
        recovered_rows = to_sorted_tuples(query(spark, sf_dir))
    assert recovered_rows and recovered_rows == to_sorted_tuples(query(spark, sf_dir))
