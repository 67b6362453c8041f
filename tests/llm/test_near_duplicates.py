import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    documents,
    reference_component_ids,
    edge_case_documents,
    generate_random_text,
)
from tests.support import to_sorted_tuples
from touchline.llm.embedding_dedup import ForestConfig, group_similar_embeddings
from touchline.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_groups,
)
from touchline.llm.words import WORD_PATTERN
from touchline.scratch import ScratchSpace

VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_simhash_groups_match_all_pairs_reference(spark):
    base_text = generate_random_text(1, 900)
    rows = [
        (n, f"{base_text} {generate_random_text(n, n % 9)}") for n in range(10, 40)
    ] + edge_case_documents()
    rows += [
        (1, "Two Words"),
        (2, "two\twords "),
        (3, "É a b c"),
        (4, "é a b c"),
        (None, base_text),
    ]
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    docs = documents(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("bits", "key", "row")}
    )

    expected = zip(
        ids, (f"{bits:016x}" for bits in fingerprints), components, strict=True
    )
    assert Counter(to_sorted_tuples(find_simhash_groups(docs))) == Counter(expected)
    # The two unrelated texts that share doc_id 908 form separate groups.
    deduped = to_sorted_tuples(drop_near_duplicates(docs), "doc_id", "row")
    assert Counter(deduped) == Counter(
        (doc_id, "mine") for doc_id in [*set(components), 908]
    )


def test_small_tiles_preserve_connectivity_of_chains_and_dense_clusters(spark):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for parent in [*range(240), *[5] * 120]:
        fingerprints.append(
            fingerprints[parent]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
        )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with ScratchSpace(spark, "test") as scratch:
        edges = set(
            to_sorted_tuples(
                find_hamming_edges(
                    documents(spark, list(zip(signed)), "bits long"), 2, 2, scratch
                )
            )
        )

    def has_edge(i: int, j: int) -> bool:
        pair = signed[i], signed[j]
        return signed[i] == signed[j] or pair in edges or pair[::-1] in edges

    def is_within_radius(i: int, j: int) -> bool:
        return (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2

    assert reference_component_ids(signed, has_edge) == reference_component_ids(
        signed, is_within_radius
    )


def test_forest_has_high_recall_and_no_false_positives(spark):
    """Cover pairs close to the similarity threshold and a near-duplicate cluster larger than one tile."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(400, 24))
    dense_cluster = centres[0] + 0.05 * rng.normal(size=(150, 24))
    vectors = np.vstack(
        [
            centres,
            centres + 0.36 * rng.normal(size=centres.shape),
            dense_cluster,
            centres[:20],
        ]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    true_degrees = adjacency.sum(axis=1) - 1
    true_groups = np.array(
        reference_component_ids(list(range(len(vectors))), lambda i, j: adjacency[i, j])
    )

    vectors_df = documents(
        spark,
        [(n, vector, 1) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    result = np.array(
        to_sorted_tuples(
            group_similar_embeddings(
                vectors_df, 0.93, ForestConfig(leaf_size=32, tile_size=64)
            )
        )
    )
    assert (result[:, 1] <= true_degrees).all() and (result[800:950, 1] >= 150).all()
    assert result[1:400, 1].sum() >= 0.97 * true_degrees[1:400].sum() > 200
    assert (true_groups[result[:, 2]] == true_groups).all() and (
        result[:, 2] == true_groups
    ).mean() >= 0.98


def test_edge_case_vectors_are_singletons_and_valid_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [3e38, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e-40, -0.0], 1),
        (2, [1e-40, -0.0], 1),
    ]
    vectors_df = documents(spark, rows, VECTOR_SCHEMA).withColumn(
        "point", F.lit("mine")
    )
    expected_grouped = [
        (None, 3, 1, False),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert (
        to_sorted_tuples(group_similar_embeddings(vectors_df, 0.93))
        == expected_grouped + expected_singletons
    )


def test_empty_embeddings_table_returns_no_groups(spark):
    assert group_similar_embeddings(documents(spark, [], VECTOR_SCHEMA), 0.93).isEmpty()
