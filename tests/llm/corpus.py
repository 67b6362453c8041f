"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from touchline.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghilmnoprstué"
) -> str:
    """Generate random words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a null id, a duplicate row, and a shared id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "One"),
        (904, "no break spaces 😀 İǅ \x00"),
        (905, generate_random_text(905, 60_000)),
        (None, generate_random_text(906, 90)),
        (907, generate_random_text(907, 90)),
        (907, generate_random_text(907, 90)),
        (908, generate_random_text(908, 70)),
        (908, generate_random_text(909, 70)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_small_df(spark, rows, schema).coalesce(3)


def reference_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum id in each row's connected component, where `has_edge(i, j)` defines adjacency."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
