"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), compared exactly in tiles.

Two fingerprints at Hamming distance r have popcounts that differ by at most r. The same bound holds
for the summed popcount differences of their parts. Distinct fingerprints are therefore tiled by
their per-part popcounts, tile pairs whose popcounts differ by more than the radius are pruned, and
all others are compared bitwise. There are no false negatives. The number of parts grows with the
number of fingerprints, which limits the work per fingerprint to a few tiles.
"""

from collections.abc import Iterator
from itertools import batched, islice, repeat
from math import pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.functions.columns import aliased_columns
from touchline.llm.batches import Batches, map_batches, map_rows
from touchline.llm.links import find_spanning_links, with_component_ids
from touchline.llm.words import text_or_empty
from touchline.operators.joins import null_safe_join
from touchline.scratch import ScratchSpace, materialize

SEED = 42
SHINGLE_BATCH_SIZE = (1 << 16) - 1
ROW_BATCH_SIZE = 64
MAX_PARTS = 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer: the bits set in over half of the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for batch in batched(hashes, SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(np.array(batch, np.uint64).view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of `docs` (doc_id, text).

    Fingerprints are connected if they differ in at most `radius` bits. `component_id` is the minimum
    doc_id in the connected component, and is null only if all its ids are null. `fingerprint` has 16
    hex digits. Null and empty texts have fingerprint zero and are matched like any other. Duplicate
    rows are preserved. Other columns are ignored.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint")
    return _cluster_by_fingerprint(docs, shingle_words, radius, tile_size).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Keep exactly one row with the minimum doc_id per `find_simhash_groups` group, preserving all columns."""
    candidates = _cluster_by_fingerprint(docs, shingle_words, radius, tile_size).filter(
        "doc_id <=> component_id"
    )
    keys_to_keep = candidates.groupBy("component", "doc_id").agg(
        *aliased_columns(key="array(doc_id, min(text_hash))")
    )
    keyed_docs = docs.select(
        *aliased_columns(key="array(doc_id, xxhash64(text))", row="struct(*)")
    )
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "left_semi")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return spanning edges (one, other) connecting all distinct `bits` values within Hamming distance `radius`."""
    distinct_bits = scratch.keep(fingerprints.select("bits").distinct())
    n_parts = _choose_num_parts(distinct_bits.count(), tile_size)
    masks = (
        sum(1 << bit for bit in range(part, 64, n_parts)) for part in range(n_parts)
    )
    popcounts = (
        F.bit_count(F.col("bits").bitwiseAND(np.uint64(mask).view(np.int64).item()))
        for mask in masks
    )
    with_popcounts = distinct_bits.withColumn("counts", F.array(*popcounts))

    # Hash-partition fingerprints with the same popcounts into enough tiles to meet the target tile size.
    tile_counts = with_popcounts.groupBy("counts").agg(
        *aliased_columns(n_tiles=f"ceil(count(*) / {tile_size})")
    )
    tiles = scratch.keep(
        null_safe_join(with_popcounts, tile_counts, ["counts"], "inner")
        .groupBy(
            F.struct(
                "counts", F.expr("pmod(xxhash64(bits), n_tiles)").alias("share")
            ).alias("tile")
        )
        .agg(F.collect_list("bits").alias("members"))
    )
    offsets = tiles.select(
        "tile",
        F.explode(F.lit(list(_enumerate_offsets(n_parts, radius)))).alias("difference"),
    )
    tile_pairs = (
        offsets.select(
            *aliased_columns(
                left_tile="tile",
                counts="zip_with(tile.counts, difference, (n, d) -> n + d)",
            )
        )
        .join(
            tiles.select(*aliased_columns(right_tile="tile", counts="tile.counts")),
            "counts",
        )
        .filter("left_tile <= right_tile")
    )
    for side in ("left", "right"):
        tile_pairs = tile_pairs.join(tiles.toDF(f"{side}_tile", side), f"{side}_tile")

    def compare_tile_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for left, right in zip(*batch.columns, strict=True):
                src, dst = _compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                if len(src):
                    yield pa.record_batch([src, dst], ["one", "other"])

    return map_batches(
        tile_pairs.select("left", "right"), compare_tile_pairs, "one long, other long"
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
    )

    def compute_fingerprints(rows):
        return (
            (doc_id, text_hash, fingerprint(text, shingle_words))
            for doc_id, text_hash, text in rows
        )

    fingerprints = materialize(
        map_rows(texts, compute_fingerprints, "doc_id long, text_hash long, bits long")
    )
    with ScratchSpace(docs.sparkSession, "simhash") as scratch:
        edges = find_hamming_edges(fingerprints, radius, tile_size, scratch)
        return with_component_ids(fingerprints, "doc_id", "bits", edges)


def _choose_num_parts(n_fingerprints: int, tile_size: int) -> int:
    """Return the fewest parts for which a random fingerprint shares its popcounts with about `tile_size` others."""
    candidates = (
        n
        for n in range(1, MAX_PARTS)
        if n_fingerprints <= tile_size * sqrt(pi * 64 / n) ** n
    )
    return next(candidates, MAX_PARTS)


def _enumerate_offsets(n_parts: int, radius: int) -> Iterator[list[int]]:
    """Yield all integer vectors of length `n_parts` whose L1 norm is at most `radius`."""
    if not n_parts:
        yield []
        return
    for first in range(-radius, radius + 1):
        yield from (
            [first, *rest]
            for rest in _enumerate_offsets(n_parts - 1, radius - abs(first))
        )


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    adjacency = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), ROW_BATCH_SIZE):
        rows = slice(start, start + ROW_BATCH_SIZE)
        adjacency[rows] = (
            np.bitwise_count((left[rows, None] ^ right).view(np.uint64)) <= radius
        )
    return find_spanning_links(left, right, adjacency)
