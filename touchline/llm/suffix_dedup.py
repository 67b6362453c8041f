"""Find and remove long duplicate substrings using a bucketed suffix array.

1. Split texts into segments, which are runs of suffixes sharing an anchor (see `suffix_array`).
   Shuffle only their digests, and filter out segments whose anchor is unique in the corpus.
2. Deduplicate segments, so a passage with a million copies costs the same as one with two.
3. Fetch the bytes of the remaining segments and partition them by anchor. Sort each bucket into an
   enhanced suffix array and scan it for maximal repeats.
4. Handle skewed buckets, such as that of a very common line, recursively: instead of scanning them,
   search their segments as a separate small corpus with longer anchors. Once the anchor reaches the
   minimum repeat length, each bucket has a single segment, so bucket sizes are always bounded.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from touchline.functions.columns import aliased_columns
from touchline.llm.batches import map_rows, with_computed_columns
from touchline.llm.suffix_array import (
    Segment,
    common_prefix_length,
    find_maximal_repeats,
    iter_segment_bounds,
)
from touchline.llm.words import unique_column_name, text_digest
from touchline.operators.joins import null_safe_join, union_by_name
from touchline.scratch import ScratchSpace, materialize

# Anchor length at each recursion level, as a fraction of the minimum repeat length.
ANCHOR_LENGTH_RATIOS = (0.25, 0.9, 1.0)

# The first half of a segment's id is the digest of its anchor.
BUCKET_EXPR = "xxhash64(substring(segment_id, 1, 8))"

# The first pass extends a group by up to this many bytes; each later pass multiplies the limit by this factor.
EXTENSION_FACTOR = 32

IS_WORD_BYTE = np.array([not bytes([value]).isspace() for value in range(256)])
WORD_DIGEST_BYTES = 8

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

REMOVAL_SCHEMA = "text string, kept_bytes binary, n_bytes long, removed array<struct<start:int,end:int>>"
PASSAGE_SCHEMA = f"{REMOVAL_SCHEMA}, passages array<struct<start:int,end:int>>"

# Encodes a text's bytes as the fixed-width symbols to search.
EncodeFn = Callable[[bytes], bytes]


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    max_bucket: int = 2048,
    min_words: int | None = None,
    cut_words: bool = True,
) -> DataFrame:
    """Remove every repeated substring of at least `min_length` UTF-8 bytes from `text`.

    All occurrences are removed, including the first, within and across documents. Repeats are detected
    on the input and never span document boundaries. Adds `n_bytes` (input size), `removed` (maximal byte
    ranges) and `kept_bytes` (the exact remaining bytes). `text` holds those bytes minus any partial characters.

    With `min_words`, repeated sequences of at least that many words are also removed, regardless of byte
    length or the ASCII whitespace between words. This requires a second search over word digests.
    If `cut_words` is false, only `min_length` controls removal and these sequences are reported instead:
    `passages` holds the maximal input byte ranges they cover, whether removed or not.

    A null text has zero bytes and stays null. Each row is a separate document regardless of id, so duplicate
    rows count as repeats. Other columns pass through unless they share a name with an added column.
    """
    join_key = unique_column_name(docs, "text_id")
    search_configs = {unique_column_name(docs, "spans"): (min_length, 1, bytes)}
    if min_words:
        search_configs[unique_column_name(docs, "word_spans")] = (
            min_words,
            WORD_DIGEST_BYTES,
            _encode_word_digests,
        )
    annotated_docs = docs.withColumn(join_key, text_digest(F.col("text")))
    for spans_col, (min_symbols, width, encode) in search_configs.items():
        repeat_spans = _find_repeat_spans(
            _build_corpus(docs), min_symbols, width, encode, max_bucket
        )
        annotated_docs = annotated_docs.join(
            repeat_spans.toDF(join_key, spans_col), join_key, "left"
        )
    remove_fn, schema = (
        (_remove_spans, REMOVAL_SCHEMA)
        if cut_words
        else (_remove_spans_with_passages, PASSAGE_SCHEMA)
    )
    return with_computed_columns(
        annotated_docs.drop(join_key), ["text", *search_configs], remove_fn, schema
    ).drop(*search_configs)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 400, max_bucket: int = 2048
) -> DataFrame:
    """Return (group_id, length, doc_id, start) for every occurrence of each maximal repeat.

    A group's occurrences share the same `length` bytes and cannot all be extended on either side. A
    substring of a repeat that also occurs elsewhere forms its own group. Together the groups cover exactly
    what `remove_repeats` removes, but a repeat made up of overlapping, more frequent repeats may be
    omitted. Rows are handled as in `remove_repeats`, and other columns are ignored.
    """
    with _open_repeat_search(
        docs.sparkSession, min_length, max_bucket, listing=True
    ) as search:
        occurrences = search.scratch.keep(
            search.run(_build_corpus(docs), ANCHOR_LENGTH_RATIOS).distinct()
        )
        merged = search.scratch.keep(
            null_safe_join(
                occurrences.drop("length"),
                _merge_group_chains(occurrences),
                ["group_id"],
                "inner",
            )
        )
        groups = materialize(
            _deduplicate_groups(
                _extend_groups(
                    merged, _build_corpus(docs), EXTENSION_FACTOR, search.scratch
                )
            )
        )
    id_mapping = docs.select("doc_id", text_digest(F.col("text")).alias("text_id"))
    return id_mapping.join(groups, "text_id").select(
        F.lower(F.hex("group_id")).alias("group_id"), "length", "doc_id", "start"
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds every occurrence of every repeat if `listing` is set, otherwise only the ranges they cover."""

    min_length: int
    max_bucket: int
    listing: bool
    scratch: ScratchSpace
    width: int

    def run(
        self,
        corpus: DataFrame,
        anchor_ratios: Sequence[float],
        encode: EncodeFn = bytes,
    ) -> DataFrame:
        """Search `corpus` (text_id, data, copies) and return (text_id, start, length, group_id) in encoded bytes."""
        min_symbols = self.min_length // self.width
        corpus = corpus.filter(F.length("data") >= min_symbols)
        anchor_length = max(round(anchor_ratios[0] * min_symbols), 1) * self.width
        runs = self._runs_with_shared_anchors(corpus, anchor_length, encode)
        segments = self._distinct_segments(runs, corpus, encode)
        matches = self._scan(segments.filter("NOT crowded"))
        skewed_segments = segments.filter("crowded").select(
            F.col("segment_id").alias("text_id"), "data", "copies"
        )
        if not skewed_segments.isEmpty():
            matches = union_by_name(
                matches,
                self.run(skewed_segments, anchor_ratios[1:]).withColumnRenamed(
                    "text_id", "segment_id"
                ),
            )

        # Each segment in a run starts one symbol after the previous segment's last suffix.
        stride = F.col("size") - self.min_length + self.width
        occurrences = null_safe_join(runs, matches, ["segment_id"], "inner").withColumn(
            "stride", stride
        )
        if self.listing:
            occurrences = occurrences.withColumn(
                "first",
                F.expr("explode(sequence(first, first + (n - 1) * stride, stride))"),
            )
        else:
            occurrences = occurrences.withColumn(
                "length", F.expr("length + (n - 1) * stride")
            )
        return occurrences.select(
            "text_id", *aliased_columns(start="first + start"), "length", "group_id"
        )

    def _runs_with_shared_anchors(
        self, corpus: DataFrame, anchor_length: int, encode: EncodeFn
    ) -> DataFrame:
        """Return one row per run of `n` identical segments with a non-unique anchor; `n` > 1 in periodic text."""
        min_length, width = self.min_length, self.width

        def iter_segment_runs(rows):
            for text_id, text, copies in rows:
                data = encode(text)
                bounds = iter_segment_bounds(data, min_length, anchor_length, width)
                segments = (
                    (data[start:end], start, anchor_start)
                    for start, end, anchor_start in bounds
                )
                for content, run in groupby(segments, key=itemgetter(0)):
                    _, run_start, anchor_start = next(run)
                    run_length = 1 + sum(1 for _ in run)
                    segment_id = xxh3_64_digest(
                        data[anchor_start : anchor_start + anchor_length]
                    ) + xxh3_64_digest(content)
                    yield text_id, segment_id, run_start, len(
                        content
                    ), anchor_start - run_start, run_length, run_length * copies

        schema = "text_id binary, segment_id binary, first int, size int, anchor int, n int, copies long"
        materialized_runs = self.scratch.keep(
            map_rows(corpus, iter_segment_runs, schema)
        )
        runs = materialized_runs.withColumn("bucket", F.expr(BUCKET_EXPR))
        shared_buckets = (
            runs.groupBy("bucket")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
        )
        return self.scratch.supersede(
            materialized_runs,
            null_safe_join(runs, shared_buckets, ["bucket"], "left_semi"),
        )

    def _distinct_segments(
        self, runs: DataFrame, corpus: DataFrame, encode: EncodeFn
    ) -> DataFrame:
        """Deduplicate segments, fetch their bytes and flag those in oversized buckets as `crowded`."""

        def extract_segments(rows):
            for text, segment_requests in rows:
                data = encode(text)
                for start, size, *metadata in map(dict.values, segment_requests):
                    yield data[start : start + size], *metadata

        unique_segments = runs.groupBy("bucket", "segment_id").agg(
            *aliased_columns(
                copies="sum(copies)", place="min(struct(text_id, first, size, anchor))"
            )
        )
        skewed_buckets = (
            unique_segments.groupBy("bucket")
            .agg(*aliased_columns(crowd="count(place)"))
            .filter(f"crowd > {self.max_bucket}")
        )
        request_expr = "struct(place.first, place.size, segment_id, place.anchor, copies, crowd IS NOT NULL AS crowded)"
        requests = null_safe_join(unique_segments, skewed_buckets, ["bucket"]).groupBy(
            "place.text_id"
        )
        requests = requests.agg(
            *aliased_columns(wanted=f"sort_array(collect_list({request_expr}))")
        )
        source_texts = (
            corpus.dropDuplicates(["text_id"])
            .join(requests, "text_id")
            .select("data", "wanted")
        )
        schema = (
            "data binary, segment_id binary, anchor int, copies long, crowded boolean"
        )
        return self.scratch.keep(map_rows(source_texts, extract_segments, schema))

    def _scan(self, segments: DataFrame) -> DataFrame:
        min_length = self.min_length
        iter_matches = _iter_occurrences if self.listing else _iter_covered_ranges

        def scan_partition(rows):
            for _, bucket in groupby(rows, key=itemgetter(0)):
                yield from iter_matches(
                    [Segment(*row[1:]) for row in bucket], min_length
                )

        buckets = segments.select(
            *aliased_columns(bucket=BUCKET_EXPR), *Segment._fields
        ).repartition("bucket")
        schema = "segment_id binary, start int, length int, group_id binary"
        return map_rows(buckets.sortWithinPartitions("bucket"), scan_partition, schema)


@contextmanager
def _open_repeat_search(
    spark: SparkSession, min_length: int, max_bucket: int, listing: bool, width: int = 1
) -> Iterator[_RepeatSearch]:
    """Yield a search with eager shuffle file cleanup, which is safe because every step is materialized."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with ScratchSpace(spark, "repeats") as scratch:
            yield _RepeatSearch(min_length, max_bucket, listing, scratch, width)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)


def _build_corpus(docs: DataFrame) -> DataFrame:
    return docs.select(
        text_digest(F.col("text")).alias("text_id"),
        *aliased_columns(data="binary(text)", copies="1L"),
    )


def _encode_word_digests(data: bytes) -> bytes:
    """Encode a text as a sequence of fixed-width word digests."""
    return b"".join(map(xxh3_64_digest, data.split()))


def _find_repeat_spans(
    corpus: DataFrame, min_symbols: int, width: int, encode: EncodeFn, max_bucket: int
) -> DataFrame:
    """Return (text_id, spans) for each text with repeats, as byte ranges of its encoded data."""
    with _open_repeat_search(
        corpus.sparkSession, min_symbols * width, max_bucket, listing=False, width=width
    ) as search:
        matches_by_text = search.run(corpus, ANCHOR_LENGTH_RATIOS, encode).groupBy(
            "text_id"
        )
        return materialize(
            matches_by_text.agg(
                *aliased_columns(spans="collect_set(array(start, start + length))")
            )
        )


def _iter_occurrences(bucket: Sequence[Segment], min_length: int) -> Iterator[tuple]:
    data_by_segment = {segment.segment_id: segment.data for segment in bucket}
    for suffixes, repeats in find_maximal_repeats(bucket, min_length):
        for length, start_index, end_index in repeats:
            segment_id, start = suffixes[start_index]
            group_id = xxh3_128_digest(
                data_by_segment[segment_id][start : start + length]
            )
            yield from (
                (*suffix, length, group_id)
                for suffix in set(suffixes[start_index:end_index])
            )


def _iter_covered_ranges(bucket: Sequence[Segment], min_length: int) -> Iterator[tuple]:
    """Yield the range that repeats cover in each segment. It is contiguous because they all contain the anchor."""
    ranges = {}
    for suffixes, repeats in find_maximal_repeats(bucket, min_length):
        max_lengths = [0] * len(suffixes)
        for length, start_index, end_index in reversed(repeats):
            max_lengths[start_index:end_index] = [length] * (end_index - start_index)
        for (segment_id, start), length in zip(suffixes, max_lengths, strict=True):
            if length:
                low, high = ranges.get(segment_id, (start, start))
                ranges[segment_id] = min(low, start), max(high, start + length)
    return (
        (segment_id, low, high - low, None)
        for segment_id, (low, high) in ranges.items()
    )


def _merge_group_chains(occurrences: DataFrame) -> DataFrame:
    """Merge each chain of overlapping groups, returning its first `group_id` and combined `length`.

    A repeat that spans several segments is matched once in each of their buckets. These matches
    overlap, and their occurrences have the same offsets relative to the first occurrence.
    """
    first_occurrences = occurrences.groupBy("group_id").agg(
        *aliased_columns(head="min(struct(text_id, start))")
    )
    by_group = null_safe_join(
        occurrences, first_occurrences, ["group_id"], "inner"
    ).groupBy("group_id", "length", "head.text_id", "head.start")
    groups = by_group.agg(
        *aliased_columns(pattern="bit_xor(xxhash64(text_id, start - head.start))")
    )
    window = Window.partitionBy("text_id", "pattern").orderBy("start", "group_id")
    previous_max_end = F.max(F.expr("start + length")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = groups.withColumn("breaks", F.col("start") > previous_max_end).withColumn(
        "chain", F.count_if("breaks").over(window)
    )
    agg_exprs = aliased_columns(
        group_id="min(struct(start, group_id)).group_id",
        length="max(start + length) - min(start)",
    )
    return (
        chains.groupBy("text_id", "pattern", "chain")
        .agg(*agg_exprs)
        .select("group_id", "length")
    )


def _extend_groups(
    occurrences: DataFrame, corpus: DataFrame, max_extension: int, scratch: ScratchSpace
) -> DataFrame:
    """Extend each group in both directions while all its occurrences match.

    Chains break where a repeat contains a more frequent passage. The common prefix of all contexts equals
    that of their lexicographic min and max, so a group never has to be collected in a single task.
    """

    def extract_contexts(rows):
        for data, context_requests in rows:
            for group_id, start, end in map(dict.values, context_requests):
                yield group_id, data[max(start - max_extension, 0) : start][::-1], data[
                    end : end + max_extension
                ]

    def compute_extensions(rows):
        return (
            (group_id, common_prefix_length(*before), common_prefix_length(*after))
            for group_id, before, after in rows
        )

    requests = occurrences.groupBy("text_id").agg(
        *aliased_columns(wanted="collect_list(struct(group_id, start, start + length))")
    )
    source_texts = (
        corpus.dropDuplicates(["text_id"])
        .join(requests, "text_id")
        .select("data", "wanted")
    )
    contexts = map_rows(
        source_texts, extract_contexts, "group_id binary, before binary, after binary"
    ).groupBy("group_id")
    context_bounds = contexts.agg(
        *(F.array(F.min(side), F.max(side)).alias(side) for side in ("before", "after"))
    )
    extensions = map_rows(
        context_bounds, compute_extensions, "group_id binary, before int, after int"
    )
    extended_cols = aliased_columns(
        start="start - before",
        length="before + length + after",
        gain="greatest(before, after)",
    )
    extended = scratch.keep(
        null_safe_join(occurrences, extensions, ["group_id"], "inner").select(
            "group_id", "text_id", *extended_cols
        )
    )
    finished, pending = (
        extended.filter(f"gain {comparison} {max_extension}").drop("gain")
        for comparison in ("<", "=")
    )
    return (
        finished
        if pending.isEmpty()
        else union_by_name(
            finished,
            _extend_groups(pending, corpus, max_extension * EXTENSION_FACTOR, scratch),
        )
    )


def _deduplicate_groups(occurrences: DataFrame) -> DataFrame:
    """Deduplicate groups that were extended to the same repeat, keeping the lowest `group_id`."""
    first_occurrences = occurrences.groupBy("group_id", "length").agg(
        *aliased_columns(head="min(struct(text_id, start))")
    )
    canonical_groups = first_occurrences.groupBy("head", "length").agg(
        *aliased_columns(group_id="min(group_id)")
    )
    return null_safe_join(
        occurrences, canonical_groups.select("group_id"), ["group_id"], "left_semi"
    )


def _word_spans_to_byte_spans(
    data: bytes, word_spans: Iterable[list[int]]
) -> Iterator[list[int]]:
    """Map each digest span to the byte range of the words whose digests it fully contains."""
    word_mask = IS_WORD_BYTE[np.frombuffer(data, np.uint8)]
    word_bounds = np.flatnonzero(
        np.diff(word_mask, prepend=False, append=False)
    ).reshape(-1, 2)
    for start, end in word_spans:
        first_word = ceil(start / WORD_DIGEST_BYTES)
        last_word = end // WORD_DIGEST_BYTES - 1
        if first_word <= last_word:
            yield [word_bounds.item(first_word, 0), word_bounds.item(last_word, 1)]


def _merge_spans(spans: Iterable[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: str | None,
    spans: Iterable[list[int]] | None,
    word_spans: Iterable[list[int]] | None = None,
) -> tuple:
    data = (text or "").encode()
    if word_spans:
        spans = [*(spans or ()), *_word_spans_to_byte_spans(data, word_spans)]
    if not spans:
        return text, data, len(data), []
    removed_spans = _merge_spans(spans)
    offsets = [0, *(offset for span in removed_spans for offset in span), len(data)]
    retained_parts = [
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]
    return (
        "".join(part.decode(errors="ignore") for part in retained_parts),
        b"".join(retained_parts),
        len(data),
        removed_spans,
    )


def _remove_spans_with_passages(
    text: str | None,
    spans: Iterable[list[int]] | None,
    word_spans: Iterable[list[int]] | None = None,
) -> tuple:
    passages = (
        _merge_spans(_word_spans_to_byte_spans(text.encode(), word_spans))
        if word_spans
        else []
    )
    return *_remove_spans(text, spans), passages
