"""Queries that run the operators with their production settings, as functions of (spark, data_dir).

`data_dir` holds these Parquet tables, each as `<name>.parquet`: documents (doc_id, text, lang,
source, n_chars), labels (doc_id, quality, toxic), pages (page_id, url, html) and embeddings (vec_id,
embedding, label).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.embedding_dedup import group_similar_embeddings
from touchline.llm.language_id import identify_languages, train_language_model
from touchline.llm.mixing import (
    MixResult,
    assign_round_robin_weights,
    count_document_words,
    mix_sources,
)
from touchline.llm.packing import pack_best_fit
from touchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from touchline.llm.simhash import find_simhash_groups
from touchline.llm.suffix_dedup import remove_repeats
from touchline.llm.tokenizing import tokenize_and_chunk
from touchline.llm.toxicity import score_toxicity, train_toxicity_model
from touchline.llm.warc import read_archives, resolve_revisits, write_archives
from touchline.scratch import materialize, new_scratch_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 51
MIN_COSINE_SIMILARITY = 0.93
TOXICITY_THRESHOLD = 0.7

MIN_REVISIT_BYTES = 1000
# Placeholder, because the pages table has no fetch timestamp.
CAPTURED_AT = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mix(docs: DataFrame) -> MixResult:
    """Mix sources with round-robin weights 5, 2, 1, a budget of 1.5 times the corpus, and at most two epochs."""
    word_counts = count_document_words(docs)
    return mix_sources(
        word_counts,
        assign_round_robin_weights(word_counts, SOURCE_WEIGHT_CYCLE),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def chunk_with_defaults(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into 1024-token chunks, using the tokenizer in `tokenizer_dir` or `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, special_strings=True
    )


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "rejected_by")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document, with its source's size and target."""
    return build_default_mix(read_table(spark, data_dir, "documents")).report()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = chunk_with_defaults(read_table(spark, data_dir, "documents"))
    return pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, SIMHASH_RADIUS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives in the scratch directory, and list their records."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, data_dir, "pages"),
        archive_dir,
        CAPTURED_AT,
        MIN_REVISIT_BYTES,
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_archives(spark, archive_dir).withColumns(payload_cols).drop("payload")
    )
    return resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = score_toxicity(
        docs.select("doc_id", is_held_out.alias("held_out"), "text"), model
    ).drop("text")
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as repeats of 400 bytes or more, with a digest of the rest.

    `n_passage_bytes` and `n_passages` measure the input's repeated passages of over fifty words,
    including those retained because they are below the byte threshold or differ in whitespace.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(
        docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS, cut_words=False
    )
    metric_cols = aliased_columns(
        n_removed="n_bytes - length(kept_bytes)",
        n_spans="bigint(size(removed))",
        kept_sha256="sha2(kept_bytes, 256)",
        n_passage_bytes="aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start)",
        n_passages="bigint(size(passages))",
    )
    return deduplicated.select("doc_id", "n_bytes", *metric_cols)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is kept."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE_SIMILARITY
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
