"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result
is written to Parquet and read back, so executor loss never recomputes an earlier stage. All stages
except the last preserve their input columns. For the handling of nulls, duplicate rows and empty
tables, see the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import queries
from touchline.llm.packing import pack_best_fit
from touchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.suffix_dedup import remove_repeats
from touchline.scratch import ScratchSpace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or rejected by rules learned from the labels."""
    rules = learn_quality_rules(docs, queries.read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_select_text_and_row_struct(docs), rules)
        .filter("kept")
        .select("row.*")
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest doc_id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars` for modified documents, and drop any that become empty."""
    has_removals = F.size("removed") > 0
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    # Duplicate passages longer than 50 words are removed even if they fall below the byte threshold.
    deduped = remove_repeats(
        _select_text_and_row_struct(docs),
        queries.MIN_REPEAT_BYTES,
        min_words=queries.MIN_REPEAT_WORDS,
    )
    remaining = deduped.filter(~has_removals | (F.col("text") != ""))
    return remaining.select(
        F.when(has_removals, updated_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero, one or two times."""
    return queries.build_default_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack, returning (doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset) per chunk."""
    chunks = queries.chunk_with_defaults(docs).withColumn("ids_crc32", F.crc32("ids"))
    return pack_best_fit(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        docs = scratch.keep(
            first_stage(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in middle_stages:
            docs = scratch.supersede(docs, stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so columns added by an operator cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))
