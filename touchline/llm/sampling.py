"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.words import text_or_empty

MAX_CLASSES = 10_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, balanced: bool
) -> DataFrame:
    """Return a deterministic sample (text, label) of at most `max_rows` labelled documents.

    Sampling uses only the labels table, so only the sampled texts are shuffled. If `balanced`, all
    classes get the same number of rows, limited by their size. Null labels and null ids are ignored,
    null texts are treated as empty, and the result is deduplicated on (text, label).
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    class_counts = valid_labels.groupBy("label").count()
    n_classes, total = class_counts.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    if n_classes > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} different values")

    # Scale `draw` so that about `n` rows fall below `n`: per class if balanced, otherwise overall.
    with_counts = (
        valid_labels.join(F.broadcast(class_counts), "label")
        if balanced
        else valid_labels.withColumn("count", F.lit(total))
    )
    sampled = (
        with_counts.select(
            "doc_id",
            "label",
            *aliased_columns(
                draw="shiftrightunsigned(xxhash64(doc_id), 11) / pow(2, 53) * count"
            ),
        )
        .filter(F.col("draw") <= max_rows)
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
        .distinct()
    )
