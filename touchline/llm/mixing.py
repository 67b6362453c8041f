"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in shuffled order, once per epoch. A document's virtual finish time
is its source's cumulative word count, including that document, divided by the source's target. Sorting
all queues by finish time interleaves the sources, so the target proportions hold for every prefix of
the mix as well as for the whole. The mix is truncated when the word budget is exhausted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import aliased_columns
from touchline.llm.running_totals import with_running_total
from touchline.llm.words import text_or_empty, word_count
from touchline.operators.joins import null_safe_join
from touchline.scratch import ScratchSpace, materialize

DOCUMENT_KEYS = ("doc_id", "source", "text_hash")


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`. All three DataFrames are narrow and contain no document text.

    - `documents`: doc_id, source, text_hash, size in words, and n_rows, the count of input rows with those values.
    - `sources`: source, source_size, target.
    - `schedule`: one row per occurrence of a document in the mix, with its `epoch`, its index among
      duplicate input rows (`repeated_row`), and its word offset in the mix (`position`).
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (words selected) and source for every input row."""
        row_keys = [*DOCUMENT_KEYS, "repeated_row"]
        selected_words = self.schedule.groupBy(*row_keys).agg(
            F.sum("size").alias("taken")
        )
        joined = null_safe_join(
            null_safe_join(
                _explode_duplicate_rows(self.documents), self.sources, ["source"]
            ),
            selected_words,
            row_keys,
        )
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            *aliased_columns(taken="coalesce(taken, 0)"),
            "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the original `docs`, with all columns, once per occurrence in the mix.

        Rows with the same id, source and text are all represented by one of those rows.
        """
        occurrence_counts = self.schedule.groupBy(
            F.struct(*DOCUMENT_KEYS).alias("key")
        ).count()
        return (
            _deduplicate_by_key(docs)
            .join(occurrence_counts, "key")
            .selectExpr("row", "explode(sequence(1, count))")
            .select("row.*")
        )

    def interleave(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `apply` in training order, adding or replacing the `position` column.

        This requires a range sort of the texts, but a training run that stops early still sees the target proportions.
        """
        positions = self.schedule.select(
            F.struct(*DOCUMENT_KEYS).alias("key"), "position"
        )
        return (
            _deduplicate_by_key(docs.drop("position"))
            .join(positions, "key")
            .select("row.*", "position")
            .orderBy("position")
        )


def count_document_words(docs: DataFrame) -> DataFrame:
    """Count the words in `docs` (doc_id, source, text) once and materialize the result as `MixResult.documents`."""
    sizes = docs.withColumns(
        {"text_hash": F.xxhash64("text"), "size": word_count(text_or_empty())}
    )
    return materialize(
        sizes.groupBy(*DOCUMENT_KEYS, "size").agg(F.count("*").alias("n_rows"))
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = documents.select("source", F.lit(1).alias("one")).distinct()
    weight = F.get(F.lit(list(weights)), (F.col("before") % len(weights)).cast("int"))
    with ScratchSpace(documents.sparkSession, "weights") as scratch:
        ranked = with_running_total(
            sources, "one", [F.asc_nulls_last("source")], scratch
        )
        return materialize(ranked.select("source", weight.alias("weight")))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixResult:
    """Mix word-counted `documents` by `weights` (source, weight), up to `budget_share` times their total words.

    Each target is capped at `max_epochs` times its source's size, and the excess is redistributed to the
    other sources by weight. Documents are never split: the mix never exceeds the budget, and each source
    ends within one document of its target. The result is deterministic for a given input and seed.

    A null source is treated like any other, and sources without a positive weight are excluded. Null and
    empty texts have no words and are never selected. Duplicate rows count as separate documents, null ids
    are allowed, and ties in finish time are broken by source. Empty input produces an empty mix.
    """
    source_sizes = documents.groupBy("source").agg(
        *aliased_columns(source_size="sum(size * n_rows)")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*aliased_columns(weight="double(max(weight))"))
    )
    with ScratchSpace(documents.sparkSession, "mix") as scratch:
        sources = scratch.keep(
            null_safe_join(source_sizes, positive_weights, ["source"]).fillna(
                {"weight": 0.0}
            )
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = materialize(_with_targets(sources, budget, max_epochs))

        shuffled = _explode_duplicate_rows(documents).filter("size > 0")
        shuffled = shuffled.withColumn(
            "draw", F.xxhash64(*DOCUMENT_KEYS, "repeated_row", F.lit(seed))
        )
        queues = with_running_total(
            shuffled,
            "size",
            ["draw", "doc_id", "repeated_row"],
            scratch,
            within=["source"],
        )
        finish_times = _with_finish_times(
            null_safe_join(queues, sources, ["source"], "inner"), max_epochs
        )

        interleaved = with_running_total(
            finish_times, "size", ["finish", "source", "queued"], scratch
        )
        schedule = interleaved.filter(
            F.col("before") + F.col("size") <= budget
        ).withColumnRenamed("before", "position")
        return MixResult(
            documents, sources, materialize(schedule.drop("finish", "queued"))
        )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        *aliased_columns(
            key="struct(doc_id, source, xxhash64(text) AS text_hash)", row="struct(*)"
        )
    )
    return keyed_docs.dropDuplicates(["key"])


def _explode_duplicate_rows(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        *DOCUMENT_KEYS, "size", "explode(sequence(1, n_rows)) AS repeated_row"
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level, previous_level = 0.0, -1.0
    while level > previous_level:
        is_capped = capacity <= weight * level
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        previous_level = level
        level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
    return sources.select(
        "source", "source_size", F.least(capacity, weight * level).alias("target")
    )


def _with_finish_times(queues: DataFrame, max_epochs: int) -> DataFrame:
    """Compute the virtual finish time per document and epoch. Each queue ends with the document that reaches its target."""
    return (
        queues.withColumn("epoch", F.explode(F.lit(list(range(max_epochs)))))
        .withColumn("queued", F.expr("epoch * source_size + before"))
        .filter("queued < target")
        .select(
            *DOCUMENT_KEYS,
            "repeated_row",
            "size",
            "epoch",
            "queued",
            *aliased_columns(finish="(queued + size) / target")
        )
    )
