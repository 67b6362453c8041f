"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a short latent factor vector, and each pair of terms in a text adds
the dot product of their factors to the score. This captures interactions that a linear model cannot,
such as an insult and a group name scoring higher together than they do separately.

Feature values use saturating term frequency (Robertson and Zaragoza, 2009). They are not normalized
by document length, so a single abusive passage still counts in a long document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import map_rows, with_computed_columns
from touchline.llm.hashed_features import count_terms
from touchline.llm.sampling import sample_labelled_docs
from touchline.scratch import ScratchSpace

# A term's feature value is 1 for a single occurrence and approaches this limit as its frequency grows.
MAX_FEATURE_VALUE = 3
TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` and `max_terms` bound the sample held in memory."""

    max_examples: int = 8_000
    max_terms: int = 8_000_000
    bits: int = 22
    rank: int = 4
    min_support: int = 3
    steps: int = 300
    batch_size: int = 64
    weight_rate: float = 3.0
    weight_penalty: float = 3e-4
    factor_rate: float = 0.1
    factor_penalty: float = 2e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A trained model. `slots` maps a term's hash bucket to its column in `weights` and `factors`; column 0 is all zeros."""

    bits: int
    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, text: str) -> float:
        terms, feature_values = _extract_features(text, self.bits)
        feature_indices = self.slots.take(terms)
        feature_indices, feature_values = (
            feature_indices[feature_indices > 0],
            feature_values[feature_indices > 0],
        )
        scaled_factors = self.factors.take(feature_indices, axis=1) * feature_values
        interactions = (
            np.square(scaled_factors.sum(axis=1)).sum()
            - np.square(scaled_factors).sum()
        ) / 2
        linear_score = (self.weights.take(feature_indices) * feature_values).sum()
        return float(
            _sigmoid(
                self.bias
                + linear_score
                + interactions * _interaction_scale(np.square(feature_values).sum())
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on a bounded sample of the `docs` (doc_id, text) labelled 0 or 1 in `labels`.

    Both classes are weighted equally. If no documents are labelled, every text scores 0.5.
    """
    examples, toxic_indices, clean_indices = _collect_training_examples(
        sample_labelled_docs(docs, labels, label_col, training.max_examples, True),
        training,
    )
    toxic_doc_freq, clean_doc_freq = (
        _count_document_frequencies(examples["terms"], indices, training.bits)
        for indices in (toxic_indices, clean_indices)
    )
    in_vocab = toxic_doc_freq + clean_doc_freq >= training.min_support
    slots = np.cumsum(in_vocab, dtype=np.int32) * in_vocab
    term_confidence = _compute_term_confidence(
        toxic_doc_freq[in_vocab],
        clean_doc_freq[in_vocab],
        usual=(len(toxic_indices) + 1) / (len(examples) + 2),
    )
    return FactorizationMachine(
        training.bits,
        slots,
        *_fit(
            examples, (toxic_indices, clean_indices), slots, term_confidence, training
        ),
    )


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity `score` between 0 and 1, computed solely from each row's full `text`.

    Every row is scored, including duplicates. A null text is scored as an empty string. An existing
    `score` column is replaced, and other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        ["text"],
        lambda text: (broadcast_model.value.probability(text or ""),),
        "score double",
    )


def _extract_features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    terms, counts = count_terms(text, bits)
    return terms, MAX_FEATURE_VALUE * counts / (counts + MAX_FEATURE_VALUE - 1)


def _collect_training_examples(
    sample: DataFrame, training: TrainingConfig
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Collect the sample as a (draw, toxic, terms, strengths) table, with its toxic and clean row indices.

    The indices are sorted by the hash in `draw`. The sample is truncated in that order to fit `max_terms`.
    """

    def featurize(rows):
        return (
            (row_hash, toxic, *_extract_features(text, training.bits))
            for row_hash, toxic, text in rows
        )

    texts = sample.select(
        F.xxhash64("text", "label"), F.col("label").cast("int") == 1, "text"
    )
    schema = "draw long, toxic boolean, terms array<int>, strengths array<float>"
    with ScratchSpace(sample.sparkSession, "toxicity") as scratch:
        examples = scratch.keep(map_rows(texts, featurize, schema))
        sizes = (
            examples.select("draw", F.size("terms").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        excess_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > training.max_terms
        ]
        if len(excess_hashes):
            examples = examples.filter(F.col("draw") < int(excess_hashes[0]))
        table = examples.toArrow().combine_chunks()
    sorted_indices = np.argsort(table["draw"].to_numpy())
    is_toxic = table["toxic"].to_numpy()[sorted_indices]
    return table, sorted_indices[is_toxic], sorted_indices[~is_toxic]


def _count_document_frequencies(
    terms: pa.ChunkedArray, row_indices: np.ndarray, bits: int
) -> np.ndarray:
    """Return the document frequency of each hash bucket across the rows in `row_indices`."""
    doc_freq = np.zeros(1 << bits, np.int32)
    for start in range(0, len(row_indices), TEXT_BATCH_SIZE):
        batch_terms = terms.take(
            row_indices[start : start + TEXT_BATCH_SIZE]
        ).combine_chunks()
        np.add.at(doc_freq, batch_terms.flatten().to_numpy(), np.int32(1))
    return doc_freq


def _fit(
    examples: pa.Table,
    indices_by_class: Sequence[np.ndarray],
    slots: np.ndarray,
    term_confidence: np.ndarray,
    training: TrainingConfig,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize log loss with AdaGrad, shrinking the parameters of uninformative terms to zero."""
    rng = np.random.default_rng(training.seed)
    n_features = int(slots.max()) + 1
    bias = _AdaGradParameters(np.zeros((1, 1)), training.weight_rate, 0.0)
    weights = _AdaGradParameters(
        np.zeros((1, n_features)),
        training.weight_rate * np.append(0, term_confidence),
        training.weight_penalty,
    )
    factors = _AdaGradParameters(
        rng.normal(0, 0.1, (training.rank, n_features)),
        training.factor_rate,
        training.factor_penalty,
    )
    indices_by_class = [indices for indices in indices_by_class if len(indices)]
    labels = examples["toxic"].to_numpy()

    for _ in range(training.steps if indices_by_class else 0):
        batch = np.concatenate(
            [
                rng.choice(indices, training.batch_size // 2)
                for indices in indices_by_class
            ]
        )
        row_indices, feature_indices, feature_values = _build_sparse_features(
            examples.take(batch), slots
        )
        scale = _interaction_scale(
            np.bincount(row_indices, np.square(feature_values), len(batch))
        )
        scaled_factors = factors.values.take(feature_indices, axis=1) * feature_values
        factor_sums = _sum_by(row_indices, scaled_factors, len(batch))
        interactions = np.square(factor_sums).sum(axis=0) - np.bincount(
            row_indices, np.square(scaled_factors).sum(axis=0), len(batch)
        )
        linear_scores = _sum_by(
            row_indices,
            weights.values.take(feature_indices, axis=1) * feature_values,
            len(batch),
        )
        errors = (
            _sigmoid(bias.values + linear_scores + interactions * scale / 2)
            - labels[batch]
        ) / len(batch)

        bias.step(errors.sum(keepdims=True))
        weights.step(
            _sum_by(
                feature_indices,
                errors.take(row_indices, axis=1) * feature_values,
                n_features,
            )
        )
        interaction_gradients = (
            factor_sums.take(row_indices, axis=1) - scaled_factors
        ) * feature_values
        factors.step(
            _sum_by(
                feature_indices,
                (errors * scale).take(row_indices, axis=1) * interaction_gradients,
                n_features,
            )
        )
    return bias.values.item(), weights.values[0], factors.values


class _AdaGradParameters:
    """A parameter matrix with one column per term, updated by AdaGrad with a group lasso penalty on column norms."""

    def __init__(
        self, values: np.ndarray, learning_rate: float | np.ndarray, penalty: float
    ):
        self.values = values
        self._rate = learning_rate
        self._penalty = penalty
        self._squares = np.full(values.shape[1], 1e-4)

    def step(self, gradient: np.ndarray) -> None:
        self._squares += np.square(gradient).sum(axis=0)
        learning_rates = self._rate / np.sqrt(self._squares)
        self.values -= learning_rates * gradient
        norms = np.sqrt(np.square(self.values).sum(axis=0)) + 1e-12
        self.values *= np.maximum(0, 1 - learning_rates * self._penalty / norms)


def _compute_term_confidence(
    toxic_doc_freq: np.ndarray, clean_doc_freq: np.ndarray, usual: float
) -> np.ndarray:
    """Return the confidence, from 0 to 1, that each term's toxicity rate exceeds the base rate `usual`.

    This scales the term's learning rate. A few words can make a long text toxic, and with a uniform
    rate its thousands of other words would also gain weight, causing the model to overfit.
    """
    doc_freq = np.maximum(toxic_doc_freq + clean_doc_freq, 1)
    lift = np.maximum(toxic_doc_freq / doc_freq - usual, 0) / (1 - usual)
    return 0.01 + (lift * doc_freq / (doc_freq + 10 * usual / (1 - usual) + 2)) ** 3


def _build_sparse_features(
    examples: pa.Table, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return in-vocabulary features in COO format: row indices, feature indices and values."""
    terms, feature_values = (
        examples[name].combine_chunks() for name in ("terms", "strengths")
    )
    feature_indices = slots.take(terms.flatten().to_numpy())
    in_vocab = feature_indices > 0
    return (
        terms.value_parent_indices().to_numpy()[in_vocab],
        feature_indices[in_vocab],
        feature_values.flatten().to_numpy()[in_vocab],
    )


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, n_groups) for row in values])


def _interaction_scale(squared_norm: float | np.ndarray) -> np.ndarray:
    """Return a damping factor for pairwise interactions, which grow quadratically and would dominate long texts."""
    return 1 / np.maximum(squared_norm / 32, 1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
