"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2016).

A linear softmax classifier over the mean embedding is trained by stochastic gradient descent. It is
then calibrated by temperature scaling on a holdout set, so that a score estimates the probability of
a correct prediction and low-confidence predictions can be rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import map_rows, with_computed_columns
from touchline.llm.hashed_features import iter_subword_buckets
from touchline.llm.sampling import sample_labelled_docs

UNDETERMINED = "und"

# Each training example is represented by this many subwords, sampled uniformly from the full text.
SUBWORD_SAMPLE_SIZE = 512
CALIBRATION_SHARE = 5
TEMPERATURES = np.geomspace(0.1, 100, 61)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample holds at most `max_examples` rows of `SUBWORD_SAMPLE_SIZE` integers."""

    max_examples: int = 8_000
    bits: int = 17
    dimensions: int = 16
    steps: int = 1_500
    batch_size: int = 64
    subwords_per_step: int = 24
    rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    bits: int
    embeddings: np.ndarray
    softmax: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of the full text and its probability."""
        if not (self.languages and text and any(map(str.isalpha, text))):
            return UNDETERMINED, 0.0
        embedding_sum, n_subwords = 0, 0
        for subwords in iter_subword_buckets(text, self.bits):
            buckets, counts = np.unique(subwords, return_counts=True)
            embedding_sum += counts.astype(np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            n_subwords += len(subwords)
        probabilities = _softmax(
            embedding_sum / n_subwords @ self.softmax / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on a bounded sample of `docs` (doc_id, text, lang), balanced across languages.

    Rows with no language label or no letters are ignored. If no rows remain, the model has no
    languages and always predicts `und`.
    """

    def sample_subwords(rows):
        for key, text, lang in rows:
            rng = np.random.default_rng(key % 2**64)
            blocks = iter_subword_buckets(text, config.bits)
            block_samples = [
                (len(block), rng.choice(block, SUBWORD_SAMPLE_SIZE))
                for block in blocks
                if len(block)
            ]
            if block_samples:
                sizes, samples = map(np.array, zip(*block_samples, strict=True))
                block_indices = rng.choice(
                    len(sizes), SUBWORD_SAMPLE_SIZE, p=sizes / sizes.sum()
                )
                yield key, lang, int(min(sizes.sum(), SUBWORD_SAMPLE_SIZE)), samples[
                    block_indices, np.arange(SUBWORD_SAMPLE_SIZE)
                ].astype(np.int32)

    sample = sample_labelled_docs(
        docs, docs, "lang", config.max_examples, balanced=True
    )
    texts = sample.select(F.xxhash64("text", "label"), "text", "label")
    table = map_rows(
        texts, sample_subwords, "key long, lang string, size int, subwords array<int>"
    ).toArrow()
    table = table.sort_by("key")
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    subwords = (
        table["subwords"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SUBWORD_SAMPLE_SIZE)
    )

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[CALIBRATION_SHARE - 1 :: CALIBRATION_SHARE]
        ] = True
    model = _fit_sgd(
        tuple(languages), subwords[~is_holdout], labels[~is_holdout], config
    )
    return _calibrate_temperature(
        model,
        subwords[is_holdout],
        table["size"].to_numpy()[is_holdout],
        labels[is_holdout],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.9
) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `accepted` (`score >= min_confidence`) to `docs`.

    Only `text` is used, and every row is scored, including duplicates. Text that is null or has no
    letters gets `und` and a score of 0. Ties resolve to the first language in code point order. Other
    columns pass through, unless an added column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_language(text: str | None) -> tuple[str, float, bool]:
        language, score = broadcast_model.value.predict(text)
        return language, score, score >= min_confidence

    return with_computed_columns(
        docs,
        ["text"],
        predict_language,
        "lang_pred string, score double, accepted boolean",
    )


def _fit_sgd(
    languages: tuple[str, ...],
    subwords: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Train with mini-batch SGD, using only a few subwords per text each step so the model also handles short texts."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bits, config.dimensions), np.float32)
    output_weights = rng.normal(0, 0.3, (config.dimensions, len(languages))).astype(
        np.float32
    )
    for learning_rate in np.linspace(
        config.rate, 0, config.steps if languages else 0
    ).tolist():
        batch = rng.integers(len(labels), size=config.batch_size)
        batch_subwords = subwords[
            batch[:, None],
            rng.integers(
                SUBWORD_SAMPLE_SIZE, size=(len(batch), config.subwords_per_step)
            ),
        ]
        mean_embeddings = embeddings.take(batch_subwords, axis=0).mean(axis=1)
        logit_grads = _softmax(mean_embeddings @ output_weights)
        logit_grads[np.arange(len(batch)), labels[batch]] -= 1

        updates = np.repeat(
            -learning_rate / config.subwords_per_step * logit_grads @ output_weights.T,
            batch_subwords.shape[1],
            axis=0,
        )
        flat_indices = batch_subwords.reshape(-1, 1) * config.dimensions + np.arange(
            config.dimensions
        )
        np.add.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        output_weights -= learning_rate / len(batch) * mean_embeddings.T @ logit_grads
    return LanguageModel(languages, config.bits, embeddings, output_weights)


def _calibrate_temperature(
    model: LanguageModel, subwords: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Choose the temperature that minimises log loss on the holdout set.

    The targets are smoothed to allow for one more error than was observed (Platt, 1999), so that a
    small holdout set with no errors does not make the model overconfident.
    """
    if not len(labels):
        return model
    mean_embeddings = [
        model.embeddings[sample[:size]].mean(axis=0)
        for sample, size in zip(subwords, sizes, strict=True)
    ]
    logits = np.array(mean_embeddings, np.float64) @ model.softmax
    smoothing = 1 / (len(labels) + 2)

    def log_loss(temperature: float) -> float:
        log_probs = np.log(_softmax(logits / temperature) + 1e-300)
        return (
            -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
            - smoothing * log_probs.mean()
        )

    return replace(model, temperature=float(min(TEMPERATURES, key=log_loss)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
