"""The toxicity model: word and character features, sliding windows, and training.

Each word is represented by a word embedding, the mean embedding of its character n-grams, and a
log-count ratio for each, computed from the training labels (Wang and Manning, 2012). The ratios
make the model effective with only a few dozen labels. They are dropped out for some examples so
that the embeddings learn the task independently. Labels are per document, so a document's logit is
the maximum over its windows, minus a length penalty because more windows give more chances of a
false positive.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from placemill.llm.gru import Adam, Weights, forward, init_weights, sigmoid
from placemill.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD = re.compile(r"\w+")
_NGRAM_LENGTHS = range(4, 7)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words and n-grams are hashed to features, and features share embeddings. Feature 0 is padding.
_FEATURE_BITS = 21
_EMBEDDING_ROWS = 1 << 17

_WINDOWS_PER_BATCH = 256
_MAX_COUNT = 6
_PRIOR_COUNT = 4.0

# Cap the length penalty so that a toxic passage is still detected in an arbitrarily long text.
_MAX_LENGTH_PENALTY = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for windowing, the network and gradient descent.

    Windows of `window` words start every `stride` words. For each text, a training step scores the
    `hardest` windows with the highest cached logits, plus as many sampled from the whole text.
    `without_counts` is the fraction of examples whose log-count ratios are dropped out; 1 disables
    the ratios entirely. `without_embeddings` is a separate fraction that gets only the ratios.
    """

    window: int = 64
    stride: int = 48
    embedding: int = 6
    hidden: int = 12
    steps: int = 300
    batch: int = 32
    hardest: int = 8
    rate: float = 0.02
    embedding_rate: float = 0.6
    without_counts: float = 0.25
    without_embeddings: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap")


class TokenizedTexts:
    """Texts encoded as indices into a shared vocabulary, with that vocabulary's hashed features."""

    def __init__(self, texts: Sequence[str | None]) -> None:
        tokens_by_text = [_WORD.findall((text or "").lower()) for text in texts]
        self.counts = np.array([len(tokens) for tokens in tokens_by_text], np.int64)
        flat_tokens = np.fromiter(
            chain.from_iterable(tokens_by_text), object, self.counts.sum()
        )
        self.positions, vocabulary = pd.factorize(flat_tokens)
        self.vocabulary = vocabulary
        hashes = (xxh3_64_intdigest(word.encode()) for word in vocabulary)
        self.features = _feature_indices(
            np.fromiter(hashes, np.uint64, len(vocabulary))
        )
        self.lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        self.first_gram = np.cumsum(self.lengths) - self.lengths
        self.grams = self._grams(vocabulary)

    def windows(self, config: TrainingConfig) -> tuple[np.ndarray, np.ndarray]:
        """Return windows as columns of vocabulary indices padded with -1, and their text indices."""
        overflow = np.maximum(self.counts - config.window, 0)
        window_counts = np.where(self.counts > 0, 1 - (-overflow // config.stride), 0)
        text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        ends = np.cumsum(self.counts)[text_idx]
        starts = ends - self.counts[text_idx] + _ranks(window_counts) * config.stride
        token_idx = starts + np.arange(config.window)[:, None]
        return (
            np.where(
                token_idx < ends, self.positions[np.minimum(token_idx, ends - 1)], -1
            ),
            text_idx,
        )

    def feature_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct features and their counts, capped to limit the effect of repetition."""
        word_counts = np.bincount(self.positions, minlength=len(self.features))
        features = np.concatenate([self.features, self.grams.ravel()])
        counts = np.concatenate(
            [
                word_counts,
                np.tile(np.repeat(word_counts, self.lengths), len(self.grams)),
            ]
        )
        codes, distinct = pd.factorize(features)
        return distinct, np.minimum(np.bincount(codes, counts), _MAX_COUNT) * (
            distinct > 0
        )

    def _grams(self, vocabulary: np.ndarray) -> np.ndarray:
        """Hash each `<word>`'s n-grams, with a row per n-gram length and a column per character."""
        delimited = f"<{'><'.join(vocabulary)}>" + " " * _NGRAM_LENGTHS[-1]
        code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        starts = np.repeat(
            self.first_gram + 2 * np.arange(len(vocabulary)), self.lengths
        )
        char_offsets = _ranks(self.lengths)
        starts = starts + char_offsets
        remaining_chars = np.repeat(self.lengths + 2, self.lengths) - char_offsets
        hashes = np.zeros(len(starts), np.uint64)
        rows = []
        for length in range(1, _NGRAM_LENGTHS.stop):
            hashes = (hashes + code_points[starts + length - 1]) * _ODD_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                rows.append(_feature_indices(hashes) * (remaining_chars >= length))
        return np.stack(rows)


@dataclass
class ToxicityModel:
    """A trained network with a fixed size of about 12 MB, regardless of the training data."""

    training: TrainingConfig
    weights: Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return each text's highest window probability, or 0 for a text without words."""
        tokenized = TokenizedTexts(texts)
        windows, text_idx = tokenized.windows(self.training)
        scores = np.zeros(len(texts))
        if len(text_idx):
            logits = self.logits(self.inputs(tokenized), windows).astype(float)
            np.maximum.at(
                scores, text_idx, _probability(logits, np.bincount(text_idx)[text_idx])
            )
        return scores

    def inputs(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Build the network input vector for each vocabulary word."""
        ngram_embeddings = sum(
            self.embeddings.take(row % _EMBEDDING_ROWS, axis=0)
            for row in tokenized.grams
        )
        columns = (
            self.embeddings[tokenized.features % _EMBEDDING_ROWS],
            np.add.reduceat(ngram_embeddings, tokenized.first_gram)
            / tokenized.lengths[:, None],
            self.ratios(tokenized),
        )
        return np.column_stack(columns).astype(np.float32)

    def ratios(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return each word's log-count ratio and the maximum ratio among its n-grams."""
        max_ngram_ratios = np.maximum.reduceat(
            self.evidence[tokenized.grams].max(axis=0), tokenized.first_gram
        )
        return np.column_stack([self.evidence[tokenized.features], max_ngram_ratios])

    def logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batch_bounds = range(_WINDOWS_PER_BATCH, windows.shape[1], _WINDOWS_PER_BATCH)
        batches = np.split(windows, batch_bounds, axis=1)
        return np.concatenate(
            [forward(self.weights, inputs[b].mT, b >= 0)[0] for b in batches]
        )


def train(
    texts: Sequence[str], labels: Sequence[int], config: TrainingConfig
) -> ToxicityModel:
    """Fit a model on texts labelled 0 or 1, weighting both classes equally.

    Texts without words are ignored. With only one class, the model always predicts that label. With
    no examples, it predicts 0.
    """
    rng = np.random.default_rng(config.seed)
    model = ToxicityModel(
        config,
        init_weights(2 * config.embedding + 2, config.hidden, rng),
        rng.normal(0, 0.01, (_EMBEDDING_ROWS, config.embedding)).astype(np.float32),
        np.zeros(1 << _FEATURE_BITS, np.float32),
    )
    texts_by_class = [
        [
            text
            for text, label in zip(texts, labels)
            if label == class_label and _WORD.search(text)
        ]
        for class_label in (0, 1)
    ]
    if not all(texts_by_class):
        model.weights["output"][:] = 0
        model.weights["output_bias"][:] = 20 if texts_by_class[1] else -20
        return model

    trainer = _Trainer(model, texts_by_class, rng)
    pools = [
        [trainer.example(text, label) for text in class_texts]
        for label, class_texts in enumerate(texts_by_class)
    ]
    pools *= config.batch // 2
    for step in range(config.steps):
        trainer.step(
            [pool[rng.integers(len(pool))] for pool in pools], step / config.steps
        )
    return model


@dataclass
class _Example:
    """All windows of a labelled text, with two `ratios` per word and cached `logits` per window."""

    label: int
    windows: list[str]
    ratios: np.ndarray
    logits: np.ndarray


class _Trainer:
    def __init__(
        self,
        model: ToxicityModel,
        texts_by_class: list[list[str]],
        rng: np.random.Generator,
    ) -> None:
        self._model = model
        self._optimiser = Adam(model.weights)
        self._random = rng
        self._counts = np.zeros((2, len(model.evidence)), np.float32)
        for label, texts in enumerate(
            texts_by_class if model.training.without_counts < 1 else ()
        ):
            for text in texts:
                features, counts = TokenizedTexts([text]).feature_counts()
                self._counts[label, features] += counts
        self._totals = self._counts.sum(axis=1, dtype=float)
        model.evidence[:] = _log_ratios(self._counts, self._totals)
        self._largest_move = 1e-12

    def example(self, text: str, label: int) -> _Example:
        """Build an example with leave-one-out ratios, so they resemble those of an unseen text."""
        model = self._model
        tokenized = TokenizedTexts([text])
        features, own_counts = tokenized.feature_counts()
        other_counts = self._counts[:, features]
        saved_ratios = model.evidence[features]
        other_counts[label] -= own_counts
        totals = self._totals - own_counts.sum() * (np.arange(2) == label)
        model.evidence[features] = _log_ratios(other_counts.clip(0), totals.clip(0))
        windows = tokenized.windows(model.training)[0]
        ratios = (model.ratios(tokenized)[windows] * (windows >= 0)[..., None]).astype(
            np.float16
        )
        model.evidence[features] = saved_ratios
        texts = [
            " ".join(tokenized.vocabulary[window[window >= 0]]) for window in windows.T
        ]
        return _Example(
            label, texts, ratios, ratios.sum(axis=2).max(axis=0).astype(np.float32)
        )

    def step(self, examples: list[_Example], progress: float) -> None:
        """Run one gradient descent step on each example's highest-scoring sampled window."""
        model, config = self._model, self._model.training
        samples = [(example, self._draw(example)) for example in examples]
        tokenized = TokenizedTexts(
            [example.windows[i] for example, window_idx in samples for i in window_idx]
        )
        windows = tokenized.windows(config)[0]
        inputs = model.inputs(tokenized)[windows]
        sizes = [len(window_idx) for _, window_idx in samples]
        ratios = np.concatenate(
            [example.ratios[:, window_idx] for example, window_idx in samples], axis=1
        )
        dropout_draws = self._random.random(len(examples)).repeat(sizes)[:, None]
        inputs[..., -2:] = ratios * (dropout_draws >= config.without_counts)
        inputs[..., :-2] *= dropout_draws < max(
            1 - config.without_embeddings, config.without_counts
        )

        starts = np.cumsum(sizes) - sizes
        logits_by_text = np.split(
            forward(model.weights, inputs.mT, windows >= 0)[0], starts[1:]
        )
        for (example, window_idx), logits in zip(samples, logits_by_text):
            example.logits[window_idx] += (logits - example.logits[window_idx]) / 4
        max_idx = starts + [logits.argmax() for logits in logits_by_text]
        inputs = inputs[:, max_idx]
        windows = windows[:, max_idx]
        logits, backward = forward(
            model.weights, inputs.mT, windows >= 0, training=True
        )
        probs = _probability(
            logits, np.array([len(example.windows) for example in examples])
        )
        errors = probs - [example.label for example in examples]
        weight_grads, input_grads = backward(
            (errors / len(examples)).astype(np.float32)
        )

        self._optimiser.step(weight_grads, config.rate * (1 - progress))
        word_grads = np.zeros((len(tokenized.features), inputs.shape[-1]), np.float32)
        np.add.at(word_grads, windows, input_grads.mT)
        self._move_embeddings(
            tokenized, word_grads, config.embedding_rate * (1 - progress)
        )

    def _draw(self, example: _Example) -> np.ndarray:
        top_k = self._model.training.hardest
        random_idx = self._random.integers(len(example.windows), size=top_k)
        return np.union1d(np.argsort(example.logits)[-top_k:], random_idx)

    def _move_embeddings(
        self, tokenized: TokenizedTexts, grads: np.ndarray, learning_rate: float
    ) -> None:
        """Update embeddings with one scale for all rows, keeping updates proportional to gradients."""
        embeddings = self._model.embeddings
        dim = self._model.training.embedding
        active_idx = np.flatnonzero(grads.any(axis=1))
        grads = grads[active_idx, : 2 * dim]
        lengths = tokenized.lengths[active_idx]
        self._largest_move = max(self._largest_move, float(np.linalg.norm(grads)))
        scaled_grads = grads * (learning_rate / self._largest_move)
        ngrams = tokenized.grams[
            :, np.repeat(tokenized.first_gram[active_idx], lengths) + _ranks(lengths)
        ]
        ngram_updates = np.repeat(
            scaled_grads[:, dim:] / lengths[:, None], lengths, axis=0
        )
        features = np.concatenate([tokenized.features[active_idx], *ngrams])
        updates = np.concatenate(
            [scaled_grads[:, :dim], *[ngram_updates] * len(ngrams)]
        )
        codes, rows = pd.factorize(features[features > 0] % _EMBEDDING_ROWS)
        embeddings[rows] -= np.column_stack(
            [np.bincount(codes, column) for column in updates[features > 0].T]
        )


def _probability(logits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    return sigmoid(logits - np.minimum(np.log(window_counts) / 2, _MAX_LENGTH_PENALTY))


def _log_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each feature's toxic-to-clean log-count ratio, smoothed towards 0 if it is rare."""
    prior = _PRIOR_COUNT * (totals + 1) / (totals + 1).sum()
    clean, toxic = np.log1p(counts / prior[:, None])
    return toxic - clean


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)


def _ranks(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
