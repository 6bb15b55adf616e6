"""A log-bilinear language model in NumPy, trained with noise-contrastive estimation (NCE).

Context token embeddings are multiplied by position-specific matrices and summed into a predicted
vector. A token's logit is the dot product of its output vector and the predicted vector, plus a
bias and its log frequency (Mnih and Teh, 2012). Training only discriminates target tokens from
noise samples. Scoring normalises exactly with a class-based softmax, first over token classes and
then within one class, which takes about ``2 * sqrt(vocabulary size)`` logits per token.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lanewatch.llm.arrays import find_equal_runs

# Reserved IDs for out-of-vocabulary tokens and the end-of-text token.
OTHER, END = 0, 1

_TOKENS_PER_NOISE_DRAW = 32
_TOKENS_PER_MATMUL = 2048
_SCORING_BATCH_TOKENS = 2**18


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings."""

    vocabulary: int = 8192
    dimensions: int = 16
    context: int = 2
    noise_samples: int = 8
    batch: int = 4096
    rate: float = 0.2


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = row_indices.reshape(-1, 1) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())


def _log_softmax_at(
    predicted: np.ndarray, outputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    log_probs = np.empty(len(targets))
    for start in range(0, len(targets), _TOKENS_PER_MATMUL):
        chunk = slice(start, start + _TOKENS_PER_MATMUL)
        logits = outputs @ predicted[chunk].T
        logits -= logits.max(axis=0)
        target_logits = logits[targets[chunk], np.arange(logits.shape[1])]
        log_probs[chunk] = target_logits - np.log(
            np.exp(logits, out=logits).sum(axis=0)
        )
    return log_probs


class LogBilinear:
    """A log-bilinear model over token IDs whose ``frequencies`` sum to 1.

    All parameter matrices are views of ``weights``. Methods take a flat array of token IDs in which
    every text is terminated by ``END``.
    """

    def __init__(
        self,
        frequencies: np.ndarray,
        hyperparams: Hyperparameters,
        weights: np.ndarray | None = None,
    ) -> None:
        self.frequencies = frequencies
        self.design = hyperparams
        self.size = len(frequencies)
        self.class_size = math.ceil(math.sqrt(self.size))
        n_classes = math.ceil(self.size / self.class_size)
        embedding_dim = hyperparams.dimensions
        self._shapes = [
            (self.size, embedding_dim),
            (hyperparams.context * embedding_dim, embedding_dim),
            (self.size + n_classes, embedding_dim + 1),
        ]
        self.weights = (self._initial() if weights is None else weights).astype(
            np.float32
        )
        self.embeddings, self.mixing, self.outputs = self._tables(self.weights)

    def _tables(self, flat_params: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            flat_params, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _initial(self) -> np.ndarray:
        flat_params = np.random.default_rng(0).normal(
            0, 0.1, sum(map(math.prod, self._shapes))
        )
        _, mixing, outputs = self._tables(flat_params)
        mixing[:] = np.tile(np.eye(self.design.dimensions), (self.design.context, 1))
        outputs[:, -1] = 0
        return flat_params

    def _contexts(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the IDs before each position, nearest first, padded with ``END`` at text starts."""
        columns = [token_ids.take(positions - 1, mode="wrap")]
        for lag in range(2, self.design.context + 1):
            lagged_ids = token_ids.take(positions - lag, mode="wrap")
            columns.append(np.where(columns[-1] == END, END, lagged_ids))
        return np.stack(columns, axis=1).astype(np.int64)

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated context embeddings and predicted vectors with a bias column of 1s."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        return inputs, np.hstack(
            [inputs @ self.mixing, np.ones((len(inputs), 1), np.float32)]
        )

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient (ascent direction) of the NCE objective over tokens and classes."""
        gradient = np.zeros_like(self.weights)
        grad_embeddings, grad_mixing, grad_outputs = self._tables(gradient)
        inputs, predicted = self._predict(contexts)
        predicted_by_draw = predicted.reshape(len(noise), _TOKENS_PER_NOISE_DRAW, -1)
        log_noise_ratio = math.log(self.design.noise_samples)
        class_ids = [self.size + ids // self.class_size for ids in (targets, noise)]
        grad_predicted = np.zeros_like(predicted)
        for target_ids, noise_ids in ((targets, noise), class_ids):
            target_vectors, noise_vectors = (
                self.outputs.take(ids, axis=0) for ids in (target_ids, noise_ids)
            )
            target_error = _sigmoid(
                log_noise_ratio - np.einsum("ij,ij->i", predicted, target_vectors)
            )[:, None]
            noise_error = _sigmoid(
                predicted_by_draw @ noise_vectors.mT - log_noise_ratio
            )
            grad_predicted += target_error * target_vectors - (
                noise_error @ noise_vectors
            ).reshape(grad_predicted.shape)
            _scatter_add_rows(grad_outputs, target_ids, target_error * predicted)
            _scatter_add_rows(
                grad_outputs, noise_ids, -(noise_error.mT @ predicted_by_draw)
            )
        grad_mixing += inputs.T @ grad_predicted[:, :-1]
        _scatter_add_rows(
            grad_embeddings, contexts, grad_predicted[:, :-1] @ self.mixing.T
        )
        return gradient

    def fit(self, token_ids: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled AdaGrad epoch, sampling noise from the unigram distribution."""
        order = rng.permutation(np.arange(len(token_ids), dtype=np.int32))
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        squared_grad_sum = np.ones_like(self.weights)
        for start in range(0, len(order), self.design.batch):
            positions = order[start : start + self.design.batch]
            n_draws = math.ceil(len(positions) / _TOKENS_PER_NOISE_DRAW)
            positions = np.resize(positions, n_draws * _TOKENS_PER_NOISE_DRAW)
            noise = np.searchsorted(
                noise_cdf, rng.random((n_draws, self.design.noise_samples))
            )
            targets = token_ids[positions].astype(np.int64)
            gradient = self._gradient(
                self._contexts(token_ids, positions), targets, noise
            )
            squared_grad_sum += gradient * gradient
            self.weights += self.design.rate * gradient / np.sqrt(squared_grad_sum)

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token given its context."""
        n_batches = math.ceil(len(token_ids) / _SCORING_BATCH_TOKENS)
        batches = np.array_split(np.arange(len(token_ids)), n_batches)
        return np.concatenate(
            [self._normalised(token_ids, positions) for positions in batches]
        )

    def _normalised(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        _, predicted = self._predict(self._contexts(token_ids, positions))
        class_frequencies = np.add.reduceat(
            self.frequencies, np.arange(0, self.size, self.class_size)
        )
        outputs = self.outputs.copy()
        outputs[:, -1] += np.log(np.append(self.frequencies, class_frequencies))
        token_outputs = outputs[: self.size]
        class_outputs = outputs[self.size :]

        class_ids, within_class_ids = np.divmod(token_ids[positions], self.class_size)
        log_probs = _log_softmax_at(predicted, class_outputs, class_ids)
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        for start, count in zip(*find_equal_runs(class_ids[order])):
            rows = order[start : start + count]
            class_start = class_ids[rows[0]] * self.class_size
            member_outputs = token_outputs[class_start : class_start + self.class_size]
            log_probs[rows] += _log_softmax_at(
                predicted.take(rows, axis=0), member_outputs, within_class_ids[rows]
            )
        return log_probs
