"""The log-bilinear model of Mnih and Hinton (2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

Context token embeddings are multiplied by position-specific matrices and summed into a predicted embedding. A token's
score is the dot product of its output embedding with that prediction, plus its unigram log-probability. A two-level
hierarchical softmax (class, then token) with ``branching`` children per node keeps exact normalisation cheap.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from docktide.llm.ragged import Ragged, lengths_to_bounds, concat_ranges

_TILE_SIZE = 32
_SCORE_BATCH_SIZE = 1 << 15
_TILES_IN_CACHE = 32


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters. The vocabulary size is ``branching`` squared and the context window is ``context`` tokens."""

    branching: int = 128
    dimensions: int = 16
    context: int = 3
    noise_samples: int = 8
    batch_tokens: int = 8192
    learning_rate: float = 0.1
    seed: int = 42

    @property
    def symbols(self) -> int:
        return self.branching**2


@dataclass
class Network:
    """Model parameters: a flat ``weights`` vector and the fixed ``log_prior`` of each softmax node's children.

    Node 0 predicts the class, and node ``1 + c`` predicts the token within class ``c``.
    """

    settings: NetworkSettings
    log_prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, frequencies: np.ndarray, settings: NetworkSettings) -> Self:
        """Initialise a network close to the unigram model, given the ``frequencies`` of the lowest token ids."""
        freqs_by_class = (
            np.pad(frequencies, (0, settings.symbols - len(frequencies))).reshape(
                -1, settings.branching
            )
            + 1e-12
        )
        freqs_by_node = np.vstack([freqs_by_class.sum(axis=1), freqs_by_class])
        log_prior = np.log(freqs_by_node / freqs_by_node.sum(axis=1, keepdims=True))
        n_weights = sum(rows * columns for rows, columns in _weight_shapes(settings))
        weights = np.random.default_rng(settings.seed).normal(0, 0.05, n_weights)
        return cls(settings, log_prior.astype(np.float32), weights.astype(np.float32))

    def contexts(self, texts: Ragged) -> np.ndarray:
        """Return the context window of each token, using an extra padding id before the start of a text."""
        positions = np.arange(len(texts.values)) - np.repeat(
            texts.starts, texts.lengths
        )
        distances = range(1, self.settings.context + 1)
        return np.stack(
            [
                np.where(
                    positions >= d, np.roll(texts.values, d), self.settings.symbols
                )
                for d in distances
            ],
            1,
        )

    def log_probabilities(
        self, contexts: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the exactly normalised natural log-probability of each token given its context.

        Training keeps the scores close to log-probabilities, so the softmax needs no max subtraction to avoid overflow.
        """
        output_embeddings = (
            self._parts(self.weights)[2].reshape(*self.log_prior.shape, -1).copy()
        )
        output_embeddings[:, :, -1] += self.log_prior
        log_probs = np.empty(len(token_ids))
        for batch_start in range(0, len(token_ids), _SCORE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _SCORE_BATCH_SIZE)
            tiles = _SoftmaxTiles.of(token_ids[batch], self.settings.branching)
            predicted = tiles.tiled(self._predict(contexts[batch])[1]).transpose(
                0, 2, 1
            )
            target_log_probs = np.empty(tiles.children.shape, np.float32)
            for block_start in range(0, len(tiles.nodes), _TILES_IN_CACHE):
                block = slice(block_start, block_start + _TILES_IN_CACHE)
                scores = output_embeddings[tiles.nodes[block]] @ predicted[block]
                target_log_probs[block] = np.take_along_axis(
                    scores, tiles.children[block, None], 1
                )[:, 0]
                target_log_probs[block] -= np.log(
                    np.ones(scores.shape[1], np.float32) @ np.exp(scores, out=scores)
                )
            log_probs[batch] = tiles.summed(target_log_probs)
        return log_probs

    def nce_gradient(
        self, contexts: np.ndarray, token_ids: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Compute the NCE loss gradient, contrasting each target with ``noise_samples`` draws from the prior.

        The noise distribution is the prior itself, so a target's logit is its bilinear score minus log(noise_samples).
        """
        settings = self.settings
        gradient = np.zeros_like(self.weights)
        _, position_weights, output_embeddings = self._parts(self.weights)
        grad_inputs, grad_positions, grad_outputs = self._parts(gradient)
        tiles = _SoftmaxTiles.of(token_ids, settings.branching)
        context_embeddings, predicted = self._predict(contexts)
        predicted = tiles.tiled(predicted)
        target_rows = tiles.nodes[:, None] * settings.branching + tiles.children
        noise_rows = self._draw_noise(tiles.nodes, rng)
        target_embeddings = output_embeddings.take(target_rows, 0)
        noise_embeddings = output_embeddings.take(noise_rows, 0)

        log_samples = math.log(settings.noise_samples)
        target_error = (
            _sigmoid(
                np.einsum("tsd,tsd->ts", predicted, target_embeddings) - log_samples
            )[..., None]
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_embeddings.transpose(0, 2, 1) - log_samples
        )
        _scatter_add_rows(grad_outputs, target_rows, target_error * predicted)
        _scatter_add_rows(
            grad_outputs, noise_rows, noise_error.transpose(0, 2, 1) @ predicted
        )
        grad_predicted = tiles.summed(
            target_error * target_embeddings + noise_error @ noise_embeddings
        )
        grad_predicted[:, -1] = 0
        grad_positions += context_embeddings.T @ grad_predicted
        _scatter_add_rows(grad_inputs, contexts, grad_predicted @ position_weights.T)
        return gradient

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the prediction, whose last component is 1 for the bias."""
        input_embeddings, position_weights, _ = self._parts(self.weights)
        context_embeddings = input_embeddings.take(contexts, 0).reshape(
            len(contexts), -1
        )
        predicted = context_embeddings @ position_weights
        predicted[:, -1] = 1
        return context_embeddings, predicted

    def _draw_noise(self, nodes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample output embedding indices from each node's prior. All targets in a tile share the same samples."""
        cdf = np.exp(self.log_prior).cumsum(axis=1, dtype=np.float64)
        cdf = cdf / cdf[:, -1:] + np.arange(len(cdf))[:, None]
        draws = nodes[:, None] + rng.random(
            (len(nodes), self.settings.noise_samples), np.float32
        )
        return np.searchsorted(cdf.ravel(), draws, "right")

    def _parts(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into views of the input embeddings, stacked position matrices and output embeddings."""
        shapes = _weight_shapes(self.settings)
        parts = np.split(
            vector, np.cumsum([rows * columns for rows, columns in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes, strict=True)]


class Trainer:
    """Trains a copy of a network with Adagrad."""

    def __init__(self, network: Network, seed: tuple[int, ...]) -> None:
        # An unpickled array has its own copy of its dtype, which makes ``np.add.at`` many times slower.
        self.network = Network(
            network.settings, network.log_prior, network.weights.view(np.float32).copy()
        )
        self.tokens_seen = 0
        self._squares = np.ones_like(network.weights)
        self._random = np.random.default_rng([network.settings.seed, *seed])

    def learn(self, texts: Ragged) -> None:
        """Train for one epoch on the tokens of ``texts``, in shuffled mini-batches."""
        network = self.network
        settings = self.network.settings
        contexts = network.contexts(texts)
        order = self._random.permutation(len(texts.values))
        for batch in np.array_split(order, -(-len(order) // settings.batch_tokens)):
            gradient = network.nce_gradient(
                contexts.take(batch, 0), texts.values[batch], self._random
            )
            self._squares += gradient * gradient
            gradient *= settings.learning_rate
            gradient /= np.sqrt(self._squares)
            network.weights -= gradient
        self.tokens_seen += len(order)


@dataclass(frozen=True)
class _SoftmaxTiles:
    """A batch's class and within-class targets, tiled by softmax node so that each tile needs one matrix product."""

    nodes: np.ndarray
    children: np.ndarray
    seats: np.ndarray

    @classmethod
    def of(cls, token_ids: np.ndarray, branching: int) -> Self:
        classes, members = np.divmod(token_ids, branching)
        nodes = np.concatenate([np.zeros_like(classes), classes + 1]).astype(np.uint16)
        counts = np.bincount(nodes)
        tile_counts = -(-counts // _TILE_SIZE)
        slots = np.empty(len(nodes), np.int64)
        slots[np.argsort(nodes, kind="stable")] = concat_ranges(
            lengths_to_bounds(tile_counts)[:-1] * _TILE_SIZE, counts
        )
        children = np.zeros(tile_counts.sum() * _TILE_SIZE, np.int64)
        children[slots] = np.concatenate([classes, members])
        return cls(
            np.repeat(np.arange(len(tile_counts)), tile_counts),
            children.reshape(-1, _TILE_SIZE),
            slots.reshape(2, -1),
        )

    def tiled(self, vectors: np.ndarray) -> np.ndarray:
        """Copy each token's vector to its two tile slots. Unused slots are zero, so they do not affect gradients."""
        source_rows = np.full(self.children.size, len(vectors))
        source_rows[self.seats] = np.arange(len(vectors))
        return np.vstack([vectors, np.zeros_like(vectors[:1])]).take(
            source_rows.reshape(self.children.shape), 0
        )

    def summed(self, tiles: np.ndarray) -> np.ndarray:
        """Sum the values in each token's two tile slots."""
        flat = tiles.reshape(-1, *tiles.shape[2:])
        return flat.take(self.seats[0], 0) + flat.take(self.seats[1], 0)


def _weight_shapes(settings: NetworkSettings) -> list[tuple[int, int]]:
    row_counts = (
        settings.symbols + 1,
        settings.context * settings.dimensions,
        settings.symbols + settings.branching,
    )
    return [(count, settings.dimensions) for count in row_counts]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, accumulating duplicate indices. ``np.add.at`` is only fast on 1-D arrays."""
    flat_indices = rows[..., None] * matrix.shape[1] + np.arange(matrix.shape[1])
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
