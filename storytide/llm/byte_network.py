"""A small byte-level convolutional network in NumPy, with backpropagation and a training loop.

A chunk of text is embedded byte by byte, convolved with learned filters and max-pooled. A hidden
layer maps the pooled features to the chunk's logit, and a document's logit is the mean over its
chunks, weighted by byte length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from storytide.llm.texts import PAD

EMBEDDING_SIZE = 8
FILTER_WIDTH = 6
FILTERS = 32
HIDDEN_UNITS = 32

BATCH_DOCUMENTS = 32
BATCH_CHUNKS = 4
LEARNING_RATE = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """The weights of the network, or the gradients of a loss with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialise random weights with a zeroed output layer, so that every logit is 0."""
        fan_in = FILTER_WIDTH * EMBEDDING_SIZE
        weights = (
            rng.normal(0, 0.5, (PAD + 1, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.full(FILTERS, -1.0),
            rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution feature maps, with shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        window_view = np.lib.stride_tricks.sliding_window_view(
            embedded, len(self.filters), axis=1
        )
        windows = (
            window_view[:, ::EMBEDDING_SIZE]
            .swapaxes(0, 1)
            .reshape(-1, len(self.filters))
        )
        return (windows @ self.filters).reshape(-1, len(chunks), FILTERS)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(0, pooled @ self.hidden + self.hidden_bias)

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the logit for each row of `chunks`."""
        pooled = self._responses(chunks).max(axis=0) + self.filter_bias
        return self._activations(pooled) @ self.output + self.output_bias

    def gradients(
        self, examples: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> ByteNetwork:
        """Compute weighted cross-entropy gradients. `examples` is (documents, chunks, bytes)."""
        num_docs, chunks_per_doc, chunk_size = examples.shape
        chunks = examples.reshape(-1, chunk_size)
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = (
            np.take_along_axis(feature_maps, max_positions[None], axis=0)[0]
            + self.filter_bias
        )
        activations = self._activations(pooled)
        logits = (activations @ self.output).reshape(num_docs, -1).mean(
            axis=1
        ) + self.output_bias

        errors = sample_weights * (sigmoid(logits) - labels) / chunks_per_doc
        grad_logits = np.repeat(errors, chunks_per_doc).astype(pooled.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        # Max pooling propagates the gradient only to the bytes in each filter's argmax window.
        rows = np.arange(len(chunks))[:, None, None]
        window_symbols = chunks[
            rows, max_positions[:, :, None] + np.arange(FILTER_WIDTH)
        ]
        tap_offsets = np.arange(FILTER_WIDTH) * FILTERS + np.arange(FILTERS)[:, None]
        flat_indices = (
            window_symbols.astype(np.int64) * tap_offsets.size + tap_offsets
        ).ravel()
        grad_sums = np.bincount(
            flat_indices,
            np.repeat(grad_pooled, FILTER_WIDTH),
            (PAD + 1) * tap_offsets.size,
        )
        grad_by_symbol = grad_sums.reshape(PAD + 1, FILTER_WIDTH, FILTERS).astype(
            pooled.dtype
        )
        filters = self.filters.reshape(FILTER_WIDTH, EMBEDDING_SIZE, FILTERS)
        return ByteNetwork(
            embedding=np.einsum("swf,wef->se", grad_by_symbol, filters),
            filters=np.einsum("swf,se->wef", grad_by_symbol, self.embedding).reshape(
                -1, FILTERS
            ),
            filter_bias=grad_pooled.sum(axis=0),
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ activations,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train(
    examples: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on labels between 0 and 1.

    Both classes are sampled equally often and then reweighted to their true proportions, so the
    minority class is seen in every step and the probabilities stay calibrated.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if len(labels) == 0:
        return network
    _, classes, class_counts = np.unique(
        labels >= 0.5, return_inverse=True, return_counts=True
    )
    sample_probs = 1 / (len(class_counts) * class_counts[classes])
    sample_weights = 1 / (sample_probs * len(labels) * BATCH_DOCUMENTS)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    batches = rng.choice(len(labels), (steps, BATCH_DOCUMENTS), p=sample_probs)
    for step, batch in enumerate(batches, start=1):
        chunk_indices = rng.integers(
            examples.shape[1], size=(BATCH_DOCUMENTS, BATCH_CHUNKS)
        )
        grads = network.gradients(
            examples[batch[:, None], chunk_indices],
            labels[batch],
            sample_weights[batch],
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * first_moment / (1 - 0.9**step) / denominator
    return network
