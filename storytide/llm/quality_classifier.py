"""Document quality scoring with a byte-level convolutional network.

Byte inputs need no tokenizer or vocabulary, so one model covers all languages and sees the markup,
casing and repetition typical of low-quality text. The network is trained on a bounded sample of
labelled documents. Inference reads every document in full within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storytide.llm.byte_network import ByteNetwork, sigmoid, train
from storytide.llm.labels import quality_labels
from storytide.llm.ordering import bounded_sample
from storytide.llm.tasks import map_texts
from storytide.llm.texts import Chunks, lengths_to_bounds, flatten_to_bytes
from storytide.operators.relational import first_per_key
from storytide.session import materialize_with_metric

CHUNK_BYTES = 128

# Exceeds the filter width, so every receptive field is fully contained in at least one chunk.
OVERLAP_BYTES = 16

# Sized so that the activations for one batch fit in a CPU core's cache.
CHUNK_BATCH_SIZE = 32


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    chunks_per_example: int = 12,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a model to predict `labels.quality` (0 or 1) from document text, joined on `doc_id`.

    Training uses a hash-based sample of at most `max_examples` labelled documents, each reduced to
    `chunks_per_example` evenly spaced chunks (25 MB in total with the defaults). Duplicate ids
    count as one example, and conflicting labels are averaged. With no labelled documents, the
    model scores every text 0.5.
    """
    labelled = quality_labels(labels).join(docs.select("doc_id").distinct(), "doc_id")
    labelled, num_labelled = materialize_with_metric(labelled, F.count("*"))
    sampled_labels = F.broadcast(
        bounded_sample(labelled, "doc_id", num_labelled, max_examples)
    )
    sampled_chunks = map_texts(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        lambda texts: {"symbols": _sample_chunks_evenly(texts, chunks_per_example)},
        "symbols binary",
        keep=["doc_id", "label"],
    )
    sample = (
        first_per_key(sampled_chunks, ["doc_id"], ["symbols"])
        .toArrow()
        .sort_by("doc_id")
    )
    symbols, _ = flatten_to_bytes(sample["symbols"].combine_chunks())
    examples = symbols.view("<i2").reshape(-1, chunks_per_example, CHUNK_BYTES)
    return train(examples, sample["label"].to_numpy(), steps, seed)


def score_quality(
    docs: DataFrame, model: ByteNetwork, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and `score`, the probability that its quality is 1.

    Null and empty texts are both scored as a single chunk of padding. Long texts are processed in
    batches of chunks without truncation. Duplicate rows are each scored, and empty input returns
    an empty result.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        chunks, weights = _weighted_chunks(texts)
        logits = np.concatenate(
            [model.logits(batch) for batch in chunks.groups(CHUNK_BATCH_SIZE)]
        )
        starts = chunks.bounds[:-1]
        mean_logits = np.add.reduceat(logits * weights, starts) / np.add.reduceat(
            weights, starts
        )
        return {"score": sigmoid(mean_logits)}

    return map_texts(docs, score_batch, "score double", keep)


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving the input columns."""
    aliases = [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]
    scored = score_quality(docs.toDF(*aliases), model, keep=aliases)
    return scored.filter(F.col("score") >= min_score).drop("score").toDF(*docs.columns)


def _weighted_chunks(texts: pa.Array) -> tuple[Chunks, np.ndarray]:
    chunks = Chunks.of(*flatten_to_bytes(texts), CHUNK_BYTES, OVERLAP_BYTES)
    return chunks, np.maximum(chunks.lengths, 1)


def _sample_chunks_evenly(texts: pa.Array, count: int) -> list[bytes]:
    """Sample `count` chunks per text, evenly spaced by cumulative scoring weight."""
    chunks, weights = _weighted_chunks(texts)
    cumulative_weights = lengths_to_bounds(weights)
    bounds = cumulative_weights[chunks.bounds]
    targets = bounds[:-1, None] + np.diff(bounds)[:, None] * (
        2 * np.arange(count) + 1
    ) // (2 * count)
    chunk_indices = np.searchsorted(cumulative_weights, targets, side="right") - 1
    return [chunks.symbols(row).astype("<i2").tobytes() for row in chunk_indices]
