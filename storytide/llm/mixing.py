"""Interleave sources so that any contiguous range of the mix stays close to the target weights.

Each source's documents are shuffled and concatenated once per epoch, then split into fixed-size
blocks. Slot n of the mix is assigned to the source whose cumulative weight interval contains the
fractional part of n times the golden ratio. With this low-discrepancy sequence, the error in a
source's slot count over any range grows with the logarithm of the range length, compared with the
square root for random sampling. A source's r-th slot is then filled with its r-th block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storytide.llm.ordering import with_position, with_shuffled_position
from storytide.llm.tasks import quote_columns
from storytide.llm.texts import WORD_PATTERN
from storytide.operators.relational import union_all
from storytide.session import create_local_dataframe, materialize, ship_package

# The fractional part of the golden ratio in 64-bit fixed point, so large slot numbers map exactly.
GOLDEN_RATIO_STEP = 0x9E3779B97F4A7C15

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixResult:
    """The read order of a mix and its per-document sampling statistics.

    `pieces` has one row for each part of a document in a block: the block's `slot`, the piece's
    `offset` in the block, `doc_id`, `source`, `epoch`, and its `start` and `length` in the document,
    in words. Sort by slot and offset to read the mix. `documents` has `doc_id`, `source`, `size`,
    `source_size`, the source's `target` and the number of words `taken`, including repeats.
    """

    pieces: DataFrame
    documents: DataFrame


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_epochs: int
) -> list[float]:
    """Allocate the total size by weight, capping each source at `max_epochs` times its size.

    The excess from capped sources is redistributed to the others in proportion to their weights.
    """
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    budget = Fraction(sum(sizes))
    remaining_weight = sum(shares.values())
    targets = [0.0] * len(sizes)
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            budget * shares[source] / remaining_weight, max_epochs * sizes[source]
        )
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def build_source_schedule(
    spark: SparkSession, block_counts: Sequence[int]
) -> DataFrame:
    """Assign a unique `slot` to each zero-based `block` of each source, identified by `number`.

    Exhausted sources are skipped, so the last few slot numbers have gaps. The first 2n points of
    the golden ratio sequence are spaced less than 1 / n apart, so 2n slots suffice for n blocks.
    """
    ship_package(spark)
    total_blocks = sum(block_counts)
    num_slots = 2 * sum(block_counts)
    source_ids = np.flatnonzero(block_counts).astype(np.int32)
    offsets = list(accumulate(block_counts, initial=0))
    boundaries = np.array(
        [(offsets[i] << 64) // total_blocks for i in source_ids], np.uint64
    )
    quotas = np.array(block_counts, np.int64)

    def assign_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["id"].to_numpy().view(np.uint64) * np.uint64(
                GOLDEN_RATIO_STEP
            )
            assigned = source_ids[np.searchsorted(boundaries, points, side="right") - 1]
            yield pa.record_batch(
                {"slot": batch["id"], "number": assigned, "quota": quotas[assigned]}
            )

    slots = spark.range(num_slots).mapInArrow(
        assign_sources, "slot bigint, number int, quota bigint"
    )
    ranked = with_position(
        slots, ["number"], F.col("slot"), num_slots.bit_length(), F.lit(1)
    )
    return ranked.filter("position < quota").selectExpr(
        "number", "position AS block", "slot"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
    max_sources: int = 100_000,
) -> MixResult:
    """Deterministically mix `docs` by `source`, using their total word count as the budget.

    `weights` maps sources to weights, or is a callable that builds that mapping from the sources
    sorted by code point, nulls last. Sources without a positive weight are excluded. Each source
    contributes its target rounded to the nearest word, so one of its documents may be truncated.
    No document is used more than `max_epochs` times. Weights are configuration with one entry per
    source, so exceeding `max_sources` raises ValueError.

    Null is treated as a regular source. Null and empty texts have size 0 and produce no pieces,
    while long texts span multiple blocks. Rows with the same `doc_id` and `source` count as one
    document of their combined size. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    row_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), word_count.alias("size")
    )
    doc_sizes = materialize(
        row_sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    )

    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(max_sources + 1).collect()
    )
    if len(totals) > max_sources:
        raise ValueError(
            f"there are more than {max_sources} sources; raise max_sources"
        )
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in totals]
    sizes = [size for _, size in totals]
    source_weights = weights(names) if callable(weights) else weights
    targets = compute_capped_targets(
        sizes, [source_weights.get(name, 0) for name in names], max_epochs
    )
    quotas = [round(target) for target in targets]
    sources = F.broadcast(
        create_local_dataframe(
            spark,
            zip(range(len(names)), names, sizes, targets, quotas, strict=True),
            "number int, name string, source_size bigint, target double, quota bigint",
        )
    )

    enriched_docs = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
    schedule = build_source_schedule(
        spark, [-(-quota // block_words) for quota in quotas]
    )
    pieces = _split_into_blocks(enriched_docs, block_words, seed).join(
        schedule, ["number", "block"]
    )

    doc_keys = ["doc_id", "number", "size"]
    combined = union_all(
        [enriched_docs.select(*doc_keys), pieces.select(*doc_keys, "length")]
    )
    usage = combined.groupBy(*doc_keys).agg(
        F.coalesce(F.sum("length"), F.lit(0)).alias("taken")
    )
    source = F.col("name").alias("source")
    return MixResult(
        pieces=pieces.join(sources, "number").select(
            "slot", "offset", "doc_id", source, "epoch", "start", "length"
        ),
        documents=usage.join(sources, "number").select(
            "doc_id", source, "size", "source_size", "target", "taken"
        ),
    )


def _split_into_blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Reshuffle each source for every epoch and split its first `quota` words into blocks."""
    epoch = F.explode(
        F.sequence(F.lit(0), F.expr("CAST((quota - 1) DIV source_size AS int)"))
    )
    doc_epochs = docs.filter("size > 0 AND quota > 0").select(
        "doc_id", "number", "size", "source_size", "quota", epoch.alias("epoch")
    )
    shuffled = with_shuffled_position(
        doc_epochs, ["number", "epoch"], F.col("size"), seed
    )
    doc_ranges = (
        shuffled.withColumn(
            "first", F.col("epoch") * F.col("source_size") + F.col("position")
        )
        .withColumn("end", F.least(F.col("first") + F.col("size"), "quota"))
        .filter(F.col("first") < F.col("end"))
    )
    blocks = F.expr(
        f"sequence(`first` DIV {block_words}, (`end` - 1) DIV {block_words})"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("first", block_start)
    end = F.least("end", block_start + block_words)
    return doc_ranges.withColumn("block", F.explode(blocks)).select(
        "number",
        "block",
        "doc_id",
        "size",
        "epoch",
        (start - block_start).alias("offset"),
        (start - F.col("first")).alias("start"),
        (end - start).alias("length"),
    )


def resample_documents(docs: DataFrame, mix: MixResult) -> DataFrame:
    """Repeat each row of the original `docs` as many times as `mix` uses it, keeping all columns.

    Texts are not truncated: a partial copy counts if it covers at least half of the document.
    """
    join_key = F.struct("doc_id", F.col("source").cast("string").alias("source")).alias(
        "key"
    )
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    copy_counts = mix.documents.select(join_key, copies).filter("copies > 0")
    keyed_docs = docs.select(
        join_key, F.struct(*quote_columns(docs.columns)).alias("row")
    )
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return keyed_docs.join(copy_counts, "key").select("row", copy_index).select("row.*")
