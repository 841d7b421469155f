"""Pack document pieces into training sequences with little padding.

Concatenating documents and chunking at fixed lengths splits most of them, whereas this module never
splits a piece. Lengths are rounded up to length classes, the class histogram is solved as a
cutting-stock problem, and the solution becomes a small lookup table from class and rank to
sequence. The optimisation is therefore global, while each task handles only its own partition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storytide.llm.cutting_stock import Pattern, plan_bins
from storytide.llm.ordering import with_shuffled_position
from storytide.llm.tasks import get_passthrough_columns, quote_columns
from storytide.llm.tokenization import TOKEN_ID_DTYPE
from storytide.session import create_local_dataframe, materialize


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = 2048,
    length_classes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, packed contiguously from 0.

    Each `length` must be between 1 and `sequence_length`, as in the output of `tokenize_documents`.
    Rounding to `length_classes` wastes half a class width per piece on average; more classes reduce
    padding but take longer to solve. Pieces in a class are ranked in a shuffled order determined
    only by their content and the seed. Duplicate rows are preserved; empty input returns no rows.
    """
    passthrough_cols = quote_columns(
        get_passthrough_columns(pieces.columns, ["sequence_id", "offset"])
    )
    size = F.ceil(F.col("length").cast("bigint") * length_classes / sequence_length)
    bucketed = materialize(
        pieces.select(size.alias("size"), F.struct(*passthrough_cols).alias("piece"))
    )
    clamped_size = F.least(F.greatest("size", F.lit(0)), F.lit(length_classes + 1))
    plan = plan_bins(
        dict(bucketed.groupBy(clamped_size).count().collect()), length_classes
    )
    ddl = "size bigint, first_rank bigint, last_rank bigint, first_id bigint, sharing bigint"
    slots = F.broadcast(
        create_local_dataframe(pieces.sparkSession, _iter_slot_assignments(plan), ddl)
    )

    ranked = with_shuffled_position(bucketed, ["size"], F.lit(1), seed)
    matched = ranked.join(slots, "size").filter(
        "position BETWEEN first_rank AND last_rank"
    )
    assigned = matched.selectExpr(
        "*", "first_id + (position - first_rank) DIV sharing AS sequence_id"
    )
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "position")
    offset = F.sum("piece.length").over(window) - F.col("piece.length")
    return assigned.select("piece.*", "sequence_id", offset.alias("offset"))


def _iter_slot_assignments(
    plan: Mapping[Pattern, int],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield size, rank range, first sequence id and pieces per sequence, by pattern and class."""
    next_rank: Counter[int] = Counter()
    first_id = 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        for size, pieces_per_sequence in Counter(pattern).items():
            first_rank = next_rank[size]
            next_rank[size] += pieces_per_sequence * num_sequences
            yield size, first_rank, next_rank[size] - 1, first_id, pieces_per_sequence
        first_id += num_sequences


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Build one training example per `sequence_id` from packed pieces with an `ids` column.

    `ids` is padded to `sequence_length`, unless `n_tokens` is a power of two, which fits a shorter
    batch exactly. `offsets` holds the start of each piece, for building the attention mask.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    padded = F.rpad(concatenated, sequence_length * TOKEN_ID_DTYPE.itemsize, padding)
    ids = F.when(F.bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    offsets = F.col("parts.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))
