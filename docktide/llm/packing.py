"""Pack tokenized documents into fixed-capacity training sequences with as little padding as possible.

Spark computes a histogram of piece lengths, :mod:`docktide.llm.packing_plan` plans the sequences from it, and Spark
assigns each piece to a slot. Packing is global across the corpus and independent of partitioning.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.packing_plan import Layout, plan_layouts
from docktide.operators.sequences import with_position
from docktide.storage.scratch import materialize

_SLOT_COLUMNS = (
    "length",
    "first_position",
    "end_position",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_share: float = 0.125
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (see :func:`docktide.llm.tokenization.tokenize_into_pieces`).
    Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Equal-length
    pieces are assigned in ``doc_id``, ``piece`` order; duplicate rows and null ids get no special handling. A length
    that is null, below 1 or above the capacity raises ``ValueError``. See :func:`plan_layouts` for ``groups`` and
    ``small_share``.
    """
    payload = F.struct("*").alias("carried")
    materialized_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length", "doc_id", "piece", payload
        )
    )
    # Map out-of-range lengths to 0 so that the capacity bounds the size of the histogram and the slot table.
    bounded_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(materialized_df.groupBy(bounded_length).count().collect())
    layouts = plan_layouts(histogram, capacity, groups, small_share)
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(layouts, histogram)
    )
    return (
        with_position(materialized_df, ["length", "doc_id", "piece"])
        .join(F.broadcast(slots_df), "length")
        .where("position >= first_position AND position < end_position")
        .withColumn("turn", F.col("position") - F.col("first_position"))
        .selectExpr(
            "carried.*",
            "first_sequence + turn DIV per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets`` in offset order."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(layouts: list[Layout], histogram: Mapping[int, int]) -> pa.Table:
    """Map each length in each layout to the range of pieces, numbered by ascending length, that fills its slots."""
    next_position, position = {}, 0
    for length, n_pieces in sorted(histogram.items()):
        next_position[length], position = position, position + n_pieces
    slots, first_sequence = [], 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.contents:
            first_position = next_position[length]
            next_position[length] += per_sequence * layout.sequences
            slots.append(
                (
                    length,
                    first_position,
                    next_position[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += layout.sequences
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(_SLOT_COLUMNS)
        }
    )
