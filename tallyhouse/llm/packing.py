"""Pack document pieces into training sequences with minimal padding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.patterns import Layout, plan_layouts
from tallyhouse.llm.tasks import sizes_to_offsets
from tallyhouse.operators.running import running_totals
from tallyhouse.operators.staging import release, stage

_SLOT_COLUMNS = ("length", "pieces", "per_sequence", "first_sequence", "first_offset")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Only the ``length`` histogram is collected to the driver. :mod:`~tallyhouse.llm.patterns` plans
    one slot per piece, and pieces are assigned in order to the slots of their length.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Duplicate rows are packed
    separately, and results are deterministic. Other columns pass through, including nulls, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    wrapped = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "length"
    )
    # The partition id lets range partitioning split large groups of identical rows.
    staged = stage(
        wrapped.selectExpr(
            "*", "xxhash64(row) AS turn", "spark_partition_id() AS origin"
        )
    )
    histogram = np.zeros(capacity + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in staged.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {capacity}."
        )

    numbered = running_totals(staged, ["length", "turn", "origin"], pieces=F.lit(1))
    release(staged)
    # Safe to broadcast: like the pattern count, the row count is bounded by a multiple of the capacity.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan_layouts(histogram)))
    )
    return (
        numbered.join(slots, "length")
        .withColumn("rank", F.expr("running_pieces - 1 - first_piece"))
        .filter("rank >= 0 AND rank < pieces")
        .selectExpr(
            "row.*",
            "first_sequence + rank div per_sequence AS sequence_id",
            "first_offset + rank % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` per ``sequence_id`` and collect their ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build one row per layout run; ``first_piece`` is its start index among pieces sorted by length."""
    rows, sequence_id = [], 0
    for runs, repeats in layouts:
        offset = 0
        for length, count in runs:
            rows.append((length, count * repeats, count, sequence_id, offset))
            offset += length * count
        sequence_id += repeats
    values = np.array(sorted(rows), np.int64).reshape(-1, len(_SLOT_COLUMNS))
    columns = dict(zip(_SLOT_COLUMNS, values.T))
    return pa.table(
        {**columns, "first_piece": sizes_to_offsets(columns["pieces"])[:-1]}
    )
