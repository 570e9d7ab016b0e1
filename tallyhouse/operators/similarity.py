"""An exact edit-distance self-join that avoids comparing all pairs.

When a string is split into segments, k edits affect at most k of them. The rest appear in the edited
string, shifted by at most k positions (the pigeonhole filter of Pass-Join; Li et al., VLDB 2012).
Strings are therefore joined on signatures that omit k segments, and only those pairs are verified.
"""

from itertools import accumulate, combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.operators.staging import hash_repartition
from tallyhouse.session import create_small_dataframe

#: More segments mean more signatures but fewer false positives. One segment is added each time
#: the block size grows by this factor.
GROWTH_PER_SEGMENT = 8

#: Maximum number of segments left in a signature after omitting k, regardless of block size.
MAX_KEPT_SEGMENTS = 6

#: A run of retained segments from ``first`` to ``end`` (exclusive), and its ``shift`` from earlier edits.
_Run = tuple[int, int, int]

_PATTERN_SCHEMA = """
    segments int, left_out array<int>, growth int, is_unshifted boolean,
    runs array<struct<first: int, end: int, shift: int>>"""


def find_similar_texts(
    texts: DataFrame, max_distance: int, growth_per_segment: float = GROWTH_PER_SEGMENT
) -> DataFrame:
    """Return pairs ``text_a`` < ``text_b`` per ``block`` with Levenshtein ``distance`` <= ``max_distance``.

    ``texts`` must be unique on ``block`` and ``text``. It is read several times, so stage it first.
    """
    min_segments = max_distance
    max_segments = max_distance + MAX_KEPT_SEGMENTS
    segments_sql = f"least(greatest(int(log({growth_per_segment}, count(*))), {min_segments}), {max_segments})"
    blocks = texts.groupBy("block").agg(F.expr(segments_sql).alias("segments"))
    patterns = [
        row
        for count in range(min_segments, max_segments + 1)
        for row in _edit_patterns(count, max_distance)
    ]
    signatures = (
        hash_repartition(lookup(texts, blocks, "block"), "block", "text")
        .join(
            F.broadcast(
                create_small_dataframe(texts.sparkSession, patterns, _PATTERN_SCHEMA)
            ),
            "segments",
        )
        .withColumn("signature", F.expr(_signature(run_count=max_distance + 1)))
    )
    shorter = signatures.filter("is_unshifted").selectExpr(
        "block", "signature", "text AS one"
    )
    longer = signatures.selectExpr("block", "signature", "text AS other", "growth")
    return (
        shorter.join(longer.hint("merge"), ["signature", "block"])
        .filter("growth > 0 OR one < other")
        .selectExpr(
            "block",
            "least(one, other) AS text_a",
            "greatest(one, other) AS text_b",
            f"levenshtein(one, other, {max_distance}) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _edit_patterns(segment_count: int, max_edits: int) -> list[tuple]:
    """Enumerate the ways to distribute edits across a string's segments without shortening it."""
    patterns = set()
    for omitted in combinations(range(segment_count), max_edits):
        for length_deltas in product(
            range(-max_edits, max_edits + 1), repeat=max_edits
        ):
            if (
                sum(map(abs, length_deltas)) <= max_edits
                and (growth := sum(length_deltas)) >= 0
            ):
                runs = _kept_runs(segment_count, omitted, length_deltas)
                is_unshifted = growth == 0 and not any(shift for _, _, shift in runs)
                patterns.add((segment_count, omitted, growth, is_unshifted, runs))
    return sorted(patterns)


def _kept_runs(
    segment_count: int, omitted: tuple[int, ...], length_deltas: tuple[int, ...]
) -> tuple[_Run, ...]:
    """Return the runs between the omitted segments, shifted by those segments' ``length_deltas``."""
    starts = [0, *(segment + 1 for segment in omitted)]
    ends = [*omitted, segment_count]
    runs = zip(starts, ends, accumulate(length_deltas, initial=0))
    return tuple(
        (start, end, shift if start < end else 0) for start, end, shift in runs
    )


def _signature(run_count: int) -> str:
    """Build a SQL expression that hashes the shorter string's implied length and retained runs."""
    length = "(length(text) - growth)"
    substrings = []
    for run in (f"runs[{index}]" for index in range(run_count)):
        start, stop = (
            f"int({run}.{bound} * {length} div segments)" for bound in ("first", "end")
        )
        substrings.append(f"substr(text, {start} + {run}.shift + 1, {stop} - {start})")
    return f"xxhash64({length}, left_out, {', '.join(substrings)})"
