"""Sums and exact distinct counts for overlapping grouping sets, computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import total

Grouping = tuple[str, ...]


def subtotals(
    df: DataFrame,
    groupings: Sequence[Grouping],
    sums: Mapping[str, Column | str],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Return grouping columns, ``grouping_id``, sums and distinct counts, as in ``groupingSets``.

    The first grouping must contain all grouping columns; each combination of their values is a cell.

    Spark's native plan expands every input row for each grouping and counted column, then shuffles
    the copies. This instead deduplicates the values in each cell and counts each value only in
    its first cell of every group. Those counts are additive, so only the cells are expanded per
    grouping. Each value has one row per cell, regardless of its frequency.
    """
    group_cols = groupings[0]
    distinct_cols = list(distinct_counts.values())
    # Every grouping set covers all rows, so sum only the first to avoid double counting.
    in_first_set = F.grouping(distinct_cols[0]) == 0
    distinct_values = df.groupingSets(
        [[*group_cols, column] for column in distinct_cols], *group_cols, *distinct_cols
    ).agg(
        *[
            F.when(in_first_set, F.sum(measure)).alias(name)
            for name, measure in sums.items()
        ]
    )

    grouping_ids = {
        grouping: _grouping_id(grouping, group_cols) for grouping in groupings
    }
    first_cell_flags = {
        grouping_ids[grouping]: (
            _is_first_cell(grouping, chain, distinct_cols)
            if grouping != group_cols
            else "true"
        )
        for chain in _rollup_chains(groupings)
        for grouping in chain
    }
    flagged = distinct_values.selectExpr(
        "*", *[f"{flag} AS first_{id_}" for id_, flag in first_cell_flags.items()]
    )
    cell_totals = flagged.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[
            F.expr(f"count_if(first_{id_} AND {column} IS NOT NULL) AS {name}_{id_}")
            for name, column in distinct_counts.items()
            for id_ in first_cell_flags
        ],
    )

    def sum_distinct_counts(name: str) -> Column:
        cases = " ".join(
            f"WHEN {id_} THEN sum({name}_{id_})" for id_ in first_cell_flags
        )
        return F.expr(f"CASE grouping_id() {cases} END AS {name}")

    return cell_totals.groupingSets(groupings, *group_cols).agg(
        F.expr("int(grouping_id()) AS grouping_id"),
        *[total(name).alias(name) for name in sums],
        *map(sum_distinct_counts, distinct_counts),
    )


def _grouping_id(grouping: Grouping, group_cols: Grouping) -> int:
    return sum(
        2**bit for bit, name in enumerate(reversed(group_cols)) if name not in grouping
    )


def _rollup_chains(groupings: Sequence[Grouping]) -> list[list[Grouping]]:
    """Arrange groupings into rollup chains, coarsest first. Each chain needs only one sort."""
    chains = []
    for grouping in sorted(groupings, key=len):
        compatible_chains = [
            chain for chain in chains if set(chain[-1]) <= set(grouping)
        ]
        if compatible_chains:
            compatible_chains[0].append(grouping)
        else:
            chains.append([grouping])
    return chains


def _is_first_cell(
    grouping: Grouping, chain: list[Grouping], distinct_cols: list[str]
) -> str:
    """Build a SQL predicate that is true for a value's first cell within each group."""
    partition_by = ", ".join(distinct_cols)
    order_by = ", ".join(dict.fromkeys(name for level in chain for name in level))
    # Strings with a common prefix sort slowly; a leading hash resolves nearly every comparison.
    window = f"OVER (PARTITION BY xxhash64({partition_by}), {partition_by} ORDER BY {order_by})"
    change_conditions = [
        f"{name} IS DISTINCT FROM lag({name}) {window}" for name in grouping
    ]
    return " OR ".join([f"row_number() {window} = 1", *change_conditions])
