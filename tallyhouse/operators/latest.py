"""Record deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    records: DataFrame,
    /,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest (highest-sorting) record for each key, treating null as a regular key.

    Records are compared by ``order_by``, then by the remaining columns in order, with nulls
    lowest, so the result is deterministic. Named ``aggregates`` are computed over all of a key's
    records and added as columns. Because this is an aggregation, each task emits one record per
    key, and streaming DataFrames are supported.
    """
    sort_cols = [
        *order_by,
        *(name for name in records.columns if name not in (*keys, *order_by)),
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    output_cols = [
        name if name in keys else f"_winner.{name}" for name in records.columns
    ]
    latest = records.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_winner"), *agg_exprs
    )
    return latest.select(*output_cols, *aggregates)
