"""Running totals and row numbers for groups too large to sort in a single task.

A regular window sorts each group in one task. Here each group is split into bands (ranges of
consecutive rows) that are aggregated independently, so only the band totals go to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.staging import stage

#: Number of consecutive integer values in each histogram band.
BAND_WIDTH = 4096


def running_totals(
    rows: DataFrame,
    /,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add ``running_<name>`` (cumulative sum) and ``total_<name>`` (group total) for each measure.

    The running total of ``lit(1)`` is a row number. ``order_by`` must uniquely order the rows of
    each ``within`` group, and the ``within`` columns and measures must not be null.
    """
    partitioned = rows.repartitionByRange(*within, *order_by)
    # Range bounds are sampled, so stage the bands to keep them consistent across both reads.
    banded = stage(partitioned.withColumn("_band", F.spark_partition_id()))
    return _banded_running_totals(banded, order_by, within, measures)


def cumulative_histogram(
    rows: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    """Compute an exact cumulative histogram of the integer column ``value_col`` for each group.

    ``rows_at`` counts the rows equal to a value, ``rows_up_to`` those less than or equal to it,
    and ``rows_in_all`` the whole group. No column may be null. Repeated values are aggregated
    before the shuffle, so they do not cause skew.
    """
    counts = rows.groupBy(*within, value_col).agg(F.count("*").alias("rows_at"))
    # A nullable band would add a null filter to one side of the join, causing a second scan.
    banded = counts.withColumn(
        "_band", F.expr(f"coalesce({value_col} div {BAND_WIDTH}, 0)")
    )
    cumulative = _banded_running_totals(
        banded, [value_col], within, {"rows": F.col("rows_at")}
    )
    return cumulative.withColumnsRenamed(
        {"running_rows": "rows_up_to", "total_rows": "rows_in_all"}
    )


def _banded_running_totals(
    banded: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    band_keys = [*within, "_band"]
    group_window = Window.partitionBy(*within).orderBy("_band")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_window = (
        Window.partitionBy(band_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    sum_exprs, group_exprs, running_exprs = [], [], []
    for name, measure in measures.items():
        sum_exprs.append(F.sum(measure).alias(name))
        group_exprs.append(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_before_{name}")
        )
        group_exprs.append(F.sum(name).over(total_window).alias(f"total_{name}"))
        running_total = F.col(f"_before_{name}") + F.sum(measure).over(band_window)
        running_exprs.append(running_total.alias(f"running_{name}"))

    band_offsets = (
        banded.groupBy(band_keys).agg(*sum_exprs).select(*band_keys, *group_exprs)
    )
    total_cols = [f"total_{name}" for name in measures]
    return (
        banded.join(band_offsets, band_keys)
        .select(*banded.columns, *running_exprs, *total_cols)
        .drop("_band")
    )
