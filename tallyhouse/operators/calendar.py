"""Time series with one row per day or month.

Their size depends on the date range rather than data volume, so unpartitioned windows are safe.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    series: DataFrame, period: str, step: str, through: date | None = None
) -> DataFrame:
    """Add the missing periods to a time series, filling all other columns with 0.

    ``period`` is a date column and ``step`` is an interval such as ``1 DAY`` or ``3 MONTHS``. The
    result runs from the first period to the last, or to ``through`` if provided.
    """
    measure_cols = [name for name in series.columns if name != period]
    if through is not None:
        series = series.filter(F.col(period) <= through)
    gap_end = F.date_sub(F.lead(period).over(Window.orderBy(period)), 1)
    end_date = F.coalesce(gap_end, F.col(period) if through is None else F.lit(through))
    return (
        series.withColumn("_last", end_date)
        .selectExpr(
            "*", f"explode(sequence(`{period}`, _last, INTERVAL {step})) AS _period"
        )
        .selectExpr(
            f"_period AS `{period}`",
            *[
                f"if(_period = `{period}`, `{name}`, 0) AS `{name}`"
                for name in measure_cols
            ],
        )
    )
