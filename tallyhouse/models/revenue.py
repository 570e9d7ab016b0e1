"""Monthly revenue forecasts per category, based on level, trend and seasonality.

Months are indexed by ``t``, which is 0 for the cutoff month. The first aggregation leaves
one row per category and month, so unpartitioned windows are safe.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.money import total
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import filter_dated_lines, join_dimensions

#: Regular sales begin once monthly line counts reach this fraction of the recent median. Earlier
#: records are assumed to have mistyped dates.
REGULAR_MONTH_SHARE = 0.2

#: A month whose line count is this factor above or below the rolling median gets half the weight.
OUTLIER_RATIO = 4

#: Orders per season at which the category and global seasonal factors are weighted equally.
SEASON_PRIOR_ORDERS = 50

#: Total orders at which the category and global trends are weighted equally.
TREND_PRIOR_ORDERS = 5000

#: Half-life, in months, of a month's weight in the level estimate.
LEVEL_HALF_LIFE = 12


def forecast_categories(
    lines: DataFrame,
    products: DataFrame,
    cutoff: date = rules.MODEL_CUTOFF,
    horizon_months: int = rules.HORIZON_MONTHS,
) -> DataFrame:
    """Return forecast, baseline and actual revenue per category for the months after ``cutoff``.

    ``cutoff`` must be the last day of a month. The forecast combines the category's recent level
    with a trend and a seasonal factor. Both are noisy for small categories, so they are shrunk
    towards the global estimates. Seasons missing from the history get no adjustment. The baseline
    is the unweighted mean of the last twelve months, and is the fallback for categories with no
    revenue since regular sales began.
    """
    month_index = (
        f"(year(order_date) - {cutoff.year}) * 12 + month(order_date) - {cutoff.month}"
    )
    monthly_sales = stage(
        join_dimensions(
            filter_dated_lines(lines),
            products=products.select("product_number", "category"),
        )
        .groupBy("category", F.expr(month_index).alias("t"))
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("greatest(count(DISTINCT order_number), 1) AS orders"),
            total("amount").alias("revenue"),
        )
    )
    history = monthly_sales.filter("t <= 0")
    months_ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon_months)))
    train_df = stage(_regular_months(history))
    forecasts = (
        _with_level(
            _with_seasonal_factor(
                _with_trend(
                    _aggregate_by_season(train_df, _value_reliability(train_df))
                )
            )
        )
        .withColumn("t", months_ahead)
        .groupBy("category", "t")
        .agg(
            F.expr(
                "exp(max(level + trend * t) + sum(if(t % 12 = season, factor, 0))) AS forecast"
            )
        )
    )
    return (
        history.groupBy("category")
        .agg(F.expr("sum(if(t > -12, revenue, 0)) / 12 AS baseline_revenue"))
        .withColumn("t", months_ahead)
        .join(forecasts, ["category", "t"], "left")
        .join(monthly_sales, ["category", "t"], "left")
        .selectExpr(
            "category",
            f"add_months(DATE '{cutoff.replace(day=1)}', t) AS forecast_month",
            "coalesce(revenue, 0) AS actual_revenue",
            "baseline_revenue",
            "coalesce(forecast, baseline_revenue) AS forecast_revenue",
        )
    )


def _regular_months(history: DataFrame) -> DataFrame:
    """Return the months since regular sales began, with ``weight`` and per-order ``log_value``.

    Regular sales begin at the first month with sufficient volume that the next observed month
    sustains. Typical volumes are medians, which are robust to sparse months and one-off spikes.
    """
    has_min_volume = f"lines >= {REGULAR_MONTH_SHARE} * typical"
    next_qualifying_month = f"lead(if({has_min_volume}, t, NULL)) OVER (ORDER BY t)"
    rolling_window = "OVER (ORDER BY t RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING)"
    weights = (
        history.groupBy("t")
        .agg(F.sum("lines").alias("lines"))
        .selectExpr(
            "*", "percentile_approx(if(t > -12, lines, NULL), 0.5) OVER () AS typical"
        )
        .selectExpr("*", f"t = 0 OR {next_qualifying_month} < t + 12 AS lasts")
        .selectExpr(
            "*", f"min(if({has_min_volume} AND lasts, t, NULL)) OVER () AS first"
        )
        .filter("t >= coalesce(first, -11)")
        .selectExpr(
            "t", f"ln(lines / percentile_approx(lines, 0.5) {rolling_window}) AS excess"
        )
        .selectExpr("t", f"1 / (1 + pow(excess / ln({OUTLIER_RATIO}), 8)) AS weight")
    )
    weighted = history.join(weights, "t").filter("revenue > 0")
    return weighted.selectExpr(
        "*", "pmod(t, 12) AS season", "ln(revenue / orders) AS log_value"
    )


def _value_reliability(train_df: DataFrame) -> float:
    """Return the fraction of order value variance explained by trend and seasonality, from 0 to 1.

    In a small shop a few large orders dominate a month's order value, so fitting seasonality to it
    would overfit to noise. Order counts are much more stable.
    """
    season_stats = (
        train_df.selectExpr(
            "*", "var_samp(log_value) OVER (PARTITION BY category) AS variance"
        )
        .groupBy("category", "season")
        .agg(
            F.expr(
                "regr_syy(log_value, t) * (1 - regr_r2(log_value, t)) AS unexplained"
            ),
            F.expr("(count(*) - 2) * max(variance) AS by_chance"),
        )
        .filter("by_chance > 0")
    )
    return season_stats.selectExpr(
        "greatest(1 - sum(unexplained) / sum(by_chance), 0D)"
    ).first()[0]


def _aggregate_by_season(train_df: DataFrame, value_reliability: float) -> DataFrame:
    """Aggregate log demand (log orders plus reliability-weighted log value) by category and season."""
    log_demand = f"ln(orders) + {value_reliability!r}D * log_value"
    recency_weight = f"weight * pow(2, t / {LEVEL_HALF_LIFE})"
    season_window = "OVER (PARTITION BY category, season)"
    return (
        train_df.selectExpr(
            "*",
            f"sum(weight * t) {season_window} / sum(weight) {season_window} AS mean_t",
        )
        .selectExpr("*", "round(t - mean_t, 9) AS offset")
        .groupBy("category", "season", "mean_t")
        .agg(
            F.expr("sum(weight * orders) AS orders"),
            F.expr("sum(weight) AS weight"),
            F.expr(f"sum(weight * ({log_demand})) / sum(weight) AS mean_demand"),
            F.expr(f"sum(weight * offset * ({log_demand})) AS sxy"),
            F.expr("sum(weight * offset * offset) AS sxx"),
            F.expr(f"sum({recency_weight}) AS recency"),
            F.expr(f"sum({recency_weight} * t) AS recent_t"),
            F.expr(f"sum({recency_weight} * ln(revenue)) AS recent_log_revenue"),
        )
        .selectExpr("*", "sum(orders) OVER (PARTITION BY category) AS category_orders")
    )


def _with_trend(season_stats: DataFrame) -> DataFrame:
    """Add the monthly slope of log demand, fitted within seasons to control for seasonality.

    If no season repeats, the slope is fitted across non-outlier months. It may then be confounded
    with seasonality, so it is scaled by the R-squared of the fit.
    """
    category_window = Window.partitionBy("category")
    category_trend = F.try_divide(
        F.sum("sxy").over(category_window), F.sum("sxx").over(category_window)
    )
    regr_clause = (
        "(if(weight > 0.5, mean_demand, NULL), mean_t) OVER (PARTITION BY category)"
    )
    global_trend = F.coalesce(
        F.expr("try_divide(sum(orders * sxy) OVER (), sum(orders * sxx) OVER ())"),
        F.expr("try_divide(sum(orders * across) OVER (), sum(orders) OVER ())"),
        F.lit(0),
    )
    fitted = season_stats.withColumn(
        "across", F.expr(f"regr_slope{regr_clause} * regr_r2{regr_clause}")
    )
    return fitted.withColumn(
        "trend",
        _shrink_estimate(
            category_trend, global_trend, "category_orders", TREND_PRIOR_ORDERS
        ),
    )


def _with_seasonal_factor(season_stats: DataFrame) -> DataFrame:
    """Add the seasonal factor: each season's log demand relative to the category's trend line."""
    intercept = F.expr("mean_demand - trend * mean_t")
    category_factor = intercept - F.avg(intercept).over(Window.partitionBy("category"))
    season_window = Window.partitionBy("season")
    weight = F.col("category_orders")
    global_factor = F.sum(weight * F.col("own_factor")).over(season_window) / F.sum(
        weight
    ).over(season_window)
    factor = _shrink_estimate(
        F.col("own_factor"), global_factor, "orders", SEASON_PRIOR_ORDERS
    )
    return season_stats.withColumn("own_factor", category_factor).withColumn(
        "factor", factor
    )


def _with_level(season_stats: DataFrame) -> DataFrame:
    """Add the level: the recency-weighted mean log revenue after removing trend and seasonality."""
    category_window = Window.partitionBy("category")
    residual = F.expr("recent_log_revenue - recency * factor - recent_t * trend")
    level = F.try_divide(
        F.sum(residual).over(category_window), F.sum("recency").over(category_window)
    )
    return season_stats.withColumn("level", level)


def _shrink_estimate(
    estimate: Column, global_estimate: Column, count_col: str, prior_count: int
) -> Column:
    weight = F.expr(f"{count_col} / ({count_col} + {prior_count})")
    return global_estimate + weight * F.zeroifnull(estimate - global_estimate)
