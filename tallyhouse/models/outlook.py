"""Predict customer churn and revenue for the months after a cutoff.

Both models train on point-in-time customer snapshots from two earlier dates, whose outcomes
are already known at the cutoff.
"""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.functions.money import total
from tallyhouse.models.fitting import fit_probability, fit_linear_no_intercept
from tallyhouse.operators.staging import stage
from tallyhouse.plans.star import filter_purchases

#: Denominator for a customer's daily rates. The extra 90 days keep one purchase from inflating them.
_SMOOTHED_ACTIVE_DAYS = "(active_days + 90)"

_CHURN_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "recency_years": "recency_days / 365",
    "log_tenure": "log1p(recency_days + active_days)",
    "log_purchases": "ln(purchase_days)",
    "log_recent_purchases": "log1p(recent_purchase_days)",
    "missed_purchases": f"log1p(recency_days * (purchase_days - 1) / {_SMOOTHED_ACTIVE_DAYS})",
    # Control for seasonality: snapshots from another time of year get their own base rate.
    "other_season": "double(months_back % 12 <> 0)",
}

_VALUE_FEATURES = {
    "if_returning": "1 - churn_probability",
    "usual_spending": f"(1 - churn_probability) * revenue / ({_SMOOTHED_ACTIVE_DAYS} + recency_days)",
    "recent_spending": "(1 - churn_probability) * recent_revenue",
}


def customer_snapshots(
    lines: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    """Compute each customer's purchase history and outcomes as of the cutoff and ``months_back`` earlier."""
    seasonal_lag = math.ceil(horizon_months / 12) * 12
    months_back = sorted({0, horizon_months, seasonal_lag})
    lookback_start = f"add_months(tomorrow, -{horizon_months})"
    horizon_end = f"add_months(tomorrow, {horizon_months})"
    daily_purchases = (
        filter_purchases(lines)
        .groupBy("customer_id", "order_date")
        .agg(total("amount").alias("amount"))
        .withColumn("months_back", F.explode(F.lit(months_back)))
        .selectExpr("*", f"add_months(DATE '{cutoff}' + 1, -months_back) AS tomorrow")
        .selectExpr(
            "*",
            "if(order_date < tomorrow, datediff(tomorrow, order_date) - 1, NULL) AS days_ago",
            f"order_date < tomorrow AND order_date >= {lookback_start} AS is_recent",
            f"order_date >= tomorrow AND order_date < {horizon_end} AS is_ahead",
        )
    )
    snapshots = daily_purchases.groupBy("customer_id", "months_back").agg(
        F.expr("min(days_ago) AS recency_days"),
        F.expr("max(days_ago) - min(days_ago) AS active_days"),
        F.expr("count(days_ago) AS purchase_days"),
        F.expr("count_if(is_recent) AS recent_purchase_days"),
        F.expr("sum(if(days_ago IS NULL, 0, amount)) AS revenue"),
        F.expr("sum(if(is_recent, amount, 0)) AS recent_revenue"),
        F.expr("NOT bool_or(is_ahead) AS churned"),
        F.expr("sum(if(is_ahead, amount, 0)) AS actual_revenue"),
    )
    return snapshots.filter("purchase_days > 0")


def _with_features(df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    )


def _with_churn_probability(
    lines: DataFrame, cutoff: date, horizon_months: int
) -> DataFrame:
    snapshots = stage(customer_snapshots(lines, cutoff, horizon_months))
    snapshots = _with_features(snapshots, _CHURN_FEATURES)
    train_df = snapshots.filter("months_back > 0")
    probability = fit_probability(train_df, list(_CHURN_FEATURES), "churned")
    return snapshots.withColumn("churn_probability", probability)


def predict_churn(
    lines: DataFrame,
    cutoff: date = rules.MODEL_CUTOFF,
    horizon_months: int = rules.HORIZON_MONTHS,
) -> DataFrame:
    """Return each existing customer's probability of no purchase within the horizon, and the outcome."""
    cutoff_snapshots = _with_churn_probability(lines, cutoff, horizon_months).filter(
        "months_back = 0"
    )
    return cutoff_snapshots.select(
        "customer_id", "recency_days", "churned", "churn_probability"
    )


def predict_value(
    lines: DataFrame,
    cutoff: date = rules.MODEL_CUTOFF,
    horizon_months: int = rules.HORIZON_MONTHS,
) -> DataFrame:
    """Return each existing customer's predicted and actual revenue within the horizon.

    The prediction is the retention probability times a learned combination of average and recent
    spend. It is linear in spend, so it applies to accounts of any size. If there is too little
    history to train on, it falls back to recent revenue.
    """
    snapshots = _with_churn_probability(lines, cutoff, horizon_months)
    snapshots = _with_features(snapshots, _VALUE_FEATURES)
    train_df = snapshots.filter("months_back > 0")
    if train_df.isEmpty():
        prediction = F.col("recent_revenue")
    else:
        # Errors grow with purchase count, so one large account would dominate an unweighted fit.
        weight = "1 / (1 + recent_purchase_days)"
        prediction = fit_linear_no_intercept(
            train_df, list(_VALUE_FEATURES), "actual_revenue", weight
        )
    return snapshots.filter("months_back = 0").select(
        "customer_id",
        "recent_revenue",
        "actual_revenue",
        F.greatest(prediction, F.lit(0.0)).alias("predicted_revenue"),
    )
