"""Predict at order time whether any of an order's lines will ship after its due date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import rules
from tallyhouse.models.fitting import fit_probability
from tallyhouse.operators.joins import HotKeySample, lookup
from tallyhouse.operators.staging import (
    with_pushdown_barrier,
    with_bounded_task_size,
    stage,
    stage_with_metrics,
)
from tallyhouse.plans.gold import sample_sales_keys
from tallyhouse.plans.star import join_dimensions
from tallyhouse.session import bind_to_session

#: Prior weight, in orders, that shrinks each attribute value's target encoding toward the global mean.
PRIOR_ORDERS = 20

#: Categorical attributes known at order time that may affect shipping time. Quantities are
#: bucketed on a log scale, with three buckets per doubling.
_ORDER_ATTRIBUTES = ("country", "month", "product_lines", "largest_quantity")

_FEATURES = (
    "log_promised_days",
    "log_lines",
    *(f"{attribute}_delay" for attribute in _ORDER_ATTRIBUTES),
)


def predict_late_orders(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date = rules.MODEL_CUTOFF,
) -> DataFrame:
    """Return the late-shipment probability and actual outcome of each order placed after ``cutoff``.

    Country, month, product line mix and quantity are target-encoded as the delay they add, using
    orders fully shipped by the cutoff. A logistic regression combines those delays with the
    promised lead time. Unseen values are encoded as zero.
    """
    orders = bind_to_session(
        stage(_aggregate_orders(with_bounded_task_size(lines), customers, products)),
        lines.sparkSession,
    )
    # Group orders with the same features and label into weighted rows to bound the training set size.
    train_df, metrics = stage_with_metrics(
        orders.filter(F.col("shipped_on") <= cutoff)
        .groupBy(*_ORDER_ATTRIBUTES, "promised_days", "lines", "is_late")
        .agg(
            F.expr("count(*) AS orders"), F.expr("sum(log1p(days_taken)) AS log_days")
        ),
        usual=F.expr("coalesce(sum(log_days) / sum(orders), 0)"),
    )
    residual_sum = f"sum(log_days - orders * {metrics['usual']!r}D)"
    delays = stage(
        train_df.unpivot(
            ["orders", "log_days"], list(_ORDER_ATTRIBUTES), "trait", "value"
        )
        .groupBy("trait", "value")
        .agg(F.expr(f"{residual_sum} / (sum(orders) + {PRIOR_ORDERS}) AS delay"))
    )

    probability = fit_probability(
        _with_features(train_df, delays), _FEATURES, "is_late", "orders"
    )
    holdout_df = _with_features(orders.filter(F.col("order_date") > cutoff), delays)
    return holdout_df.select(
        "order_number", "order_date", "is_late", probability.alias("late_probability")
    )


def _aggregate_orders(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate lines with order, ship and due dates into one row of attributes and outcome per order."""
    required_cols = ["order_number", "order_date", "ship_date", "due_date"]
    projected_lines = with_pushdown_barrier(
        lines, *required_cols, "customer_id", "product_number", "quantity"
    )
    # Once staged, these two columns stay broadcastable at far larger scale than the product versions
    # they come from. A broadcast join keeps an order's lines co-located for map-side aggregation.
    product_lines = stage(products.select("product_number", "product_line"))
    product_line_flags = [
        f"int(bool_or(product_line = '{line}'))"
        for line in rules.PRODUCT_LINES.values()
    ]
    sample = sample_sales_keys(lines)
    orders = (
        join_dimensions(
            projected_lines.dropna(subset=required_cols),
            products=product_lines,
            sample=sample,
        )
        .groupBy("order_number")
        .agg(
            F.expr("max(customer_id) AS customer_id"),
            F.expr("min(order_date) AS order_date"),
            F.expr("min(datediff(due_date, order_date)) AS promised_days"),
            F.expr("count(*) AS lines"),
            F.expr("string(month(min(order_date))) AS month"),
            F.expr(f"concat({', '.join(product_line_flags)}) AS product_lines"),
            F.expr(
                "string(round(3 * log2(coalesce(max(quantity), 1)))) AS largest_quantity"
            ),
            F.expr("max(ship_date) AS shipped_on"),
            F.expr("max(datediff(ship_date, order_date)) AS days_taken"),
            F.expr("bool_or(ship_date > due_date) AS is_late"),
        )
    )
    return join_dimensions(
        orders, customers.select("customer_key", "country"), sample=sample
    )


def _with_features(orders: DataFrame, delays: DataFrame) -> DataFrame:
    features_df = orders.selectExpr(
        "*", "log1p(promised_days) AS log_promised_days", "ln(lines) AS log_lines"
    )
    sample = HotKeySample(orders, *_ORDER_ATTRIBUTES)
    for attribute in _ORDER_ATTRIBUTES:
        attribute_delays = delays.filter(f"trait = '{attribute}'").select(
            "value", "delay"
        )
        features_df = lookup(
            features_df,
            attribute_delays.toDF(attribute, f"{attribute}_delay"),
            attribute,
            "left",
            sample,
        )
    return features_df.fillna(0)
