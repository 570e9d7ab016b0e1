"""Job entry points that run each model on the snapshot in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    elasticity,
    lateness,
    outlook,
    recommendations,
    revenue,
    segments,
)
from tallyhouse.plans import silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources import feeds


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_buyers(StarSchema.at(spark, data_dir).lines())


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's six-month churn probability and actual outcome."""
    return outlook.predict_churn(StarSchema.at(spark, data_dir).lines())


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's predicted and actual revenue for the next six months."""
    return outlook.predict_value(StarSchema.at(spark, data_dir).lines())


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not bought yet, and flag those bought later."""
    return recommendations.recommend(StarSchema.at(spark, data_dir).lines())


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue per category six months ahead, with a flat baseline and actuals."""
    star = StarSchema.at(spark, data_dir)
    return revenue.forecast_categories(star.lines(), star.categories())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    star = StarSchema.at(spark, data_dir)
    return elasticity.estimate_category_elasticities(
        star.raw(feeds.SALES), star.categories()
    )


def late_shipment_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order's probability of shipping late and its actual outcome."""
    star = StarSchema.at(spark, data_dir)
    return lateness.predict_late_orders(
        star.lines(), star.countries(), star.silver(silver.PRODUCTS)
    )
