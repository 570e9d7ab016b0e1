"""Link accounts by customer number. Older records often carry the previous account's number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup


def build_number_links(records: DataFrame) -> DataFrame:
    """Link each customer id ``a`` to the smallest id ``b`` that has used the same number.

    ``records`` contains cleansed CRM records, including superseded versions. Linking to a single
    id connects all accounts that share a number without generating every pair.
    """
    number_ids = records.select("customer_number", "customer_id").dropna()
    shared_numbers = (
        number_ids.groupBy("customer_number")
        .agg(F.min("customer_id").alias("b"), F.max("customer_id").alias("greatest"))
        .filter("b < greatest")
    )
    linked = lookup(number_ids, shared_numbers, "customer_number", how="inner")
    return linked.selectExpr("customer_id AS a", "b").filter("a <> b")


def assign_clusters(customer_ids: DataFrame, links: DataFrame) -> DataFrame:
    """Label each ``customer_id`` with the smallest id and the size of its connected component."""
    components = connected_components(links).withColumnRenamed("node", "customer_id")
    return customer_ids.join(components, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS cluster_id",
        "coalesce(component_size, 1) AS cluster_size",
    )


def cluster_by_number(records: DataFrame) -> DataFrame:
    """Cluster customer ids that share a number, directly or transitively at any depth."""
    return assign_clusters(
        records.select("customer_id").dropna().distinct(), build_number_links(records)
    )
