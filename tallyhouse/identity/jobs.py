"""Identity resolution jobs that run on the snapshot in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.identity import golden, namesakes, numbers
from tallyhouse.plans import silver
from tallyhouse.plans.star import StarSchema
from tallyhouse.sources import feeds


def _all_records(star: StarSchema) -> DataFrame:
    return silver.CUSTOMERS.records(star.raw(feeds.CUSTOMERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share a customer number, directly or transitively."""
    return numbers.cluster_by_number(_all_records(StarSchema.at(spark, data_dir)))


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts: pairs with the same birth date and a similar name."""
    return namesakes.find_duplicate_pairs(StarSchema.at(spark, data_dir).people())


def customer_master_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to its master record, for reporting sales per person."""
    star = StarSchema.at(spark, data_dir)
    return golden.build_crosswalk(
        _all_records(star), golden.prepare_accounts(star.dim_customer())
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per person, matching on number, name, birth date and country."""
    star = StarSchema.at(spark, data_dir)
    accounts = golden.prepare_accounts(star.dim_customer())
    return golden.build_master_records(
        accounts, golden.build_crosswalk(_all_records(star), accounts)
    )
