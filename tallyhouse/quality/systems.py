"""Reconciliation of customer records between the CRM and the ERP."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_all
from tallyhouse.plans import silver


def reconcile_customers(
    raw_customers_df: DataFrame,
    raw_demographics_df: DataFrame,
    raw_locations_df: DataFrame,
) -> DataFrame:
    """Find customer numbers that are missing or duplicated in any table, or have conflicting genders."""
    sources = {
        "crm": silver.CUSTOMERS.records(raw_customers_df),
        "demographic": silver.DEMOGRAPHICS.records(raw_demographics_df),
        "location": silver.LOCATIONS.records(raw_locations_df),
    }
    records_df = union_all(
        [df.withColumn("source", F.lit(name)) for name, df in sources.items()]
    )

    def has_gender_pair(crm_gender: str, erp_gender: str) -> Column:
        return F.expr(f"""
            bool_or(source = 'crm' AND gender <=> '{crm_gender}')
            AND bool_or(source = 'demographic' AND gender <=> '{erp_gender}')""")

    gender_conflict = has_gender_pair("Female", "Male") | has_gender_pair(
        "Male", "Female"
    )
    summary_df = (
        records_df.filter("customer_number IS NOT NULL")
        .groupBy("customer_number")
        .agg(
            *[
                F.expr(f"count_if(source = '{name}') AS {name}_rows")
                for name in sources
            ],
            gender_conflict.alias("gender_conflict"),
        )
    )
    count_mismatches = [f"{name}_rows <> 1" for name in sources]
    return summary_df.filter(" OR ".join([*count_mismatches, "gender_conflict"]))
