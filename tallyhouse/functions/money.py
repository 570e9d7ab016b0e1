"""Column expressions for repairing and aggregating sales line measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"


def positive_or_null(measure: str) -> Column:
    """Return the measure if it is positive, otherwise null."""
    return F.expr(f"CASE WHEN `{measure}` > 0 THEN `{measure}` END")


def repair_amount(amount: str, quantity: str, price: str) -> Column:
    """Return the amount if positive, else quantity * price if both are positive, else null."""
    return F.coalesce(
        positive_or_null(amount),
        positive_or_null(quantity).cast("bigint") * positive_or_null(price),
    )


def repair_price(amount: str, quantity: str, price: str) -> Column:
    """Return the price if positive, else amount / quantity to the cent if both are positive."""
    derived_price = (
        positive_or_null(amount).cast(PRICE_TYPE) / positive_or_null(quantity)
    ).cast(PRICE_TYPE)
    return F.coalesce(positive_or_null(price).cast(PRICE_TYPE), derived_price)


def total(measure: Column | str) -> Column:
    """Sum a measure, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(measure), F.lit(0))
