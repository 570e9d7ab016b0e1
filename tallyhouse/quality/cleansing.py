"""Measure how cleansing changes raw values, to detect rules that start nulling out valid data."""

from pyspark.sql import DataFrame

from tallyhouse import rules
from tallyhouse.operators.staging import with_pushdown_barrier
from tallyhouse.plans import silver

#: Silver-to-raw column mapping for the silver columns that cleanse a single raw column.
SOURCE_COLUMNS = {
    silver.CUSTOMERS: {
        "customer_number": "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "marital_status": "cst_marital_status",
        "gender": "cst_gndr",
    },
    silver.PRODUCTS: {
        "product_name": "prd_nm",
        "product_line": "prd_line",
        "end_at": "prd_end_dt",
    },
    silver.SALES: {
        "order_number": "sls_ord_num",
        "product_number": "sls_prd_key",
        "order_date": "sls_order_dt",
        "ship_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
    },
    silver.DEMOGRAPHICS: {
        "customer_number": "cid",
        "birth_date": "bdate",
        "gender": "gen",
    },
    silver.LOCATIONS: {"customer_number": "cid", "country": "cntry"},
    silver.CATEGORIES: {
        "category_id": "id",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance": "maintenance",
    },
}


def count_changes(raw_df: DataFrame, cleansing: silver.Cleansing) -> DataFrame:
    """Count the values ``rewritten``, ``cleared`` or ``filled`` by cleansing, per raw column."""
    cleansed = cleansing.columns(rules.SNAPSHOT_DATE)
    after_columns = {
        f"{source}_after": cleansed[name]
        for name, source in SOURCE_COLUMNS[cleansing].items()
    }
    comparison = with_pushdown_barrier(
        raw_df.withColumns(after_columns),
        *SOURCE_COLUMNS[cleansing].values(),
        *after_columns,
    )
    dtypes = dict(comparison.dtypes)

    def build_counts_sql(raw_col: str) -> str:
        cleansed_col = f"{raw_col}_after"
        # Parsing an integer date only changes its type, so it does not count as a rewrite.
        is_rewritten = (
            "false"
            if (dtypes[raw_col], dtypes[cleansed_col]) == ("int", "date")
            else f"{raw_col} <> {cleansed_col}"
        )
        return f"""struct(
            '{raw_col}' AS column_name,
            count(*) AS row_count,
            count_if({is_rewritten}) AS rewritten,
            count_if({raw_col} IS NOT NULL AND {cleansed_col} IS NULL) AS cleared,
            count_if({raw_col} IS NULL AND {cleansed_col} IS NOT NULL) AS filled)"""

    return comparison.selectExpr(
        f"inline(array({', '.join(map(build_counts_sql, SOURCE_COLUMNS[cleansing].values()))}))"
    )
