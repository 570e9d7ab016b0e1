"""Definitions of the six CRM and ERP CSV feeds and their raw target tables."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. Fields map to ``columns`` (name: Spark type) by position."""

    name: str
    system: str
    table: str
    columns: dict[str, str] = field(hash=False)
    text_width: int = 50

    @property
    def path(self) -> str:
        """The feed's path prefix in an extract. File names may add a suffix such as ``_2.csv``."""
        return f"source_{self.system.lower()}/{self.name}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def key(self) -> str:
        """The business key, which is the first column. No key constraint is enforced."""
        return next(iter(self.columns))

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "string"
        ]


# File, table and column names, and column order, match the source systems.
CUSTOMERS = Feed(
    name="cust_info",
    system="CRM",
    table="crm_cust_info",
    columns={
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
)
PRODUCTS = Feed(
    name="prd_info",
    system="CRM",
    table="crm_prd_info",
    columns={
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
)
SALES = Feed(
    name="sales_details",
    system="CRM",
    table="crm_sales_details",
    columns={
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
)
DEMOGRAPHICS = Feed(
    name="CUST_AZ12",
    system="ERP",
    table="erp_cust_az12",
    columns={"cid": "string", "bdate": "date", "gen": "string"},
)
LOCATIONS = Feed(
    name="LOC_A101",
    system="ERP",
    table="erp_loc_a101",
    columns={"cid": "string", "cntry": "string"},
)
CATEGORIES = Feed(
    name="PX_CAT_G1V2",
    system="ERP",
    table="erp_px_cat_g1v2",
    columns={
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
)

CRM_FEEDS = (CUSTOMERS, PRODUCTS, SALES)
ERP_FEEDS = (DEMOGRAPHICS, LOCATIONS, CATEGORIES)

#: All feeds in load order.
FEEDS = CRM_FEEDS + ERP_FEEDS
