"""A Spark sales data warehouse that builds a star schema and reports from CRM and ERP extracts."""

__version__ = "0.1.0"
