"""Warehouse pipelines: bronze, silver and gold loads, incremental updates and exports."""
