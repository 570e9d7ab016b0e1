"""Data quality checks for raw tables and incoming files, before and after loading."""
