"""Data-quality checks for raw files, stored tables, the star schema and change records.

Parquet does not enforce constraints.
"""
