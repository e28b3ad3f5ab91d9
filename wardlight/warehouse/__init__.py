"""Warehouse layer over the eight source tables: star schemas, rollups, storage layouts and change data capture."""
