"""Data layer for the executive dashboard: dataset, filters, KPIs, charts and export."""
