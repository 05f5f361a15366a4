"""Ingestion of manually created CSV timesheets."""
