"""Enrichment, loading and data quality checks for offers from the public employment API."""
