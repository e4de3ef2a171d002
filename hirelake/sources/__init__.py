"""Readers for input tables and raw data lake files."""
