"""Maintenance of stored files."""
