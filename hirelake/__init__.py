"""Collect, clean, load and analyse job postings with Apache Spark."""

__version__ = "0.1.0"
