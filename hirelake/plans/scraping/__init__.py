"""Extraction of raw posting records from stored crawls."""
