"""Analyses of the job market."""
