"""Warehouse tables for jobs, skills and job-skill links."""
