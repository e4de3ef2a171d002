"""Cleaning, loading and reporting for postings scraped from the job board."""
