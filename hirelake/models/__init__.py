"""Spark ML models for sector classification, pay regression and job clustering."""
