"""Offer search, raw data landing and collection monitoring."""
