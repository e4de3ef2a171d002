"""Tests for the hirelake library."""
