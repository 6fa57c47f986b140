"""Tests based on SQL and brute-force references, round trips and held-out accuracy."""
