"""Helpers for checking jobs against reference SQL and brute-force results."""
