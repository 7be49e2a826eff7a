"""Shared test data builders, assertions and pure-Python reference implementations of the jobs."""
