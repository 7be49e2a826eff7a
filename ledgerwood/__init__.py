"""Ledgers, business reports and budget trees on Apache Spark."""

__version__ = "0.1.0"
