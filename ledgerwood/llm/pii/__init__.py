"""Detect personally identifiable information (PII) in text and replace it with surrogates."""
