"""Structured Streaming versions of validation, enrichment, running reports and dedup."""
