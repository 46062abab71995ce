"""Constraints, raw feed ingestion and reports for the sixteen drone fleet tables."""
