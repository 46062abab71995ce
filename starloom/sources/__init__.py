"""Readers for the operational source tables and storage for job output."""
