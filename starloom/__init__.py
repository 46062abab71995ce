"""Starloom: dimensional warehousing, staff hierarchies and constraint checks on PySpark."""
