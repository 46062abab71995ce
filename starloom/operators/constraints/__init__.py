"""Database-style constraints implemented as full-table checks, since Parquet enforces none."""
