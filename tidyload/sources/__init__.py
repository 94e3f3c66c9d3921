"""Readers: Parquet tables, headed CSV with a declared schema, plain text lines and JDBC tables."""
from tidyload.sources.tables import read_table

__all__ = [ "read_table"]
