"""Writers: CSV folders, JDBC tables and catalog tables."""

from tidyload.sinks.catalog import write_table

__all__ = [ "write_table"]
