"""Raw schemas, readers, writers and the run-folder layout."""

from starwright.sources.raw import RAW_TABLES, read_raw_table, read_raw_tables
from starwright.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_TABLES", "RAW_SCHEMAS", "read_raw_table", "read_raw_tables"]
