"""Table schemas, typed loading and sinks."""

from brigade.sources.schemas import SCHEMAS, TABLE_NAMES, STORED_TABLES
from brigade.sources.tables import load_tables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "STORED_TABLES", "load_tables", "read_table"]
