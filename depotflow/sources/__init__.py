"""Source tables: declared schemas, natural keys and readers."""

from depotflow.sources.schemas import DDL, NATURAL_KEYS, SLOT_COLUMNS, SOURCE_TABLES, schema_of
from depotflow.sources.tables import Sources, read_table, table_path

__all__ = ["DDL", "NATURAL_KEYS", "SLOT_COLUMNS", "SOURCE_TABLES", "Sources", "read_table",
           "schema_of", "table_path"]
