"""Reading the retail tables and writing job outputs."""

from storelens.sources.tables import (
    KEY_COLUMNS,
    SCHEMAS,
    TABLE_NAMES,
    RetailTables,
    SchemaMismatch,
    conform,
    read_table,
    register_database,
    retail_tables,
    table_path,
)

__all__ = [
    "KEY_COLUMNS", "SCHEMAS", "TABLE_NAMES", "RetailTables", "SchemaMismatch", "conform",
    "read_table", "register_database", "retail_tables", "table_path",
]
