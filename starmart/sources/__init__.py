"""Source schemas, checked readers and table publishing."""

from .reader import SourceSchemaError, conform, read_source, read_sources, source_path
from .schemas import REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES
from .sink import is_published, publish, read_table, write_table

__all__ = [
    "REFERENCE_TABLES", "SOURCE_SCHEMAS", "SOURCE_TABLES", "SourceSchemaError",
    "conform", "is_published", "publish", "read_source", "read_sources",
    "read_table", "source_path", "write_table",
]
