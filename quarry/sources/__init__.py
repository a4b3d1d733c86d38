"""Table sources and sinks."""

from quarry.sources.tables import SCHEMAS, PRODUCT_FLAGS, read_table

__all__ = ["SCHEMAS", "PRODUCT_FLAGS", "read_table"]
