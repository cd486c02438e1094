"""Writers: Parquet paths and catalog tables."""
from tributary.sinks.tables import write_table

__all__ = ["write_table"]
