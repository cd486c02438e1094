"""Column-level helpers: naming rules and provenance columns."""
from tributary.functions.naming import (
    normalize_column_names,
    normalize_partition_names,
    snake_case,
)

__all__ = [
    "normalize_column_names",
    "normalize_partition_names",
    "snake_case",
]
