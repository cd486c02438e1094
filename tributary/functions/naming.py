"""The snake_case naming rule applied to every ingested dataset.

The rule is deliberately simple and sanitises nothing: it only inserts
underscores at case boundaries and lowercases.  Put one underscore before
each non-initial ASCII capital that either follows an ASCII lowercase letter
or digit, or is followed by an ASCII lowercase letter (and does not follow a
line break); then lowercase the whole name.  So ``HTTPResponseCode`` becomes
``http_response_code``, ``First_Name`` becomes ``first__name`` and
``Order Date`` becomes ``order _date``.  Downstream tables depend on these
exact names, quirks included.

Renaming touches only the plan's output names, never the rows, so it is a
single projection that Catalyst collapses into the scan's stage.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The places where an underscore goes: before a capital after a lowercase letter
# or digit, and before a capital that starts a word within a line.
BOUNDARY = "(?<=[a-z0-9])(?=[A-Z])|(?<=[^\\n])(?=[A-Z][a-z])"


def snake_case(name: str) -> str:
    """Return ``name`` converted by the naming rule described above."""
    return re.sub(BOUNDARY, "_", name).lower()


class ColumnNameCollision(ValueError):
    """Two source columns map to the same normalized name."""


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalize ``names``, failing when two of them end up alike.

    Spark would only notice the clash when writing; failing here names both
    source columns while nothing has been read yet.
    """
    seen: dict[str, str] = {}
    out = []
    for name in names:
        new = snake_case(name)
        # Spark resolves names case-insensitively by default, and the rule
        # lowercases anyway, so an exact comparison is sufficient.
        if new in seen:
            raise ColumnNameCollision(
                f"columns {seen[new]!r} and {name!r} both normalize to {new!r}"
            )
        seen[new] = name
        out.append(new)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every top-level column of ``df`` by the naming rule.

    Values, types, column order and nested field names are unchanged.  The
    rename is one ``toDF`` call, i.e. one projection in the plan.
    """
    return df.toDF(*normalized_names(df.columns))


def normalize_partition_names(partition_cols: str | Iterable[str] | None) -> list[str]:
    """Turn a partition list into normalized column names.

    Accepts comma-separated text (``"Region, FiscalYear,"``) or a list.  Names
    are trimmed, empty entries dropped, and each is normalized by the same
    rule as the columns, so callers may give either spelling.
    """
    if partition_cols is None:
        return []
    if isinstance(partition_cols, str):
        parts = partition_cols.split(",")
    else:
        parts = list(partition_cols)
    return [snake_case(p.strip()) for p in parts if p and p.strip()]


def snake_case_column(name: Column) -> Column:
    """The naming rule as a Spark expression, for names held in data."""
    return F.lower(F.regexp_replace(name, BOUNDARY, "_"))
