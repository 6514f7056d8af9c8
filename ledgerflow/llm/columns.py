"""Names for helper columns beside a table's own."""

from __future__ import annotations

from collections.abc import Sequence


def free_prefix(columns: Sequence[str]) -> str:
    """A prefix that no column name starts with, whatever its case."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in columns):
        prefix += "_"
    return prefix
