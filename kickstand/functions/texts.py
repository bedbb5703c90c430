"""Pack several string columns into one to reduce row size in large shuffles and sorts.

Each string column adds about 12 bytes of overhead per row, which exceeds the length of most labels.
"""

from __future__ import annotations

from collections.abc import Sequence

_SEPARATOR, _MARK = r"'\u0000'", r"'\u0001'"

# Escape sequences for the separator and marker. Both preserve sort order and sort after the separator.
_ESCAPED_SEPARATOR = r"'\u0001\u0001'"
_ESCAPED_MARK = r"'\u0001\u0002'"


def pack_texts_sql(columns: Sequence[str]) -> str:
    """Return SQL that packs string columns into one string, preserving their multi-column sort order (nulls first)."""
    escaped = (
        f"replace(replace({name}, {_MARK}, {_ESCAPED_MARK}), {_SEPARATOR}, {_ESCAPED_SEPARATOR})"
        for name in columns
    )
    # Prefix each value with a marker to distinguish an empty string from null.
    parts = ", ".join(f"coalesce({_MARK} || {expr}, '')" for expr in escaped)
    return f"concat_ws({_SEPARATOR}, {parts})"


def unpack_text_sql(packed: str, position: int) -> str:
    """Return SQL that extracts the value at a 1-based position from a string packed by `pack_texts_sql`."""
    part = f"nullif(substring_index(substring_index({packed}, {_SEPARATOR}, {position}), {_SEPARATOR}, -1), '')"
    return f"replace(replace(substr({part}, 2), {_ESCAPED_SEPARATOR}, {_SEPARATOR}), {_ESCAPED_MARK}, {_MARK})"
