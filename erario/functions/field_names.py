"""Map extra source fields to column names and back.

Spark treats ``Fonte`` and ``fonte`` as the same column, and some characters are invalid in column
names. Each field name is therefore encoded in snake case, reversibly and independently of other
fields: ``dataPagamento`` becomes ``x_data_pagamento``.
"""

import re

PREFIX = "x_"


def column_of(field: str) -> str:
    """Encode an extra field's name as a column name."""

    def escape(match: re.Match) -> str:
        char = match[0]
        return f"_{char.lower()}" if re.fullmatch("[A-Z_]", char) else f"_{ord(char)}_"

    return PREFIX + re.sub("[^a-z0-9]", escape, field)


def field_of(column: str) -> str:
    """Decode a column name back to the source field name."""

    def unescape(match: re.Match) -> str:
        return chr(int(match[1])) if match[1] else match[2].upper()

    return re.sub(r"_(?:(\d+)_|([a-z_]))", unescape, column.removeprefix(PREFIX))


def get_extra_columns(columns: list[str]) -> list[str]:
    """Return the columns that hold extra source fields."""
    return [column for column in columns if column.startswith(PREFIX)]
