"""Column expressions shared by the operators; all run inside the JVM."""

from tillsync.functions.text import (
    double_text,
    timestamp_text,
    value_text,
    parse_strict_timestamp,
    is_integer_text,
)
from tillsync.functions.keys import line_key, trimmed_line, entries_of
from tillsync.functions.json import (
    parse_object,
    member,
    member_text,
    is_object,
)

__all__ = [
    "double_text",
    "timestamp_text",
    "value_text",
    "parse_strict_timestamp",
    "is_integer_text",
    "line_key",
    "trimmed_line",
    "entries_of",
    "parse_object",
    "member",
    "member_text",
    "is_object",
]
