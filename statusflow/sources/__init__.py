"""Readers of stored tables and parsers of captured payloads."""

from statusflow.sources.tables import (
    Shortcut,
    add_shortcuts,
    read_change_batches,
    read_table,
    stream_path,
    table_path,
)

__all__ = ["Shortcut", "add_shortcuts", "read_change_batches", "read_table", "stream_path", "table_path"]
