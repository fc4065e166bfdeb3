"""Readers for message tables, CSV exports and stop lists, and CSV sinks."""

from chatlens.sources.tables import read_table, ChatTables

__all__ = ["read_table", "ChatTables"
           ]
