"""Outputs: partitioned tables and quarantines, routed folders, a message
topic, a database upsert and a search index."""

from eventide.sinks.files import write_table, write_routes

__all__ = ["write_table", "write_routes"]
