"""Reading inputs: tables in a folder, raw text lines, typed parses with a
quarantine for malformed rows, message-topic records and inline rows."""

from eventide.sources.tables import read_table, table_path, read_lines, inline_table
from eventide.sources.keyed_times import parse_keyed_times, keyed_time_rejects
from eventide.sources.topic import read_topic_values, parse_topic_readings, topic_rejects

__all__ = [
    "read_table", "table_path", "read_lines", "inline_table",
    
    "parse_keyed_times", "keyed_time_rejects",
    "read_topic_values", "parse_topic_readings", "topic_rejects",
]
