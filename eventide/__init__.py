"""eventide: keyed event analytics on Spark.

Running and windowed aggregates, top-N rankings per window, page-view and
visitor counts, interval and latest-state joins, threshold and trend alerts,
event-sequence detection, late-data handling, and file, message-topic,
database and search-index outputs.  Every operator is a plain
``DataFrame -> DataFrame`` function built on Spark SQL; the streaming forms
run on Structured Streaming.
"""

__version__ = "0.1.0"
