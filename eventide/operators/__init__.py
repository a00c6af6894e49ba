"""DataFrame operators: windows, rankings, running aggregates, joins,
alerts, patterns, late-data handling, routing and user functions.

Each operator takes DataFrames and column names and returns a DataFrame;
keys, time column, sizes and thresholds are arguments."""
