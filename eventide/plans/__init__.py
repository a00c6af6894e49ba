"""Ready-made jobs over a folder of tables.

Every query function takes ``(spark, folder)`` and returns a DataFrame;
``write_*`` functions run a query and store its outputs.  SQL constants
beside a query state the same result for a SQL engine over the same tables
and serve as its test."""
