"""Operators for preparing text corpora for language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and a
``(spark, folder)`` query that applies it to a whole table.
"""
