"""Preparation of training text on Spark: tokens, near duplicates, filters, packing and search.

Nothing outside this package imports it. Every operator takes and returns DataFrames;
``queries`` holds the ready-made jobs over a folder of tables.
"""
