"""Edges of the pipeline: staged files, the operational table, the topic and the warehouse.

Each edge takes a Spark format and its options (or a table name), so the same code drives a
production connector and a Parquet stand-in.
"""
