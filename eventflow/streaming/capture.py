"""Capture of newly inserted operational rows.

An insert-only table needs no trigger or notification channel: its new rows are its new
files. A file stream over the table delivers every row present at the first run and then each
appended row, once per checkpoint; updates and deletes are not captured because the table
receives none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.operational import OperationalTable


def capture_inserts(table: OperationalTable, max_files_per_trigger: int | None = None) -> DataFrame:
    """Inserted rows of ``table`` as a stream, full row image, all eight columns."""
    return table.read_stream(max_files_per_trigger)


def capture_to_table(
    table: OperationalTable,
    target_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Deliver captured rows into a Parquet directory with Spark's exactly-once file sink."""
    return (
        capture_inserts(table)
        .writeStream.format("parquet")
        .option("path", target_path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
