"""Checkpointed appends of a stream into a warehouse table, each row exactly once.

A micro-batch is first written to a folder beside the stream's checkpoint. When it is complete,
its files are moved into the table under names that state the stream, the batch and the run.
If the job dies at any point, the next run finds the batch: it finishes the moves that are left,
and a file that is there already isn't added again. The table's properties record the last
batch of each stream, so batches replayed later are skipped.

Streams are known by the id that Spark keeps in their checkpoint. So a checkpoint may move, and
an empty one at the path of a lost one is a new stream, which a table with streamed rows refuses:
the whole topic would land again.

Readers see a batch file by file while it is moved. This holds for tables kept as plain files
without partitions. Other tables get an ordinary append, which a crash before it is recorded
repeats once.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.sources.warehouse import (
    append_rows,
    counted,
    file_location,
    set_table_property,
    table_properties,
)
from eventflow.workspace import delete_folder, list_files, move_file, path_exists

SINK_PREFIX = "eventflow.sink."


class NewCheckpointOnStreamedTarget(RuntimeError):
    """A new checkpoint was given for a target that already holds streamed rows."""


class CheckpointOfAnotherTarget(RuntimeError):
    """The checkpoint has committed batches that the target knows nothing of."""


def stream_id(spark: SparkSession, checkpoint: str) -> str | None:
    """The id Spark gave the stream of this checkpoint; None if none has started."""
    path = f"{checkpoint.rstrip('/')}/metadata"
    if path_exists(spark, path) is False:
        return None
    return json.loads(spark.read.text(path).first()["value"])["id"]


def guard_checkpoint(spark: SparkSession, table: str, checkpoint: str, allow_new: bool = False) -> None:
    """Accept a checkpoint that ``table`` records, and the first one of a table without
    streamed rows.

    A checkpoint with commits the table has no record of fed another table, or this one before
    it was dropped: its stream would skip everything it delivered there."""
    streams = table_properties(spark, table, SINK_PREFIX)
    known = stream_id(spark, checkpoint)
    if known and SINK_PREFIX + known in streams:
        return
    if list_files(spark, f"{checkpoint.rstrip('/')}/commits"):
        raise CheckpointOfAnotherTarget(f"{checkpoint} has delivered rows, but not to {table}; start with a new checkpoint")
    if streams and not allow_new:
        raise NewCheckpointOnStreamedTarget(
            f"{table} already holds streamed rows; resume with the checkpoint that wrote them "
            f"instead of the new checkpoint {checkpoint}"
        )


def _complete(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    """The folder in which an earlier run left this batch complete, if any."""
    found = [f"{folder}/{name}" for name in list_files(spark, folder) if name.startswith(f"{batch_id}-")]
    return next((path for path in found if path_exists(spark, f"{path}/_SUCCESS")), None)


def _stage(batch: DataFrame, table: str, folder: str) -> int:
    """Write ``batch`` with the table's columns and types; returns its number of rows."""
    columns = [F.col(f.name).cast(f.dataType) for f in batch.sparkSession.table(table).schema]
    ready, observation = counted(batch.select(*columns))
    ready.write.parquet(folder)
    return int(observation.get["rows"])


def _add_files(spark: SparkSession, staged: str, location: str, batch_name: str, run: str) -> None:
    """Move the staged files of a batch into the table, but for those already there."""
    # Where moving means copying, a file may be there and still be staged.
    added = {name.partition("-part-")[2] for name in list_files(spark, location) if name.startswith(f"{batch_name}-")}
    for file in list_files(spark, staged):
        if file.removeprefix("part-") not in added:
            move_file(spark, f"{staged}/{file}", f"{location}/{batch_name}-run-{run}-{file}")


def batch_appender(
    table: str,
    checkpoint: str,
    on_batch: Callable[[int, int], None] | None = None,
    run: str | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: append the batch unless the table records it."""
    run = run or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = stream_id(spark, checkpoint)
        key = SINK_PREFIX + stream
        done = table_properties(spark, table, key).get(key)
        if done is not None and int(done) >= batch_id:
            return
        location, folder = file_location(spark, table), f"{checkpoint.rstrip('/')}/staged"
        if location is None:
            n, own = append_rows(batch, table), None
        else:
            batch_name, left = f"{stream}-batch-{batch_id}", _complete(spark, folder, batch_id)
            own = None if left else f"{folder}/{batch_id}-{uuid4().hex}"
            n = None if left else _stage(batch, table, own)
            _add_files(spark, left or own, location, batch_name, run)
            spark.catalog.refreshTable(table)
            if n is None:
                n = spark.table(table).where(F.col("_metadata.file_name").startswith(f"{batch_name}-")).count()
        set_table_property(spark, table, key, str(batch_id))
        if own:  # not needed once the batch is recorded
            delete_folder(spark, own)
        if on_batch is not None:
            on_batch(batch_id, n)

    return append


def with_run(rows: DataFrame, name: str = "run") -> DataFrame:
    """``rows``, as read from a warehouse table, with the run whose stream appended each; null
    for rows that came otherwise."""
    run = F.regexp_extract("_metadata.file_name", r"-batch-\d+-run-(.*?)-part-", 1)
    return rows.select(F.when(run != "", run).alias(name), *rows.columns)


def append_stream(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    on_batch: Callable[[int, int], None] | None = None,
    query_name: str | None = None,
    allow_new_checkpoint: bool = False,
    run: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed append of ``stream`` into ``table``; returns the running query.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``; the default
    processes what is available and stops (``availableNow``). Set ``allow_new_checkpoint``
    when a second, different stream is meant to write into a table others already stream to.
    ``run`` names this run, by default its start time; ``with_run`` tells later which run
    appended a row.
    """
    guard_checkpoint(stream.sparkSession, table, checkpoint, allow_new_checkpoint)
    writer = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_appender(table, checkpoint, on_batch, run))
        .trigger(**(trigger or {"availableNow": True}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish, however long; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
