"""Topic -> warehouse landing, as a stream or as one batch.

Both forms run the same transformation (``records_to_warehouse``): decode, parse, flatten,
replace underscores in event names, widen the quantity, validate and read the event time.
Each record gives one warehouse row; nothing is de-duplicated or dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.messages import records_to_warehouse
from eventflow.schemas import WAREHOUSE_SCHEMA
from eventflow.sources.topics import TopicEndpoint, read_topic, read_topic_stream
from eventflow.sources.warehouse import append_rows, ensure_warehouse
from eventflow.streaming.sink import append_stream, run_to_completion


def run_pipeline(
    spark: SparkSession,
    endpoint: TopicEndpoint,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    source_tz: str = "UTC",
    location: str | None = None,
    on_batch: Callable[[int, int], None] | None = None,
    allow_new_checkpoint: bool = False,
    run: str | None = None,
) -> StreamingQuery:
    """Provision the target, then start the checkpointed topic-to-table stream.

    The namespace and table are created if absent (an existing table is kept as it is); a
    new checkpoint on a target that already holds streamed rows is refused. ``run`` names this
    run (see ``append_stream``).
    """
    ensure_warehouse(spark, table, WAREHOUSE_SCHEMA, location)
    records = read_topic_stream(spark, endpoint, max_per_trigger)
    rows = records_to_warehouse(records, topic=None, source_tz=source_tz)
    return append_stream(
        rows, table, checkpoint, trigger, on_batch=on_batch, allow_new_checkpoint=allow_new_checkpoint, run=run
    )


@dataclass(frozen=True)
class Landing:
    """A topic, the warehouse table it lands in, and the checkpoint that remembers how far."""

    topic: TopicEndpoint
    table: str
    checkpoint: str


def land_topics(spark: SparkSession, landings: Sequence[Landing], run: str | None = None, **options) -> None:
    """Land what is new on each topic in its table, all at the same time, then stop. ``run``
    names this run, and ``options`` are those of ``run_pipeline``. Every topic is landed even if
    one fails; the first failure is then raised."""
    queries = [run_pipeline(spark, at.topic, at.table, at.checkpoint, run=run, **options) for at in landings]
    failed = []
    for query in queries:
        try:
            run_to_completion(query)
        except Exception as error:
            failed.append(error)
    if failed:
        raise failed[0]


def run_batch(
    spark: SparkSession,
    endpoint: TopicEndpoint,
    table: str,
    source_tz: str = "UTC",
    location: str | None = None,
) -> int:
    """Land the whole topic, earliest to latest offset, in one batch; returns rows appended."""
    ensure_warehouse(spark, table, WAREHOUSE_SCHEMA, location)
    rows = records_to_warehouse(read_topic(spark, endpoint), topic=None, source_tz=source_tz)
    return append_rows(rows, table)
