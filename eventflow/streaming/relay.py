"""Relays into the message topic.

``relay_inserts`` publishes each captured operational row as one JSON message.
``relay_notices`` forwards received change notifications with their payload unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.messages import to_messages
from eventflow.schemas import EVENT_CHANNEL
from eventflow.sources.operational import OperationalTable
from eventflow.sources.topics import TopicEndpoint, publish, publish_stream
from eventflow.streaming.capture import capture_inserts


def relay_inserts(
    table: OperationalTable,
    endpoint: TopicEndpoint,
    checkpoint: str,
    key: Column | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream every inserted row to the topic as one message (rows present before the first
    run included); a restart resumes after the last captured row. ``max_files_per_trigger``
    splits a large backlog into bounded micro-batches."""
    captured = capture_inserts(table, max_files_per_trigger)
    return publish_stream(to_messages(captured, key=key), endpoint, checkpoint, trigger)


def notices_to_messages(notices: DataFrame, channel: str = EVENT_CHANNEL, key: Column | None = None) -> DataFrame:
    """Notices of ``channel`` (exact match) as messages: the payload unchanged as UTF-8 bytes.
    Nothing is parsed, validated or dropped; repeats stay."""
    k = F.lit("key") if key is None else key
    return notices.where(F.col("channel") == F.lit(channel)).select(
        k.cast("string").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )


def relay_notices(
    notices: DataFrame,
    endpoint: TopicEndpoint,
    checkpoint: str | None = None,
    channel: str = EVENT_CHANNEL,
    key: Column | None = None,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Forward each notice once. A streaming frame of notices is checkpointed; a batch frame
    is published in one write."""
    messages = notices_to_messages(notices, channel, key)
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming relay needs a checkpoint")
        return publish_stream(messages, endpoint, checkpoint, trigger)
    publish(messages, endpoint)
    return None
