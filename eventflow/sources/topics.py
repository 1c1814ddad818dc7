"""The message topic.

``kafka_topic`` builds the options of Spark's Kafka source and sink. ``parquet_topic`` is a
directory of topic records with the same columns, used where no broker is reachable; it is
read as a batch or as a file stream and written by batch appends.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.ranges import records_in_time_range
from eventflow.sources.operational import FILE_STREAM_MAX_AGE
from eventflow.schemas import EVENT_TOPIC, TOPIC_SCHEMA
from eventflow.workspace import path_exists

# Kafka's record columns under the names the rest of the pipeline uses.
_KAFKA_RENAMES = {"timestampType": "timestamp_type"}


@dataclass(frozen=True)
class TopicEndpoint:
    """Where a topic lives: a Spark format plus its options.

    For ``format="kafka"`` the options are Kafka source/sink options. For ``format="parquet"``
    ``path`` is the directory, or a pattern for a topic that is only read.
    """

    topic: str = EVENT_TOPIC
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None


def kafka_topic(
    bootstrap_servers: str,
    topic: str = EVENT_TOPIC,
    starting_offsets: str = "earliest",
    **options: str,
) -> TopicEndpoint:
    """A Kafka topic. Reads start at the earliest offset by default, so rows published before
    the first run are not lost, and a gap in the log fails the query rather than passing
    silently."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    opts.update({k: str(v) for k, v in options.items()})
    return TopicEndpoint(topic=topic, format="kafka", options=opts)


def parquet_topic(path: str, topic: str = EVENT_TOPIC) -> TopicEndpoint:
    """A topic kept as a directory of Parquet topic records."""
    return TopicEndpoint(topic=topic, format="parquet", path=path)


def kafka_read_options(endpoint: TopicEndpoint, streaming: bool, max_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``spark.read``/``readStream.format("kafka")`` subscribed to the topic."""
    opts = dict(endpoint.options)
    opts["subscribe"] = endpoint.topic
    if not streaming:
        opts.setdefault("endingOffsets", "latest")
    elif max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def kafka_write_options(endpoint: TopicEndpoint) -> dict[str, str]:
    """Options for the Kafka sink: the producer settings (``kafka.*``) and the topic."""
    opts = {k: v for k, v in endpoint.options.items() if k.startswith("kafka.")}
    opts["topic"] = endpoint.topic
    return opts


def kafka_time_range_options(endpoint: TopicEndpoint, t0: datetime | str, t1: datetime | str) -> dict[str, str]:
    """Batch-read options selecting, per partition, the offsets from the first record at or
    after ``t0`` to just before the first at or after ``t1``; a partition with no record at or
    after ``t0`` contributes nothing."""
    opts = kafka_read_options(endpoint, False)
    opts.pop("startingOffsets", None)
    opts.pop("endingOffsets", None)
    opts.update(
        {
            "startingTimestamp": str(_epoch_ms(t0)),
            "endingTimestamp": str(_epoch_ms(t1)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
    )
    return opts


def read_topic(spark: SparkSession, endpoint: TopicEndpoint, all_topics: bool = False) -> DataFrame:
    """The topic from its earliest to its latest offset, as a batch frame of topic records."""
    if endpoint.format == "kafka":
        df = spark.read.format("kafka").options(**kafka_read_options(endpoint, False)).load()
        return df.withColumnsRenamed(_KAFKA_RENAMES)
    df = spark.read.schema(TOPIC_SCHEMA).parquet(endpoint.path)
    return df if all_topics else df.where(F.col("topic") == F.lit(endpoint.topic))


def read_topic_stream(
    spark: SparkSession,
    endpoint: TopicEndpoint,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded table of topic records, from the earliest offset.

    ``max_per_trigger`` caps one micro-batch (offsets for Kafka, files for Parquet); it bounds
    batch size, never the data read overall.
    """
    if endpoint.format == "kafka":
        df = (
            spark.readStream.format("kafka")
            .options(**kafka_read_options(endpoint, True, max_per_trigger))
            .load()
        )
        return df.withColumnsRenamed(_KAFKA_RENAMES)
    # A stored topic is append-only: keep old files in view (see FILE_STREAM_MAX_AGE).
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", FILE_STREAM_MAX_AGE)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(endpoint.path).where(F.col("topic") == F.lit(endpoint.topic))


def _as_records(messages: DataFrame, endpoint: TopicEndpoint) -> DataFrame:
    """Messages as stored topic records. Partition and offset are a broker's to assign, so
    they are null here."""
    given = {
        "key": F.col("key"),
        "value": F.col("value"),
        "topic": F.lit(endpoint.topic),
        "timestamp": F.current_timestamp(),
        "timestamp_type": F.lit(0),
    }
    return messages.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA))


def publish(messages: DataFrame, endpoint: TopicEndpoint) -> None:
    """Write a batch frame of ``key``/``value`` messages to the topic. Errors propagate."""
    if endpoint.format == "kafka":
        messages.select("key", "value").write.format("kafka").options(**kafka_write_options(endpoint)).save()
        return
    _as_records(messages, endpoint).write.mode("append").parquet(endpoint.path)


def publish_stream(
    messages: DataFrame,
    endpoint: TopicEndpoint,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Continuously publish a streaming frame of messages; a publish error fails the query.

    Kafka's sink is at-least-once; so is the Parquet stand-in, whose batches are appended by
    ``foreachBatch``.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    )
    if endpoint.format == "kafka":
        return writer.format("kafka").options(**kafka_write_options(endpoint)).start()
    if path_exists(messages.sparkSession, endpoint.path) is False:
        # A topic nobody has published to yet is empty, not absent.
        messages.sparkSession.createDataFrame([], TOPIC_SCHEMA).write.mode("append").parquet(endpoint.path)
    return writer.foreachBatch(lambda batch, _: publish(batch, endpoint)).start()


def read_topic_time_range(
    spark: SparkSession, endpoint: TopicEndpoint, t0: datetime | str, t1: datetime | str
) -> DataFrame:
    """Records whose offsets lie in each partition's range chosen by record timestamp.

    A range starts at the first offset with a timestamp at or after ``t0`` and ends before the
    first one at or after ``t1`` (or at the partition's end). On Kafka the broker resolves the
    offsets (``startingTimestamp``/``endingTimestamp``, in epoch milliseconds); a table of
    topic records is bounded with one aggregation per partition.
    """
    if endpoint.format == "kafka":
        opts = kafka_time_range_options(endpoint, t0, t1)
        return spark.read.format("kafka").options(**opts).load().withColumnsRenamed(_KAFKA_RENAMES)
    return records_in_time_range(read_topic(spark, endpoint), t0, t1)


def _epoch_ms(t: datetime | str) -> int:
    if isinstance(t, str):
        t = datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)
