"""An hourly table of shop activity, kept current while events arrive.

Streaming state holds every event once, however late or often it is delivered, and the totals of
every hour. Each micro-batch gives all totals anew, and they replace the table's rows at once. So
a batch that is repeated after a failure changes nothing.

The state grows with the number of distinct events; on a cluster keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.rules import has_value
from eventflow.operators.messages import records_to_warehouse
from eventflow.schemas import EVENT_COLUMNS, WAREHOUSE_SCHEMA
from eventflow.sources.topics import TopicEndpoint, read_topic_stream
from eventflow.sources.warehouse import ensure_warehouse, replace_rows
from eventflow.workspace import delete_folder

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        WAREHOUSE_SCHEMA["category"],
        WAREHOUSE_SCHEMA["event_name"],
        T.StructField("events", T.LongType()),
        T.StructField("units", T.LongType()),
    ]
)


def hourly_activity(events: DataFrame) -> DataFrame:
    """Events and units sold for each UTC hour, category and event name. Equal rows are one
    event, a null quantity is no units, and rows of nulls alone don't count."""
    seconds = F.unix_seconds("event_time")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    known = events.select(*EVENT_COLUMNS).where(has_value(EVENT_COLUMNS))
    groups = known.dropDuplicates().groupBy(hour.alias("hour"), "category", "event_name")
    return groups.agg(F.count("*").alias("events"), F.sum(F.coalesce("item_quantity", F.lit(0))).alias("units"))


def keep_hourly_activity(
    spark: SparkSession,
    endpoint: TopicEndpoint,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_per_trigger: int | None = None,
    source_tz: str = "UTC",
    location: str | None = None,
) -> StreamingQuery:
    """Start the stream that keeps ``table`` current; the table is created if absent. Its rows
    are replaced by what the topic holds, so it should belong to this stream alone."""
    ensure_warehouse(spark, table, ACTIVITY_SCHEMA, location)
    records = read_topic_stream(spark, endpoint, max_per_trigger)
    activity = hourly_activity(records_to_warehouse(records, topic=None, source_tz=source_tz))
    made: list[str] = []

    def update(rows: DataFrame, _: int) -> None:
        made.append(replace_rows(rows, table))
        if len(made) > 2:  # readers may still be at the last one
            delete_folder(spark, made.pop(0))

    writer = activity.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(update).trigger(**(trigger or {"availableNow": True})).start()
