"""Read-only reports: table shapes, previews, rule checks, topic summaries and parsing
diagnostics. None of them writes anything."""

from __future__ import annotations

from pkgutil import get_data

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.csv import strip_final_cr
from eventflow.functions.text import decode_utf8
from eventflow.functions.times import format_event_time, parse_event_time, utc_date
from eventflow.operators.messages import (
    clean_messages,
    conform_to_warehouse,
    decode_records,
    parse_values,
    records_to_warehouse,
    select_topic,
)
from eventflow.operators.reports import (
    all_fields_null,
    keys_by_type,
    lateness_by_partition,
    redeliveries,
    repeated_rows,
    partition_summary,
    preview,
    quantity_rule_violations,
    rejected_event_times,
    table_shapes,
)
from eventflow.plans.inputs import TABLES, load, source_table_of
from eventflow.schemas import EVENT_CHANNEL, EVENT_COLUMNS, SEQ_COLUMN, WAREHOUSE_SCHEMA
from eventflow.sources.staged_csv import parse_staged_lines

# The zone whose wall-clock times the operational rows hold, for conform_source_rows.
SOURCE_ZONE = "Asia/Bangkok"

# Cursor of capture_inserts_since: None captures from the beginning.
CAPTURE_LOW: int | None = None


def table_shapes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and column count of each input table."""
    return table_shapes({name: load(spark, folder, name) for name in TABLES})


TABLE_SHAPES_SQL = """
SELECT 'source_rows' AS table_name, count(*)::BIGINT AS row_count, 8 AS column_count FROM source_rows
UNION ALL SELECT 'csv_lines', count(*), 3 FROM csv_lines
UNION ALL SELECT 'notices', count(*), 4 FROM notices
UNION ALL SELECT 'topic_records', count(*), 7 FROM topic_records
UNION ALL SELECT 'landed_rows', count(*), 7 FROM landed_rows
"""


def preview_events(spark: SparkSession, folder: str) -> DataFrame:
    """The first five operational rows in insert order."""
    return preview(load(spark, folder, "source_rows"), 5, [SEQ_COLUMN])


PREVIEW_EVENTS_SQL = "SELECT * FROM source_rows ORDER BY insert_seq LIMIT 5"


def quantity_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows whose quantity breaks the purchase rule."""
    return quantity_rule_violations(load(spark, folder, "source_rows"))


QUANTITY_RULE_VIOLATIONS_SQL = """
SELECT insert_seq, event_name, item_quantity FROM source_rows
WHERE item_quantity IS NULL
   OR (event_name IS NOT DISTINCT FROM 'Purchase_item' AND item_quantity NOT BETWEEN 1 AND 5)
   OR (event_name IS DISTINCT FROM 'Purchase_item' AND item_quantity <> 0)
"""


def format_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each operational row's event time in the staged-file text form."""
    rows = load(spark, folder, "source_rows")
    return rows.select(SEQ_COLUMN, format_event_time("event_time").alias("event_time_text"))


FORMAT_EVENT_TIMES_SQL = """
SELECT insert_seq, strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS event_time_text FROM source_rows
"""


def conform_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Operational rows in warehouse types, their times read in the source zone."""
    rows = load(spark, folder, "source_rows")
    return conform_to_warehouse(rows, source_tz=SOURCE_ZONE, keep=[SEQ_COLUMN])


CONFORM_SOURCE_ROWS_SQL = f"""
SELECT insert_seq, event_id, name, event_name, category, item_id,
       item_quantity::BIGINT AS item_quantity,
       timezone('{SOURCE_ZONE}', event_time) AS event_time
FROM source_rows
"""


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset and time bounds, null keys and values."""
    return partition_summary(load(spark, folder, "topic_records"))


TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*)::BIGINT AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values
FROM topic_records GROUP BY topic, "partition"
"""


def scan_topic_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the event topic with key and payload as text, for inspection."""
    records = select_topic(load(spark, folder, "topic_records"))
    return decode_records(records, keep=["partition", "offset", "timestamp"])


def parse_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each event-topic record's payload parsed into the seven message fields, no clean-up."""
    records = select_topic(load(spark, folder, "topic_records"))
    return parse_values(records, keep=["partition", "offset"])


def malformed_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Event-topic records whose payload yields no field at all (they land as null rows)."""
    records = select_topic(load(spark, folder, "topic_records"))
    parsed = parse_values(records.withColumn("_text", decode_utf8("value")), keep=["partition", "offset", "_text"], value="_text")
    return parsed.where(all_fields_null()).select("partition", "offset", F.col("_text").alias("value"))


def event_time_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Event-topic records whose event-time text is present but not an accepted time."""
    records = select_topic(load(spark, folder, "topic_records"))
    return rejected_event_times(parse_values(records, keep=["partition", "offset"]), keep=["partition", "offset"])


def topic_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and JSON types that producers send to the event topic, since when, and which of the
    seven event fields their messages lack."""
    return keys_by_type(select_topic(load(spark, folder, "topic_records")))


def undelivered_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events on the topic that the warehouse lacks in exactly this form: how often
    they were sent, whether another form of the same event landed (``changed``), and whether
    the warehouse covers their time, so that they are lost rather than not yet due."""
    landed = load(spark, folder, "landed_rows")
    sent = records_to_warehouse(load(spark, folder, "topic_records"))
    both = sent.withColumn("sent", F.lit(1)).unionByName(landed.withColumn("sent", F.lit(0)))
    missing = (
        both.groupBy(*WAREHOUSE_SCHEMA.names)
        .agg(F.sum("sent").alias("messages"), F.count_if(F.col("sent") == 0).alias("landed"))
        .where("landed = 0")
        .drop("landed")
    )
    first, last = landed.agg(F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))).first()
    known = landed.select(F.col("event_id").alias("landed_id")).where("landed_id is not null").distinct()
    covered = F.unix_micros("event_time").between(F.lit(first).cast("bigint"), F.lit(last).cast("bigint"))
    return missing.join(known, F.col("event_id") == F.col("landed_id"), "left").select(
        *WAREHOUSE_SCHEMA.names,
        "messages",
        F.col("landed_id").isNotNull().alias("changed"),
        F.coalesce(covered, F.lit(False)).alias("in_landed_range"),
    )


def capture_inserts_since(spark: SparkSession, folder: str, low: int | None = CAPTURE_LOW) -> DataFrame:
    """Operational rows inserted after cursor ``low``, each carrying the new cursor ``high``."""
    rows, high = source_table_of(spark, folder).capture_since(low)
    return rows.withColumn("high", F.lit(high).cast("bigint"))


CAPTURE_INSERTS_SINCE_SQL = """
SELECT *, max(insert_seq) OVER () AS high FROM source_rows
"""


def read_staged_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Staged CSV files as typed event rows, bound by header name, with file and line."""
    return parse_staged_lines(load(spark, folder, "csv_lines"))


# The staged-file rules restated in DuckDB SQL (regular expressions and list functions).
READ_STAGED_CSV_SQL = get_data("eventflow.plans", "staged_csv.sql").decode()


def load_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a load appends from each staged file: its non-empty lines after the header."""
    lines = load(spark, folder, "csv_lines")
    is_data = (F.col("line_no") > 1) & (strip_final_cr("line") != "")
    return lines.groupBy("file_name").agg(F.count_if(is_data).cast("bigint").alias("rows_loaded"))


LOAD_COUNTS_BY_FILE_SQL = r"""
SELECT file_name,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '')::BIGINT AS rows_loaded
FROM csv_lines GROUP BY file_name
"""


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse rows as found that landed more than once (all seven values equal), with
    their number of copies: the cost of at-least-once delivery so far."""
    return repeated_rows(load(spark, folder, "landed_rows"), EVENT_COLUMNS)


DUPLICATE_DELIVERIES_SQL = """
SELECT event_id, name, event_name, category, item_id, item_quantity, event_time,
       count(*)::BIGINT AS copies
FROM landed_rows GROUP BY ALL HAVING count(*) > 1
"""


def topic_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event-topic messages delivered more than once (equal partition, key and value), with
    delivery count and offset bounds; key and value as text."""
    records = select_topic(load(spark, folder, "topic_records"))
    return redeliveries(records).select(
        "partition",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
        "deliveries",
        "first_offset",
        "last_offset",
    )


# A message is late when it was produced more than this long after its event.
LATE_AFTER_SECONDS = 3600


def topic_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per event-topic partition: messages with an accepted event time, how many were produced
    more than an hour after the event, how many before it (clock skew), and the largest lag."""
    records = select_topic(load(spark, folder, "topic_records"))
    keep = ["partition", "timestamp"]
    landed = clean_messages(parse_values(records, keep=keep), keep=keep)
    return lateness_by_partition(landed, LATE_AFTER_SECONDS)


def hop_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Events per UTC event day at each hop: staged files, operational table, change notices,
    topic and warehouse. Rows whose time is missing or unreadable count under a null day.
    One aggregation per hop, combined map-side, so a busy day costs one partial row per task."""
    notices = load(spark, folder, "notices").where(F.col("channel") == F.lit(EVENT_CHANNEL))
    hops = {
        "staged_csv": parse_staged_lines(load(spark, folder, "csv_lines")).select(
            F.col("event_time").cast("date").alias("event_date")
        ),
        "operational": load(spark, folder, "source_rows").select(
            F.col("event_time").cast("date").alias("event_date")
        ),
        "change_notices": parse_values(notices, value="payload").select(
            parse_event_time("event_time").cast("date").alias("event_date")
        ),
        "topic": parse_values(select_topic(load(spark, folder, "topic_records"))).select(
            parse_event_time("event_time").cast("date").alias("event_date")
        ),
        "warehouse": load(spark, folder, "landed_rows").select(utc_date("event_time").alias("event_date")),
    }
    counts = [
        df.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows")).select(
            "event_date", F.lit(hop).alias("hop"), "rows"
        )
        for hop, df in hops.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
