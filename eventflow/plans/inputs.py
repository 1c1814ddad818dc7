"""The input tables of a folder and the run-scoped places jobs write to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventflow.schemas import (
    CSV_LINES_SCHEMA,
    EVENT_TOPIC,
    NOTICES_SCHEMA,
    SOURCE_SCHEMA,
    TOPIC_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from eventflow.sources.operational import OperationalTable
from eventflow.sources.topics import TopicEndpoint, parquet_topic
from eventflow.streaming.sink import run_to_completion
from eventflow.workspace import new_namespace, new_run_dir

TABLES = ["source_rows", "csv_lines", "notices", "topic_records", "landed_rows"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_files(folder: str, name: str) -> str:
    """A pattern that matches just the table's own path. Unlike the plain path it can be
    streamed whether the table is a single file or a folder of part files."""
    return f"{table_path(folder, name)[:-1]}[t]"


# Files a stream over a stored table takes into one micro-batch.
FILES_PER_TRIGGER = 256


# Declared schemas of the pipeline's tables. Reading with them fixes the types (zone-less
# event times stay zone-less whatever the session's Parquet settings) and skips inference.
SCHEMAS = {
    "source_rows": SOURCE_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "notices": NOTICES_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "landed_rows": WAREHOUSE_SCHEMA,
}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def topic_of(folder: str, topic: str = EVENT_TOPIC) -> TopicEndpoint:
    """The folder's topic dump as a topic endpoint (batch or stream)."""
    return parquet_topic(table_files(folder, "topic_records"), topic=topic)


def source_table_of(spark: SparkSession, folder: str) -> OperationalTable:
    """The folder's operational table, read in place (never written)."""
    return OperationalTable(spark, table_files(folder, "source_rows"))


@dataclass
class Run:
    """Fresh folders and names for one run of a job."""

    spark: SparkSession
    root: str
    namespace: str

    @classmethod
    def start(cls, spark: SparkSession, label: str) -> "Run":
        return cls(spark, new_run_dir(spark, label), new_namespace(label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str = "events") -> str:
        return f"{self.namespace}.{name}"

    @property
    def warehouse_location(self) -> str:
        return self.path("warehouse")

    def topic(self, topic: str = EVENT_TOPIC) -> TopicEndpoint:
        return parquet_topic(self.path("topic"), topic=topic)


def finish(query: StreamingQuery | None) -> None:
    if query is not None:
        run_to_completion(query)
