"""Land a topic in a warehouse table: ``python -m eventflow.streaming TOPIC TABLE CHECKPOINT``
with either ``--servers`` (Kafka) or ``--path`` (a folder of topic records).

Each run takes what has arrived since the last run with the same checkpoint, then stops. The
table is created if it is absent. Use a shared folder as the checkpoint.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.sources.topics import kafka_topic, parquet_topic
from eventflow.streaming.pipeline import Landing, land_topics


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventflow.streaming", description=__doc__)
    parser.add_argument("topic")
    parser.add_argument("table", help="namespace.table")
    parser.add_argument("checkpoint", help="folder that remembers how far this table has come")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--path", help="folder of topic records as Parquet")
    parser.add_argument("--max-per-trigger", type=int, help="most offsets (Kafka) or files in one micro-batch")
    parser.add_argument("--location", help="where a new namespace keeps its tables")
    parser.add_argument("--run", help="name of this run, kept with the rows it appends (default: its start time)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"land-{args.topic}").getOrCreate()
    topic = kafka_topic(args.servers, args.topic) if args.servers else parquet_topic(args.path, args.topic)
    land_topics(
        spark, [Landing(topic, args.table, args.checkpoint)], args.run, max_per_trigger=args.max_per_trigger, location=args.location
    )


if __name__ == "__main__":
    main()
