"""Run one job over a folder of tables: ``python -m eventflow JOB FOLDER [--output PATH]``.

Under ``spark-submit`` the cluster's session settings apply; ``spark.checkpoint.dir`` must
name a shared folder. Without ``--output`` the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventflow.plans import history, inspect, landing, loading

JOBS = {
    "table_shapes": inspect.table_shapes_report,
    "preview_events": inspect.preview_events,
    "quantity_rule_violations": inspect.quantity_rule_report,
    "format_event_times": inspect.format_event_times,
    "conform_source_rows": inspect.conform_source_rows,
    "topic_partition_offsets": inspect.topic_partition_offsets,
    "scan_topic_text": inspect.scan_topic_text,
    "parse_topic_messages": inspect.parse_topic_messages,
    "malformed_message_report": inspect.malformed_message_report,
    "event_time_parse_failures": inspect.event_time_parse_failures,
    "capture_inserts_since": inspect.capture_inserts_since,
    "read_staged_csv": inspect.read_staged_csv,
    "load_counts_by_file": inspect.load_counts_by_file,
    "duplicate_deliveries": inspect.duplicate_deliveries,
    "topic_redeliveries": inspect.topic_redeliveries,
    "topic_lateness": inspect.topic_lateness,
    "hop_counts_by_day": inspect.hop_counts_by_day,
    "stream_topic_to_warehouse": landing.stream_topic_to_warehouse,
    "batch_topic_to_warehouse": landing.batch_topic_to_warehouse,
    "micro_batch_row_counts": landing.micro_batch_row_counts,
    "backfill_time_range": landing.backfill_time_range,
    "land_validated_events": landing.land_validated_events,
    "live_hourly_activity": landing.live_hourly_activity,
    "rebuild_event_history": history.rebuild_event_history,
    "relay_notices_to_topic": landing.relay_notices_to_topic,
    "notices_to_warehouse": landing.notices_to_warehouse,
    "load_staged_csv": loading.load_staged_csv,
    "export_source_csv": loading.export_source_csv,
    "csv_round_trip": loading.csv_round_trip,
    "json_round_trip": loading.json_round_trip,
    "shop_events_from_log": loading.shop_events_from_log,
    "relay_inserts_to_topic": loading.relay_inserts_to_topic,
    "source_rows_to_warehouse": loading.source_rows_to_warehouse,
    "csv_to_warehouse": loading.csv_to_warehouse,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument(
        "--checkpoint-dir",
        help="shared folder for checkpoints and run folders, used only when the session sets none",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventflow-{args.job}").getOrCreate()
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
