"""The command-line runner knows every job and writes results as Parquet."""

from pyspark.sql import functions as F

from eventflow.__main__ import JOBS, main
from eventflow.plans.inputs import Run, load
from eventflow.sources.warehouse import read_table
from eventflow.streaming.__main__ import main as land


def test_cli_writes_a_job_result(spark, sf0001):
    assert len(JOBS) == 34
    out = Run.start(spark, "cli").path("out")
    main(["quantity_rule_violations", sf0001, "--output", out])
    assert spark.read.parquet(out).columns == ["insert_seq", "event_name", "item_quantity"]


def test_cli_keeps_the_sessions_checkpoint_folder(spark, sf0001):
    before = spark.conf.get("spark.checkpoint.dir")
    out = Run.start(spark, "cli").path("out2")
    main(["table_shapes", sf0001, "--output", out, "--checkpoint-dir", "/nonexistent/elsewhere"])
    assert spark.conf.get("spark.checkpoint.dir") == before
    assert spark.read.parquet(out).count() == 5


def test_landing_named_topics_resumes(spark, sf0001):
    """Each run adds what is new on its topic, and nothing when nothing is."""
    run = Run.start(spark, "cli_landing")
    records = load(spark, sf0001, "topic_records")
    early = F.col("timestamp") < "2026-03-10"
    for new in (records.where(early), records.where(~early), None):
        if new is not None:
            new.write.mode("append").parquet(run.path("topic"))
        for i, topic in enumerate(("shop.events", "shop.events.test")):
            table = run.table(f"topic_{i}")
            land([topic, table, run.checkpoint(topic), "--path", run.path("topic"), "--location", run.warehouse_location])
            arrived = spark.read.parquet(run.path("topic")).where(F.col("topic") == topic).count()
            assert read_table(spark, table).count() == arrived
