"""Checkpointed streams: restart, new data, lost checkpoints, capture waves."""

import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans.inputs import Run, finish, load, topic_of
from eventflow.schemas import SOURCE_SCHEMA
from eventflow.sources.operational import OperationalTable
from eventflow.sources.topics import publish, read_topic
from eventflow.streaming import sink
from eventflow.streaming.capture import capture_to_table
from eventflow.streaming.pipeline import run_batch, run_pipeline
from eventflow.sources.warehouse import read_table
from eventflow.streaming.sink import CheckpointOfAnotherTarget, NewCheckpointOnStreamedTarget


def test_restart_adds_nothing_and_new_data_arrives_once(spark, sf0001):
    run = Run.start(spark, "restart")
    topic, table, ck = run.topic(), run.table(), run.checkpoint("landing")
    records = read_topic(spark, topic_of(sf0001)).select("key", "value")
    first, second = records.randomSplit([0.6, 0.4], seed=7)
    publish(first, topic)
    finish(run_pipeline(spark, topic, table, ck, location=run.warehouse_location))
    n1 = read_table(spark, table).count()
    assert n1 == first.count()
    finish(run_pipeline(spark, topic, table, ck, location=run.warehouse_location))
    assert read_table(spark, table).count() == n1
    publish(second, topic)
    # Ten repeated messages: nothing is de-duplicated.
    publish(first.limit(10), topic)
    finish(run_pipeline(spark, topic, table, ck, location=run.warehouse_location))
    assert read_table(spark, table).count() == records.count() + 10


def test_new_checkpoint_on_streamed_target_is_refused(spark, sf0001):
    run = Run.start(spark, "lost_checkpoint")
    table = run.table()
    finish(run_pipeline(spark, topic_of(sf0001), table, run.checkpoint("a"), location=run.warehouse_location))
    with pytest.raises(NewCheckpointOnStreamedTarget):
        run_pipeline(spark, topic_of(sf0001), table, run.checkpoint("b"), location=run.warehouse_location)
    # A second stream that is meant to share the table says so.
    n = read_table(spark, table).count()
    finish(run_pipeline(spark, topic_of(sf0001), table, run.checkpoint("b"),
                        location=run.warehouse_location, allow_new_checkpoint=True))
    assert read_table(spark, table).count() == 2 * n


def test_restart_after_a_crash_before_the_checkpoint_commits(spark, sf0001):
    run = Run.start(spark, "crash")
    table, ck = run.table(), run.checkpoint("a")
    finish(run_pipeline(spark, topic_of(sf0001), table, ck, location=run.warehouse_location))
    n = read_table(spark, table).count()
    # The table records batch 0, the checkpoint doesn't yet.
    for name in os.listdir(f"{ck}/commits"):
        os.rename(f"{ck}/commits/{name}", f"{ck}/{name}.before")
    finish(run_pipeline(spark, topic_of(sf0001), table, ck, location=run.warehouse_location))
    assert n > 0 and read_table(spark, table).count() == n


@pytest.mark.parametrize("fails", ["move_file", "set_table_property"])
def test_a_batch_broken_off_while_it_is_added_lands_once(spark, odd, monkeypatch, fails):
    run = Run.start(spark, "broken_batch")
    topic, table, ck = run.topic(), run.table(), run.checkpoint("a")
    publish(read_topic(spark, topic_of(odd)).select("key", "value").repartition(4), topic)
    calls, plain, counts = [], getattr(sink, fails), []

    def second_call_fails(*args):
        calls.append(args)
        if fails == "set_table_property" or len(calls) == 2:
            raise OSError("the job dies here")
        plain(*args)

    monkeypatch.setattr(sink, fails, second_call_fails)
    with pytest.raises(Exception, match="the job dies here"):
        finish(run_pipeline(spark, topic, table, ck, location=run.warehouse_location, run="one"))
    monkeypatch.setattr(sink, fails, plain)
    landed, all_rows = read_table(spark, table).count(), read_topic(spark, topic).count()
    assert 0 < landed < all_rows if fails == "move_file" else landed == all_rows
    for name in ("two", "three"):
        finish(run_pipeline(spark, topic, table, ck, location=run.warehouse_location, run=name, on_batch=lambda _, n: counts.append(n)))
        assert read_table(spark, table).count() == all_rows
    assert counts == [all_rows]
    runs = dict(map(tuple, sink.with_run(read_table(spark, table)).groupBy("run").count().collect()))
    assert runs == ({"one": landed, "two": all_rows - landed} if fails == "move_file" else {"one": all_rows})


def test_lost_checkpoint_made_anew_at_its_path_is_refused(spark, sf0001):
    run = Run.start(spark, "emptied_checkpoint")
    table, ck = run.table(), run.checkpoint("a")
    finish(run_pipeline(spark, topic_of(sf0001), table, ck, location=run.warehouse_location))
    os.rename(ck, f"{ck}-lost")
    os.mkdir(ck)
    with pytest.raises(NewCheckpointOnStreamedTarget):
        run_pipeline(spark, topic_of(sf0001), table, ck, location=run.warehouse_location)
    # Found again, at another path, it goes on.
    finish(run_pipeline(spark, topic_of(sf0001), table, f"{ck}-lost", location=run.warehouse_location))


def test_checkpoint_of_another_table_is_refused(spark, sf0001):
    run = Run.start(spark, "other_table")
    ck = run.checkpoint("a")
    finish(run_pipeline(spark, topic_of(sf0001), run.table("one"), ck, location=run.warehouse_location))
    with pytest.raises(CheckpointOfAnotherTarget):
        run_pipeline(spark, topic_of(sf0001), run.table("two"), ck, location=run.warehouse_location)


def test_batch_and_stream_writers_share_a_table(spark, sf0001):
    run = Run.start(spark, "mixed")
    table = run.table()
    n = run_batch(spark, topic_of(sf0001), table, location=run.warehouse_location)
    finish(run_pipeline(spark, topic_of(sf0001), table, run.checkpoint("s"), location=run.warehouse_location))
    assert read_table(spark, table).count() == 2 * n


def test_capture_delivers_each_insert_once_across_runs(spark, odd):
    run = Run.start(spark, "capture")
    rows = load(spark, odd, "source_rows").select(*SOURCE_SCHEMA.names)
    pivot = rows.agg(F.percentile_approx("insert_seq", 0.5)).first()[0]
    table = OperationalTable(spark, run.path("op"))
    target, ck = run.path("captured"), run.checkpoint("capture")
    rows.where(F.col("insert_seq") <= pivot).write.mode("append").parquet(table.path)
    finish(capture_to_table(table, target, ck))
    first = spark.read.parquet(target).count()
    assert first == rows.where(F.col("insert_seq") <= pivot).count()
    finish(capture_to_table(table, target, ck))
    assert spark.read.parquet(target).count() == first
    rows.where(F.col("insert_seq") > pivot).write.mode("append").parquet(table.path)
    finish(capture_to_table(table, target, ck))
    got = sorted(tuple(r) for r in spark.read.parquet(target).select(*SOURCE_SCHEMA.names).collect())
    assert got == sorted(tuple(r) for r in rows.collect())


def test_capture_since_bounds_reach_the_scan(spark, odd):
    table = OperationalTable(spark, f"{odd}/source_rows.parque[t]")
    everything, high = table.capture_since(None)
    total = everything.count()
    assert high == everything.agg(F.max("insert_seq")).first()[0]
    low = sorted(r[0] for r in everything.select("insert_seq").collect())[total // 2]
    part, high2 = table.capture_since(low)
    assert high2 == high and part.count() == total - (total // 2) - 1
    nothing, high3 = table.capture_since(high)
    assert nothing.count() == 0 and high3 == high
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(insert_seq" in plan


def test_identity_mark_keeps_appends_above_every_row(spark, odd):
    run = Run.start(spark, "identity")
    table = OperationalTable(spark, run.path("op"))
    rows = load(spark, odd, "source_rows").drop("insert_seq")
    table.reset()
    n1 = table.append(rows)
    first_high = table.max_seq()
    assert table.read().count() == n1 and first_high >= n1
    # Rows written by other means above the mark are still seen.
    extra = load(spark, odd, "source_rows").limit(3).withColumn("insert_seq", F.col("insert_seq") + F.lit(first_high))
    extra.select(*SOURCE_SCHEMA.names).write.mode("append").parquet(table.path)
    top = table.read().agg(F.max("insert_seq")).first()[0]
    assert table.max_seq() == top
    table.append(rows)
    seqs = [r[0] for r in table.read().select("insert_seq").collect()]
    assert len(seqs) == len(set(seqs)) == 2 * n1 + 3
    assert min(s for s in seqs if s > top) > top
    # A reset empties the table and its mark: identities start afresh.
    table.reset()
    table.append(rows.limit(5))
    assert sorted(r[0] for r in table.read().select("insert_seq").collect())[0] == 1
    # Capture bounds use the mark too.
    part, high = table.capture_since(2)
    assert high == table.max_seq() and part.count() == 3


def test_relay_resumes_after_the_last_captured_row(spark, odd):
    from eventflow.streaming.relay import relay_inserts

    run = Run.start(spark, "relay_restart")
    table = OperationalTable(spark, run.path("op"))
    rows = load(spark, odd, "source_rows").drop("insert_seq")
    table.reset()
    n = table.append(rows)
    topic, ck = run.topic(), run.checkpoint("relay")
    finish(relay_inserts(table, topic, ck, key=F.lit("key")))
    assert read_topic(spark, topic).count() == n
    finish(relay_inserts(table, topic, ck, key=F.lit("key")))
    assert read_topic(spark, topic).count() == n
    table.append(rows.limit(7))
    table.append(rows.limit(2))
    finish(relay_inserts(table, topic, ck, key=F.lit("key"), max_files_per_trigger=1))
    published = read_topic(spark, topic)
    assert published.count() == n + 9
    assert published.where(F.col("key").cast("string") != "key").count() == 0


def test_capture_keeps_files_arriving_with_old_times(spark, odd):
    import glob
    import os
    import time

    run = Run.start(spark, "old_files")
    table = OperationalTable(spark, run.path("op"))
    rows = load(spark, odd, "source_rows").select(*SOURCE_SCHEMA.names)
    target, ck = run.path("captured"), run.checkpoint("c")
    rows.limit(5).write.mode("append").parquet(table.path)
    finish(capture_to_table(table, target, ck))
    # A file copied in later that keeps a modification time a month old.
    before = set(glob.glob(os.path.join(table.path, "*.parquet")))
    rows.write.mode("append").parquet(table.path)
    month_ago = time.time() - 30 * 86400
    for f in set(glob.glob(os.path.join(table.path, "*.parquet"))) - before:
        os.utime(f, (month_ago, month_ago))
    finish(capture_to_table(table, target, ck))
    assert spark.read.parquet(target).count() == rows.count() + 5
