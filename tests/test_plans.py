"""Plan shapes: the landing transformation is one narrow stage with one JSON parse, no
shuffle and no Python; scans read only the columns they need."""

from eventflow.operators.messages import records_to_warehouse
from eventflow.plans import inspect
from eventflow.plans.inputs import topic_of
from eventflow.sources.topics import read_topic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_plan_is_narrow(spark, sf0001):
    rows = records_to_warehouse(read_topic(spark, topic_of(sf0001)), topic=None)
    plan = _plan(rows)
    assert "Exchange" not in plan
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop.events)]" in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(inspect.quantity_rule_report(spark, sf0001))
    assert "ReadSchema: struct<insert_seq:bigint,event_name:string,item_quantity:int>" in plan


def test_preview_is_a_top_k(spark, sf0001):
    plan = _plan(inspect.preview_events(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_staged_header_join_is_broadcast_when_small(spark, sf0001):
    plan = _plan(inspect.read_staged_csv(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "PythonUDF" not in plan


def test_small_side_over_the_limit_is_shuffled(spark):
    from pyspark.sql import functions as F

    from eventflow.operators.joins import join_small_side

    big = spark.range(1000).select((F.col("id") % 7).alias("k"), "id")
    small = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    broadcast = join_small_side(big, small, on=["k"])
    shuffled = join_small_side(big, small, on=["k"], max_broadcast_bytes=0)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert "BroadcastExchange" not in shuffled._jdf.queryExecution().sparkPlan().toString()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def test_streamed_micro_batch_plan_is_narrow(spark, sf0001, capsys):
    from eventflow.plans.inputs import Run, finish
    from eventflow.sources.topics import read_topic_stream

    run = Run.start(spark, "stream_plan")
    rows = records_to_warehouse(read_topic_stream(spark, topic_of(sf0001)), topic=None)
    query = (
        rows.writeStream.format("noop")
        .option("checkpointLocation", run.checkpoint("plan"))
        .trigger(availableNow=True)
        .start()
    )
    finish(query)
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    assert "from_json" in plan and plan.count("from_json") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan
