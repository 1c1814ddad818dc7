"""Tables stored as folders of part files give the same rows as single files."""

import pytest

from eventflow.plans import inspect, landing, loading
from eventflow.plans.inputs import TABLES, load
from tests.oracle import spark_rows

JOBS = [
    landing.batch_topic_to_warehouse,
    landing.stream_topic_to_warehouse,
    landing.backfill_time_range,
    landing.relay_notices_to_topic,
    landing.notices_to_warehouse,
    loading.relay_inserts_to_topic,
    loading.source_rows_to_warehouse,
    loading.csv_to_warehouse,
    inspect.capture_inserts_since,
    inspect.undelivered_events,
]


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        load(spark, sf0001, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_part_files_give_the_same_rows(spark, sf0001, parts, job):
    whole, split = (sorted(map(repr, spark_rows(job(spark, folder)))) for folder in (sf0001, parts))
    assert whole and whole == split


def test_all_micro_batches_are_counted(spark, sf0001, parts, monkeypatch):
    monkeypatch.setattr(landing, "FILES_PER_TRIGGER", 1)
    counts = landing.micro_batch_row_counts(spark, parts).collect()
    assert len(counts) == 3
    assert sum(r.rows_appended for r in counts) == landing.batch_topic_to_warehouse(spark, sf0001).count()
