"""Stable tables, streams over folders of files, wall times and strict tags."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F

from runlens.functions.formatting import format_timestamp, parse_tags
from runlens.operators import run_quality
from runlens.plans import knowledge_base, run_insights, streams
from runlens.sources.tables import load_table, ntz_literal
from tests.compare import assert_same, spark_rows


def same(a, b):
    assert sorted(map(str, spark_rows(a)[1])) == sorted(map(str, spark_rows(b)[1]))


@pytest.fixture
def folders(spark, sf0001):
    """The tables as folders of several files each."""
    root = tempfile.mkdtemp(prefix="runlens-folders-")
    for name in ("jobs", "job_runs", "kb_files", "serving_log"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(2).write.parquet(f"{root}/{name}.parquet")
    return root


def test_late_success_retracts_an_alert(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="runlens-late-")
    run = load_table(spark, sf0001, "job_runs").limit(1).withColumn("job_id", F.lit(7).cast("long"))
    at = lambda n, status: run.withColumns({"run_id": F.lit(n).cast("long"), "status": F.lit(status), "start_time": ntz_literal(dt.datetime(2025, 1, 1, n))})
    at(1, "FAILED").union(at(3, "FAILED")).union(at(4, "FAILED")).write.parquet(f"{folder}/job_runs.parquet")
    assert [r.run_id for r in streams.stream_failure_alerts(spark, folder).collect()] == [4]
    at(2, "SUCCESS").write.mode("append").parquet(f"{folder}/job_runs.parquet")
    assert streams.stream_failure_alerts(spark, folder).count() == 0


def test_wall_times_in_a_zone_with_daylight_saving(spark, sf0001):
    jobs, runs = load_table(spark, sf0001, "jobs"), load_table(spark, sf0001, "job_runs")
    utc = run_quality.flag_runs(jobs, runs).where("size(reasons) > 0").count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(format_timestamp(ntz_literal("2024-03-10 02:30:00"))).first()[0] == "2024-03-10 02:30 UTC"
        assert run_quality.flag_runs(jobs, runs).where("size(reasons) > 0").count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("text,tags", [
    ('{"a":"1","b":2}', {"a": "1", "b": "2"}), ("{'a':'1'}", {}), ('{"a":"1"} xyz', {}), ('{"a":"1"},{"b":"2"}', {}),
    ("[1]", {}), ("{}", {}), ("", {}), (None, {}), ('{"a":"1"', {}), ('{"a":"1","a":"2"}', {"a": "2"}),
])
def test_tags_are_strict_json(spark, text, tags):
    assert spark.createDataFrame([(text,)], "tags string").select(parse_tags("tags")).first()[0] == tags


def test_new_jobs_match_their_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same(run_insights.run_duration_trend(spark, data_dir), data_dir, run_insights.RUN_DURATION_TREND_SQL)
        assert_same(knowledge_base.kb_stale_documents(spark, data_dir), data_dir, knowledge_base.KB_STALE_DOCUMENTS_SQL)
