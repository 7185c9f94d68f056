"""Streaming jobs: final results equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runlens.plans import knowledge_base as kbp
from runlens.plans import run_history as rh
from runlens.plans import streams as sp
from runlens.sources.tables import load_table
from runlens.streaming import continuous
from tests.compare import assert_same, spark_rows, _norm
from collections import Counter


def _split_into_files(spark, data_dir, table, parts, order_col):
    """Copy a table into ``parts`` files in arrival order, so a stream sees several batches."""
    folder = tempfile.mkdtemp(prefix=f"stream-in-{table}-")
    df = load_table(spark, data_dir, table).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    step = -(-n // parts)
    files = []
    for k in range(parts):
        sub = f"{folder}/part{k}"
        df.orderBy("_i").limit(step * (k + 1)).subtract(df.orderBy("_i").limit(step * k)).drop("_i").coalesce(1).write.parquet(sub)
        files.append(sub)
    return folder, files


def _same(a, b):
    ca, cb = Counter(_norm(tuple(r)) for r in a.collect()), Counter(_norm(tuple(r)) for r in b.collect())
    assert ca == cb, (sum(ca.values()), sum(cb.values()), list((ca - cb).elements())[:3], list((cb - ca).elements())[:3])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_job_stats_equals_batch(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _same(sp.stream_job_stats(spark, data_dir), rh.job_stats(spark, data_dir))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_latency_and_alerts_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(sp.stream_hourly_latency(spark, data_dir), data_dir, sp.STREAM_HOURLY_LATENCY_SQL)
    assert_same(sp.stream_failure_alerts(spark, data_dir), data_dir, sp.STREAM_FAILURE_ALERTS_SQL)


def _index_rows(df):
    return df.select("source_file", "chunk_index", "job_id", "job_name", "content", "embedding")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_index_equals_refresh(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    _same(_index_rows(sp.stream_vector_index(spark, data_dir)), _index_rows(kbp.refresh_vector_index(spark, data_dir)))


def test_restart_gives_same_result(spark, sf0001):
    """Stop after some input, add the rest, restart from the checkpoint: nothing lost or doubled."""
    src, parts = _split_into_files(spark, sf0001, "job_runs", 4, "run_id")
    stream_dir = tempfile.mkdtemp(prefix="stream-restart-")
    paths = continuous.StreamPaths(stream_dir)
    jobs = load_table(spark, sf0001, "jobs")
    live = tempfile.mkdtemp(prefix="stream-live-")

    def arrive(part):
        for f in glob.glob(f"{part}/*.parquet"):
            shutil.copy(f, f"{live}/{os.path.basename(part)}-{os.path.basename(f)}")

    for p in parts[:2]:
        arrive(p)
    continuous.stream_job_stats(spark, jobs, live, paths, files_per_batch=1)
    for p in parts[2:]:
        arrive(p)
    again = continuous.stream_job_stats(spark, jobs, live, paths, files_per_batch=1)
    _same(again, rh.job_stats(spark, sf0001))
    alerts_paths = continuous.StreamPaths(tempfile.mkdtemp(prefix="stream-alerts-"))
    continuous.stream_failure_alerts(spark, live, alerts_paths, files_per_batch=1)
    assert_same(continuous.stream_failure_alerts(spark, live, alerts_paths, files_per_batch=1), sf0001, sp.STREAM_FAILURE_ALERTS_SQL)


def test_replaced_single_file_is_read_again(spark, sf0001, tmp_path):
    log = pq.read_table(f"{sf0001}/serving_log.parquet")
    for part in (log.slice(0, 20), log):
        pq.write_table(part, tmp_path / "serving_log.parquet")
        found = sp.stream_hourly_latency(spark, str(tmp_path)).agg(F.sum("requests")).first()[0]
        assert found == len(set(part["request_id"].to_pylist()))
