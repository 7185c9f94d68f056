"""Streaming jobs over a data folder: each table is read as a stream to its present end.

Each job takes ``(spark, data_dir)`` and keeps its checkpoint and published versions in one
folder for that ``data_dir``. A later call resumes from the saved progress, reads only new files
and returns the newest published result. Where a table is a single file that has been replaced, it
starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.session import stable_dir
from runlens.sources.tables import load_table
from runlens.streaming import continuous


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None, str]:
    """The folder to stream a table from, the file name to keep if other tables share it, and what progress belongs to.

    A table that is a folder of files is streamed itself, whatever its files are called.
    """
    folder, file = data_dir.rstrip("/"), f"{name}.parquet"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file}")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return f"{folder}/{file}", None, folder
    return folder, file, f"{folder}@{status.getLen()}-{status.getModificationTime()}"


def stream_job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-job run statistics kept current from the run-history stream."""
    source, name, version = _source(spark, data_dir, "job_runs")
    paths = continuous.StreamPaths(stable_dir(spark, "stream-job-stats", version))
    return continuous.stream_job_stats(spark, load_table(spark, data_dir, "jobs"), source, paths, glob=name)


def stream_hourly_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests and mean latency kept current from the request-log stream."""
    source, name, version = _source(spark, data_dir, "serving_log")
    paths = continuous.StreamPaths(stable_dir(spark, "stream-latency", version))
    return continuous.stream_hourly_latency(spark, source, paths, glob=name)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for three or more consecutive failures, kept current from the run stream."""
    source, name, version = _source(spark, data_dir, "job_runs")
    paths = continuous.StreamPaths(stable_dir(spark, "stream-alerts", version))
    return continuous.stream_failure_alerts(spark, source, paths, glob=name)


def stream_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded chunk index kept current from the stream of knowledge-base changes."""
    source, name, version = _source(spark, data_dir, "kb_files")
    paths = continuous.StreamPaths(stable_dir(spark, "stream-index", version))
    return continuous.stream_vector_index(spark, source, paths, glob=name)


STREAM_HOURLY_LATENCY_SQL = """
WITH q AS (SELECT DISTINCT request_id, timestamp, execution_duration_ms FROM serving_log)
SELECT date_trunc('hour', timestamp) AS hour, count(*)::BIGINT AS requests, avg(execution_duration_ms) AS avg_latency_ms
FROM q GROUP BY 1
"""

STREAM_FAILURE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT run_id, job_id, status, start_time FROM job_runs WHERE start_time IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id)
            - row_number() OVER (PARTITION BY job_id, status = 'FAILED' ORDER BY start_time, run_id) AS island
  FROM r
),
p AS (
  SELECT job_id, run_id, start_time,
         row_number() OVER (PARTITION BY job_id, island ORDER BY start_time, run_id) AS streak_position
  FROM o WHERE status = 'FAILED'
)
SELECT job_id, run_id, start_time, streak_position::BIGINT AS streak_position FROM p WHERE streak_position >= 3
"""
