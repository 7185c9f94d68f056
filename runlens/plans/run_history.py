"""Run-history jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.operators import run_stats
from runlens.sources.tables import load_table

# Defaults used by the run-history questions.
LOG_JOB_ID = 1001


def _jobs_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "job_runs")


def build_job_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per catalog job: attributes, statistics and latest run."""
    jobs, runs = _jobs_runs(spark, data_dir)
    return run_stats.job_profile(jobs, runs)


def job_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts by status, success rate and durations per catalog job."""
    jobs, runs = _jobs_runs(spark, data_dir)
    return run_stats.job_stats(jobs, runs)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-job runs by status, mean duration and last start, ordered by job id."""
    jobs, runs = _jobs_runs(spark, data_dir)
    return run_stats.status_summary(jobs, runs)


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest run of every job that has runs."""
    return run_stats.latest_run(load_table(spark, data_dir, "job_runs"))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most recent runs of every job."""
    return run_stats.recent_runs(load_table(spark, data_dir, "job_runs"), 10)


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent error messages per job."""
    return run_stats.top_errors(load_table(spark, data_dir, "job_runs"), 5)


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each error message per job and status."""
    return run_stats.error_counts(load_table(spark, data_dir, "job_runs"))


def runs_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All runs carrying an error message."""
    return run_stats.runs_with_errors(load_table(spark, data_dir, "job_runs"))


def job_run_log(spark: SparkSession, data_dir: str, job_id: int = LOG_JOB_ID) -> DataFrame:
    """The full run log of one job, newest first."""
    return run_stats.job_run_log(load_table(spark, data_dir, "job_runs"), job_id)


def jobs_with_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog jobs joined to their runs, keeping jobs that never ran."""
    jobs, runs = _jobs_runs(spark, data_dir)
    return run_stats.jobs_with_runs(jobs, runs)


def job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's profile with its recent runs and top errors as ordered lists."""
    jobs, runs = _jobs_runs(spark, data_dir)
    return run_stats.job_details(jobs, runs)


def preview_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest runs across all jobs."""
    return run_stats.preview_latest_runs(load_table(spark, data_dir, "job_runs"), 5)


_RUNS = "r AS (SELECT DISTINCT * FROM job_runs)"

_STATS_CTE = f"""{_RUNS},
a AS (
  SELECT job_id,
         count(run_id) AS total_runs,
         count(*) FILTER (WHERE status = 'SUCCESS') AS s,
         count(*) FILTER (WHERE status = 'FAILED') AS f,
         count(*) FILTER (WHERE status = 'TIMEDOUT') AS t,
         count(*) FILTER (WHERE status = 'CANCELLED') AS c,
         avg(duration_seconds) AS av,
         min(duration_seconds) AS mn,
         max(duration_seconds) AS mx,
         max(start_time) AS last_start
  FROM r GROUP BY job_id
)"""

JOB_STATS_SQL = f"""
WITH {_STATS_CTE}
SELECT j.job_id,
       coalesce(a.total_runs, 0)::BIGINT AS total_runs,
       coalesce(a.s, 0)::BIGINT AS success_runs,
       coalesce(a.f, 0)::BIGINT AS failed_runs,
       coalesce(a.t, 0)::BIGINT AS timedout_runs,
       coalesce(a.c, 0)::BIGINT AS cancelled_runs,
       round(a.s::DOUBLE / nullif(a.total_runs, 0)::DOUBLE * 100, 1) AS success_rate_pct,
       round(a.av, 0)::DOUBLE AS avg_duration_sec,
       a.mn AS min_duration_sec,
       a.mx AS max_duration_sec
FROM jobs j LEFT JOIN a USING (job_id)
"""

STATUS_SUMMARY_SQL = f"""
WITH {_STATS_CTE}
SELECT j.job_id, j.job_name, j.job_type,
       coalesce(a.total_runs, 0)::BIGINT AS total_runs,
       coalesce(a.s, 0)::BIGINT AS success,
       coalesce(a.f, 0)::BIGINT AS failed,
       coalesce(a.t, 0)::BIGINT AS timed_out,
       coalesce(a.c, 0)::BIGINT AS cancelled,
       round(a.av, 0)::DOUBLE AS avg_duration_sec,
       a.last_start AS last_run
FROM jobs j LEFT JOIN a USING (job_id)
ORDER BY j.job_id
"""

LATEST_RUN_SQL = f"""
WITH {_RUNS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rn
  FROM r
)
SELECT job_id, run_id AS last_run_id, status AS last_run_status, start_time AS last_run_start,
       duration_seconds AS last_run_duration_sec, tasks AS last_run_tasks,
       triggered_by AS last_run_triggered_by, run_url AS last_run_url
FROM ranked WHERE rn = 1
"""

BUILD_JOB_PROFILES_SQL = f"""
WITH {_STATS_CTE},
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rn
  FROM r
)
SELECT j.*,
       coalesce(a.total_runs, 0)::BIGINT AS total_runs,
       coalesce(a.s, 0)::BIGINT AS success_runs,
       coalesce(a.f, 0)::BIGINT AS failed_runs,
       coalesce(a.t, 0)::BIGINT AS timedout_runs,
       coalesce(a.c, 0)::BIGINT AS cancelled_runs,
       round(a.s::DOUBLE / nullif(a.total_runs, 0)::DOUBLE * 100, 1) AS success_rate_pct,
       round(a.av, 0)::DOUBLE AS avg_duration_sec,
       a.mn AS min_duration_sec,
       a.mx AS max_duration_sec,
       l.status AS last_run_status, l.start_time AS last_run_start,
       l.duration_seconds AS last_run_duration_sec, l.tasks AS last_run_tasks,
       l.triggered_by AS last_run_triggered_by, l.run_url AS last_run_url
FROM jobs j
LEFT JOIN a USING (job_id)
LEFT JOIN ranked l ON l.job_id = j.job_id AND l.rn = 1
"""

_RECENT_SELECT = """
SELECT job_id, rn::INTEGER AS rank, run_id, status,
       strftime(start_time, '%Y-%m-%d %H:%M') AS start_time,
       strftime(end_time, '%Y-%m-%d %H:%M') AS end_time,
       duration_seconds, triggered_by, tasks,
       coalesce(error_message, '') AS error_message, run_url
FROM ranked WHERE rn <= 10
"""

RECENT_RUNS_SQL = f"""
WITH {_RUNS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rn
  FROM r
)
{_RECENT_SELECT}
"""

ERROR_COUNTS_SQL = f"""
WITH {_RUNS}
SELECT job_id, error_message, status, count(*)::BIGINT AS occurrences
FROM r WHERE error_message IS NOT NULL AND error_message <> ''
GROUP BY job_id, error_message, status
"""

TOP_ERRORS_SQL = f"""
WITH {_RUNS},
e AS (
  SELECT job_id, error_message, status, count(*)::BIGINT AS occurrences
  FROM r WHERE error_message IS NOT NULL AND error_message <> ''
  GROUP BY job_id, error_message, status
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY occurrences DESC, error_message, status) AS rn
  FROM e
)
SELECT job_id, rn::INTEGER AS rank, error_message, status, occurrences FROM ranked WHERE rn <= 5
"""

RUNS_WITH_ERRORS_SQL = f"""
WITH {_RUNS}
SELECT * FROM r WHERE error_message IS NOT NULL AND error_message <> ''
"""

JOB_RUN_LOG_SQL = f"""
WITH {_RUNS}
SELECT run_id, status,
       strftime(start_time, '%Y-%m-%d %H:%M') AS start_time,
       strftime(end_time, '%Y-%m-%d %H:%M') AS end_time,
       duration_seconds, triggered_by, tasks,
       coalesce(error_message, '') AS error_message, run_url
FROM r WHERE job_id = {LOG_JOB_ID}
ORDER BY r.start_time DESC NULLS LAST, run_id DESC
"""

JOBS_WITH_RUNS_SQL = f"""
WITH {_RUNS}
SELECT j.job_id, j.job_name, j.job_type, r.run_id, r.job_name AS run_job_name,
       r.status, r.start_time, r.duration_seconds
FROM jobs j LEFT JOIN r USING (job_id)
"""

PREVIEW_LATEST_RUNS_SQL = f"""
WITH {_RUNS}
SELECT row_number() OVER (ORDER BY start_time DESC NULLS LAST, run_id DESC)::INTEGER AS position,
       run_id, job_id, job_name, status, start_time, duration_seconds
FROM r
ORDER BY start_time DESC NULLS LAST, run_id DESC
LIMIT 5
"""
