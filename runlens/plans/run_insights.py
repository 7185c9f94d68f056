"""Run-history questions, data-quality checks and reliability analytics over a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; ``*_SQL`` constants
state the same result in SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.operators import questions, reliability, run_quality
from runlens.session import fresh_dir
from runlens.sources.tables import distinct_runs, load_table

# As-of time for window questions: the day after the history ends.
AS_OF = dt.datetime(2025, 4, 25)


def _jr(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "job_runs")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "job_runs")


def highest_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five catalog jobs that fail most often relative to their runs."""
    return questions.highest_failure_rate(*_jr(spark, data_dir), n=5)


def job_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """ML jobs with success rate and mean duration over their last ten runs."""
    return questions.job_type_summary(*_jr(spark, data_dir), job_type="ML", k=10)


def longest_job_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with the longest mean run and its distinct tasks."""
    return questions.longest_job_tasks(*_jr(spark, data_dir))


def total_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct runs the history holds."""
    return questions.total_runs(_runs(spark, data_dir))


def most_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job with the most failed runs and its failure messages."""
    return questions.most_failures(*_jr(spark, data_dir))


def failed_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that failed in the seven days before the as-of time."""
    return questions.failed_in_window(_runs(spark, data_dir), AS_OF, 7)


def validate_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined runs to a fresh folder; return the quarantined ones."""
    jobs, runs = _jr(spark, data_dir)
    return run_quality.validate_run_history(spark, jobs, runs, fresh_dir(spark, "validated-runs"))


def orphan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of job ids missing from the catalog, per missing id."""
    return run_quality.orphan_runs(*_jr(spark, data_dir))


def jobs_without_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog jobs that never ran."""
    return run_quality.jobs_without_runs(*_jr(spark, data_dir))


def stale_run_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs recorded under a name that differs from the catalog's."""
    return run_quality.stale_run_job_names(*_jr(spark, data_dir))


def duplicate_run_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ids delivered more than once."""
    return run_quality.duplicate_run_deliveries(_runs(spark, data_dir))


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and run time per day and status."""
    return reliability.daily_status_counts(_runs(spark, data_dir))


def monthly_failure_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per job type and month."""
    return reliability.monthly_failure_rate_by_type(*_jr(spark, data_dir))


def owner_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run outcomes per job owner."""
    return reliability.owner_reliability(*_jr(spark, data_dir))


def trigger_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and duration per trigger source."""
    return reliability.trigger_source_breakdown(_runs(spark, data_dir))


def task_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate per task name."""
    return reliability.task_failure_rates(_runs(spark, data_dir))


def timeout_rate_by_cluster_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeout rate per cluster type and job type."""
    return reliability.timeout_rate_by_cluster_type(*_jr(spark, data_dir))


def consecutive_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and current failure streak per job."""
    return reliability.consecutive_failure_streaks(_runs(spark, data_dir))


def mean_time_between_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hours between failures per job."""
    return reliability.mean_time_between_failures(_runs(spark, data_dir))


def max_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of overlapping runs per job."""
    return reliability.max_concurrent_runs(_runs(spark, data_dir))


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful runs far longer than usual for their job."""
    return reliability.duration_anomalies(_runs(spark, data_dir))


def stale_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled jobs without a run in the 30 days before the as-of time."""
    return reliability.stale_jobs(*_jr(spark, data_dir), AS_OF, 30)


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages grouped into digit-free templates."""
    return reliability.error_message_templates(_runs(spark, data_dir))


_R = "r AS (SELECT DISTINCT * FROM job_runs)"
_KR = "kr AS (SELECT DISTINCT r.* FROM job_runs r WHERE r.job_id IN (SELECT job_id FROM jobs))"

HIGHEST_FAILURE_RATE_SQL = f"""
WITH {_KR},
s AS (
  SELECT job_id, count(*)::BIGINT AS total_runs, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_runs
  FROM kr GROUP BY job_id
),
top AS (
  SELECT *, row_number() OVER (ORDER BY failed_runs::DOUBLE / total_runs DESC, job_id) AS rk FROM s
),
e AS (
  SELECT job_id, error_message, status, count(*)::BIGINT AS occurrences
  FROM kr WHERE error_message IS NOT NULL AND error_message <> '' GROUP BY ALL
),
er AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY occurrences DESC, error_message, status) AS rn FROM e
),
el AS (
  SELECT job_id, list({{'rank': rn::INTEGER, 'error_message': error_message, 'status': status, 'occurrences': occurrences}} ORDER BY rn) AS top_errors
  FROM er WHERE rn <= 5 GROUP BY job_id
)
SELECT top.rk::INTEGER AS rank, top.job_id, j.job_name, top.total_runs, top.failed_runs,
       round(top.failed_runs::DOUBLE / top.total_runs * 100, 1) AS failure_rate_pct,
       coalesce(el.top_errors, []) AS top_errors
FROM top JOIN jobs j USING (job_id) LEFT JOIN el USING (job_id)
WHERE top.rk <= 5
"""

JOB_TYPE_SUMMARY_SQL = f"""
WITH {_R},
t AS (SELECT job_id, job_name FROM jobs WHERE job_type = 'ML'),
rr AS (
  SELECT r.*, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rn
  FROM r WHERE job_id IN (SELECT job_id FROM t)
),
a AS (
  SELECT job_id, count(*) AS n, count(*) FILTER (WHERE status = 'SUCCESS') AS ok, avg(duration_seconds) AS av
  FROM rr WHERE rn <= 10 GROUP BY job_id
)
SELECT t.job_id, t.job_name, coalesce(a.n, 0)::BIGINT AS runs_considered,
       round(a.ok::DOUBLE / nullif(a.n, 0) * 100, 1) AS success_rate_pct,
       round(a.av, 1) AS avg_duration_sec
FROM t LEFT JOIN a USING (job_id)
"""

LONGEST_JOB_TASKS_SQL = f"""
WITH {_KR},
m AS (SELECT job_id, avg(duration_seconds) AS av FROM kr GROUP BY job_id HAVING av IS NOT NULL),
top AS (SELECT * FROM m ORDER BY av DESC, job_id LIMIT 1),
tk AS (
  SELECT DISTINCT kr.job_id, unnest(string_split(kr.tasks, ', ')) AS task
  FROM kr JOIN top USING (job_id) WHERE kr.tasks IS NOT NULL
)
SELECT top.job_id, j.job_name, round(top.av, 0)::DOUBLE AS avg_duration_sec, tk.task
FROM top JOIN jobs j USING (job_id) JOIN tk USING (job_id)
WHERE tk.task <> ''
"""

TOTAL_RUNS_SQL = "SELECT count(DISTINCT run_id)::BIGINT AS total_runs FROM job_runs"

MOST_FAILURES_SQL = f"""
WITH {_KR},
f AS (SELECT * FROM kr WHERE status = 'FAILED'),
c AS (SELECT job_id, count(*)::BIGINT AS failed_runs FROM f GROUP BY job_id),
top AS (SELECT * FROM c ORDER BY failed_runs DESC, job_id LIMIT 1),
m AS (
  SELECT job_id, error_message, count(*)::BIGINT AS occurrences
  FROM f WHERE error_message IS NOT NULL AND error_message <> '' GROUP BY ALL
)
SELECT top.job_id, j.job_name, top.failed_runs, m.error_message, coalesce(m.occurrences, 0)::BIGINT AS occurrences
FROM top JOIN jobs j USING (job_id) LEFT JOIN m USING (job_id)
"""

FAILED_IN_WINDOW_SQL = f"""
WITH {_R}
SELECT job_id, count(*)::BIGINT AS failed_runs, min(start_time) AS first_failure, max(start_time) AS last_failure
FROM r
WHERE status = 'FAILED' AND start_time > TIMESTAMP '2025-04-18 00:00:00' AND start_time <= TIMESTAMP '2025-04-25 00:00:00'
GROUP BY job_id
"""

VALIDATE_RUN_HISTORY_SQL = f"""
WITH {_R},
f AS (
  SELECT run_id, job_id, status,
         list_filter([
           CASE WHEN job_id NOT IN (SELECT job_id FROM jobs) THEN 'unknown_job' END,
           CASE WHEN status NOT IN ('SUCCESS','FAILED','TIMEDOUT','CANCELLED','RUNNING','SKIPPED','INTERNAL_ERROR') THEN 'unknown_status' END,
           CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL AND end_time < start_time THEN 'end_before_start' END,
           CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL AND duration_seconds IS NOT NULL
                 AND epoch_us(end_time) - epoch_us(start_time) <> duration_seconds * 1000000 THEN 'duration_mismatch' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT * FROM f WHERE len(reasons) > 0
"""

ORPHAN_RUNS_SQL = f"""
WITH {_R}
SELECT job_id, count(*)::BIGINT AS runs, list_sort(list(DISTINCT job_name)) AS job_names,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM r WHERE job_id NOT IN (SELECT job_id FROM jobs)
GROUP BY job_id
"""

JOBS_WITHOUT_RUNS_SQL = """
SELECT job_id, job_name, job_type, owner, created_at FROM jobs
WHERE job_id NOT IN (SELECT job_id FROM job_runs)
"""

STALE_RUN_JOB_NAMES_SQL = f"""
WITH {_R}
SELECT r.job_id, r.job_name AS run_job_name, j.job_name AS catalog_name,
       count(*)::BIGINT AS runs, max(r.start_time) AS last_start
FROM r JOIN jobs j USING (job_id)
WHERE r.job_name <> j.job_name
GROUP BY r.job_id, r.job_name, j.job_name
"""

DUPLICATE_RUN_DELIVERIES_SQL = """
SELECT run_id, max(job_id) AS job_id, count(*)::BIGINT AS copies
FROM job_runs GROUP BY run_id HAVING count(*) > 1
"""

DAILY_STATUS_COUNTS_SQL = f"""
WITH {_R}
SELECT start_time::DATE AS day, status, count(*)::BIGINT AS runs, sum(duration_seconds)::BIGINT AS total_duration_sec
FROM r WHERE start_time IS NOT NULL GROUP BY ALL
"""

MONTHLY_FAILURE_RATE_BY_TYPE_SQL = f"""
WITH {_KR}
SELECT j.job_type, date_trunc('month', kr.start_time)::DATE AS month, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE kr.status = 'FAILED')::BIGINT AS failed_runs,
       round((count(*) FILTER (WHERE kr.status = 'FAILED'))::DOUBLE / count(*) * 100, 2) AS failure_rate_pct
FROM kr JOIN jobs j USING (job_id)
WHERE kr.start_time IS NOT NULL
GROUP BY ALL
"""

OWNER_RELIABILITY_SQL = f"""
WITH {_KR},
o AS (SELECT job_id, nullif(lower(trim(owner, ' ')), '') AS owner FROM jobs)
SELECT o.owner, count(DISTINCT kr.job_id)::BIGINT AS jobs, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_runs,
       count(*) FILTER (WHERE status = 'TIMEDOUT')::BIGINT AS timedout_runs,
       round((count(*) FILTER (WHERE status = 'SUCCESS'))::DOUBLE / count(*) * 100, 1) AS success_rate_pct
FROM kr JOIN o USING (job_id)
GROUP BY o.owner
"""

TRIGGER_SOURCE_BREAKDOWN_SQL = f"""
WITH {_R}
SELECT triggered_by, status, count(*)::BIGINT AS runs, avg(duration_seconds) AS avg_duration_sec
FROM r GROUP BY ALL
"""

TASK_FAILURE_RATES_SQL = f"""
WITH {_R},
t AS (
  SELECT DISTINCT run_id, status, unnest(string_split(tasks, ', ')) AS task FROM r WHERE tasks IS NOT NULL
)
SELECT task, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed_runs,
       round((count(*) FILTER (WHERE status = 'FAILED'))::DOUBLE / count(*) * 100, 2) AS failure_rate_pct
FROM t WHERE task <> '' GROUP BY task
"""

TIMEOUT_RATE_BY_CLUSTER_TYPE_SQL = f"""
WITH {_KR}
SELECT j.cluster_type, j.job_type, count(*)::BIGINT AS runs,
       count(*) FILTER (WHERE kr.status = 'TIMEDOUT')::BIGINT AS timedout_runs,
       round((count(*) FILTER (WHERE kr.status = 'TIMEDOUT'))::DOUBLE / count(*) * 100, 2) AS timeout_rate_pct
FROM kr JOIN jobs j USING (job_id)
GROUP BY ALL
"""

CONSECUTIVE_FAILURE_STREAKS_SQL = f"""
WITH {_R},
o AS (
  SELECT job_id, run_id, status = 'FAILED' AS failed,
         row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id) AS seq,
         row_number() OVER (PARTITION BY job_id, status = 'FAILED' ORDER BY start_time, run_id) AS fseq,
         count(*) OVER (PARTITION BY job_id) AS n
  FROM r WHERE start_time IS NOT NULL
),
s AS (
  SELECT job_id, seq - fseq AS island, count(*) AS len, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_min(run_id, seq) AS start_run, arg_max(run_id, seq) AS end_run, max(n) AS n
  FROM o WHERE failed GROUP BY job_id, island
),
b AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY len DESC, first_seq) AS rk FROM s)
SELECT job_id,
       max(len) FILTER (WHERE rk = 1)::BIGINT AS longest_streak,
       max(start_run) FILTER (WHERE rk = 1) AS streak_start_run_id,
       max(end_run) FILTER (WHERE rk = 1) AS streak_end_run_id,
       coalesce(max(len) FILTER (WHERE last_seq = n), 0)::BIGINT AS current_streak
FROM b GROUP BY job_id
"""

MEAN_TIME_BETWEEN_FAILURES_SQL = f"""
WITH {_R}
SELECT job_id, count(*)::BIGINT AS failures, min(start_time) AS first_failure, max(start_time) AS last_failure,
       (epoch_us(max(start_time)) - epoch_us(min(start_time))) / 3600000000.0 / (count(*) - 1) AS mtbf_hours
FROM r WHERE status = 'FAILED' AND start_time IS NOT NULL
GROUP BY job_id HAVING count(*) >= 2
"""

MAX_CONCURRENT_RUNS_SQL = f"""
WITH {_R},
e AS (
  SELECT job_id, start_time AS t, 1 AS d FROM r WHERE start_time IS NOT NULL AND end_time > start_time
  UNION ALL
  SELECT job_id, end_time AS t, -1 AS d FROM r WHERE start_time IS NOT NULL AND end_time > start_time
),
n AS (SELECT job_id, t, sum(d) AS d FROM e GROUP BY job_id, t),
l AS (SELECT job_id, t, sum(d) OVER (PARTITION BY job_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS level FROM n),
p AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY level DESC, t) AS rk FROM l)
SELECT job_id, level::BIGINT AS max_concurrent, t AS first_peak_at FROM p WHERE rk = 1
"""

DURATION_ANOMALIES_SQL = f"""
WITH {_R},
ok AS (SELECT * FROM r WHERE status = 'SUCCESS' AND duration_seconds IS NOT NULL),
s AS (
  SELECT job_id, avg(duration_seconds) AS mean_sec, stddev_pop(duration_seconds) AS stddev_sec
  FROM ok GROUP BY job_id HAVING count(*) >= 20 AND stddev_pop(duration_seconds) > 0
)
SELECT ok.job_id, ok.run_id, ok.duration_seconds, s.mean_sec, s.stddev_sec,
       (ok.duration_seconds - s.mean_sec) / s.stddev_sec AS z_score
FROM ok JOIN s USING (job_id)
WHERE ok.duration_seconds > s.mean_sec + 3 * s.stddev_sec
"""

STALE_JOBS_SQL = """
WITH l AS (SELECT job_id, max(start_time) AS last_start FROM job_runs GROUP BY job_id)
SELECT j.job_id, j.job_name, j.schedule_cron, l.last_start
FROM jobs j LEFT JOIN l USING (job_id)
WHERE j.schedule_cron IS NOT NULL AND j.schedule_cron <> ''
  AND (l.last_start IS NULL OR l.last_start < TIMESTAMP '2025-03-26 00:00:00')
"""

ERROR_MESSAGE_TEMPLATES_SQL = f"""
WITH {_R},
m AS (
  SELECT run_id, job_id, status,
         regexp_replace(regexp_replace(regexp_extract(error_message, '^[^\\r\\n]*'), '[0-9]+', '#', 'g'),
                        '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS template
  FROM r WHERE error_message IS NOT NULL AND error_message <> ''
)
SELECT template, status, count(*)::BIGINT AS occurrences, count(DISTINCT job_id)::BIGINT AS jobs,
       min(run_id) AS example_run_id
FROM m GROUP BY template, status
"""


def run_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median run duration per job and the slope of its trend, to find jobs that slow down.

    The slope is that of the least-squares line through the job's weekly medians; it is NULL for
    a job with a single week.
    """
    runs = distinct_runs(load_table(spark, data_dir, "job_runs"), "job_id", "start_time", "duration_seconds")
    runs = runs.where("start_time is not null and duration_seconds is not null")
    weekly = runs.groupBy("job_id", F.date_trunc("week", "start_time").cast("date").alias("week")).agg(
        F.count("*").alias("runs"), F.percentile("duration_seconds", F.lit(0.5)).alias("median_sec")
    )
    job = Window.partitionBy("job_id")
    weekly = weekly.withColumn("x", F.date_diff("week", F.min("week").over(job)) / 7)
    slope = F.round(F.regr_slope("median_sec", "x").over(job), 6)
    return weekly.select("job_id", "week", "runs", "median_sec", slope.alias("slope_sec_per_week"))


RUN_DURATION_TREND_SQL = """
WITH r AS (SELECT DISTINCT run_id, job_id, start_time, duration_seconds FROM job_runs
           WHERE start_time IS NOT NULL AND duration_seconds IS NOT NULL),
w AS (SELECT job_id, date_trunc('week', start_time)::DATE AS week, count(*) AS runs, median(duration_seconds) AS median_sec
      FROM r GROUP BY ALL),
x AS (SELECT *, (week - min(week) OVER (PARTITION BY job_id)) / 7 AS x FROM w)
SELECT job_id, week, runs, median_sec, CASE WHEN count(*) OVER (PARTITION BY job_id) > 1
         THEN round(regr_slope(median_sec, x) OVER (PARTITION BY job_id), 6) END AS slope_sec_per_week FROM x
"""
