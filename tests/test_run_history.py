"""Run-history jobs against their SQL statements, at two data sizes and on odd data."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from runlens.plans import run_history as rh
from tests.compare import assert_same

CASES = [
    (rh.job_stats, rh.JOB_STATS_SQL, False),
    (rh.status_summary, rh.STATUS_SUMMARY_SQL, True),
    (rh.latest_run, rh.LATEST_RUN_SQL, False),
    (rh.build_job_profiles, rh.BUILD_JOB_PROFILES_SQL, False),
    (rh.recent_runs, rh.RECENT_RUNS_SQL, False),
    (rh.error_counts, rh.ERROR_COUNTS_SQL, False),
    (rh.top_errors, rh.TOP_ERRORS_SQL, False),
    (rh.runs_with_errors, rh.RUNS_WITH_ERRORS_SQL, False),
    (rh.job_run_log, rh.JOB_RUN_LOG_SQL, True),
    (rh.jobs_with_runs, rh.JOBS_WITH_RUNS_SQL, False),
    (rh.preview_latest_runs, rh.PREVIEW_LATEST_RUNS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_job_details_carry_the_texts_of_runs_once(spark):
    from runlens.operators.run_stats import job_details

    jobs = spark.createDataFrame([(1, "a"), (2, "b")], "job_id long, job_name string")
    columns = "run_id long, job_id long, status string, start_time timestamp_ntz, end_time timestamp_ntz, duration_seconds long, triggered_by string, tasks string, error_message string, run_url string"
    start = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([(i, 1, "SUCCESS", start + dt.timedelta(hours=i % 3), None, i, "api", "t", None, f"/{i}") for i in (1, 2, 2, 3, 5)], columns)
    details = job_details(jobs, runs, recent_k=2)
    assert len(re.findall(r"Aggregate \[[^\]]*run_url", details._jdf.queryExecution().optimizedPlan().toString())) == 1
    found = {r.job_id: (r.total_runs, r.last_run_url, r.last_run_start, [x.run_id for x in r.recent_runs]) for r in details.collect()}
    assert found == {1: (4, "/5", start + dt.timedelta(hours=2), [5, 2]), 2: (0, None, None, [])}
