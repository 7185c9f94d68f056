"""Run-history questions, checks and reliability jobs against their SQL statements."""

from __future__ import annotations

import pytest

from runlens.plans import run_insights as ri
from tests.compare import assert_same

NAMES = [
    "highest_failure_rate", "job_type_summary", "longest_job_tasks", "total_runs", "most_failures",
    "failed_in_window", "validate_run_history", "orphan_runs", "jobs_without_runs", "stale_run_job_names",
    "duplicate_run_deliveries", "daily_status_counts", "monthly_failure_rate_by_type", "owner_reliability",
    "trigger_source_breakdown", "task_failure_rates", "timeout_rate_by_cluster_type",
    "consecutive_failure_streaks", "mean_time_between_failures", "max_concurrent_runs",
    "duration_anomalies", "stale_jobs", "error_message_templates",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    job = getattr(ri, name)
    sql = getattr(ri, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), data_dir, sql)
