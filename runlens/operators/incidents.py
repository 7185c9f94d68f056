"""What needs somebody's attention: failures with one cause, and failures by the owner of the job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.formatting import minute_text
from runlens.functions.markdown import markdown_tables
from runlens.operators.questions import failures_in_window
from runlens.operators.reliability import message_template, owner_key
from runlens.sources.tables import distinct_runs


def failure_incidents(runs: DataFrame, gap_minutes: int = 60, least_jobs: int = 2) -> DataFrame:
    """Runs that failed with the same kind of error, each at most ``gap_minutes`` after the one before, in several jobs.

    An error's runs are put in order day by day, so that a frequent error is dealt over tasks. What is
    then known of each day, one row, joins the days: the last failure before it and the number of
    incidents so far.
    """
    failed = runs.where((F.col("status") == "FAILED") & F.col("start_time").isNotNull() & (F.col("error_message") != ""))
    failed = distinct_runs(failed, "job_id", "start_time", "error_message").select(
        "run_id", "job_id", "start_time", message_template(F.col("error_message")).alias("template"), F.to_date("start_time").alias("day")
    )
    in_day, days = Window.partitionBy("template", "day").orderBy("start_time", "run_id"), Window.partitionBy("template").orderBy("day")
    apart = lambda before: before.isNull() | (F.col("start_time") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    placed = failed.withColumn("before", F.lag("start_time").over(in_day))
    # Within the day; whether its first run opens an incident depends on the day before.
    placed = placed.withColumn("opened", F.count_if(F.col("before").isNotNull() & apart(F.col("before"))).over(in_day))
    per_day = placed.groupBy("template", "day").agg(F.min("start_time").alias("start_time"), F.max("start_time").alias("last"), F.max("opened").alias("opened"))
    per_day = per_day.withColumn("opens", apart(F.lag("last").over(days)).cast("int"))
    so_far = F.sum(F.col("opened") + F.col("opens")).over(days) - F.col("opened")
    numbered = placed.join(per_day.select("template", "day", so_far.alias("so_far")), ["template", "day"])
    incidents = numbered.groupBy("template", (F.col("so_far") + F.col("opened")).alias("incident")).agg(
        F.min("start_time").alias("started_at"), F.max("start_time").alias("last_failure_at"), F.count("run_id").alias("runs"),
        F.count_distinct("job_id").alias("jobs"), F.min(F.struct("start_time", "run_id"))["run_id"].alias("first_run_id"),
    )
    return incidents.where(F.col("jobs") >= least_jobs).drop("incident")


def owner_failure_digest(jobs: DataFrame, runs: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """For each owner whose jobs failed in the last ``days``, a message that lists them with counts and latest error."""
    failed = distinct_runs(failures_in_window(runs, as_of, days), "job_id", "start_time", "error_message")
    per_job = failed.groupBy("job_id").agg(
        F.count("run_id").alias("failed_runs"), F.max_by(F.struct("start_time", "error_message"), F.struct("start_time", "run_id")).alias("latest")
    )
    listed = jobs.select("job_id", "job_name", owner_key(F.col("owner")).alias("owner")).join(per_job, "job_id").select(
        "owner", "job_id", "job_name", "failed_runs", minute_text("latest.start_time").alias("last_failure"), F.col("latest.error_message").alias("last_error")
    )
    columns = ["job_id", "job_name", "failed_runs", "last_failure", "last_error"]
    messages = markdown_tables(listed, "owner", columns, [F.col("failed_runs").desc(), F.col("job_id").asc()]).withColumnRenamed("table", "message")
    totals = listed.groupBy(F.col("owner").alias("_owner")).agg(F.count("job_id").alias("jobs"), F.sum("failed_runs").alias("failed_runs"))
    return totals.join(messages, F.col("_owner").eqNullSafe(F.col("owner"))).select("owner", "jobs", "failed_runs", "message")
