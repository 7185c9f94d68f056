"""Fixed answers to the questions users ask about the run history.

Each question reduces the history to one row per job first, then ranks those rows, so
the ranking sorts jobs, not runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators import run_stats
from runlens.sources.tables import catalog_runs, distinct_runs, half_up, ntz_literal, pct


def highest_failure_rate(jobs: DataFrame, runs: DataFrame, n: int = 5, errors_k: int = 5) -> DataFrame:
    """The ``n`` catalog jobs with the highest FAILED share of runs, with their top errors."""
    stats = run_stats.job_stats(jobs, runs).filter(F.col("total_runs") > 0)
    share = F.col("failed_runs") / F.col("total_runs")
    top = stats.select(
        "job_id", "total_runs", "failed_runs",
        pct(F.col("failed_runs"), F.col("total_runs"), 1).alias("failure_rate_pct"),
        share.alias("_share"),
    ).orderBy(F.col("_share").desc(), F.col("job_id").asc()).limit(n)
    w = Window.orderBy(F.col("_share").desc(), F.col("job_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    # Errors only for the chosen jobs: the semi join keeps the error ranking small.
    chosen_runs = runs.join(top.select("job_id"), "job_id", "left_semi")
    errors = run_stats.top_errors(chosen_runs, errors_k).groupBy("job_id").agg(
        F.sort_array(F.collect_list(F.struct(*run_stats.ERROR_FIELDS))).alias("top_errors")
    )
    out = ranked.join(jobs.select("job_id", "job_name"), "job_id").join(errors, "job_id", "left")
    empty = F.array().cast(out.schema["top_errors"].dataType)
    return out.select(
        "rank", "job_id", "job_name", "total_runs", "failed_runs", "failure_rate_pct",
        F.coalesce("top_errors", empty).alias("top_errors"),
    )


def job_type_summary(jobs: DataFrame, runs: DataFrame, job_type: str = "ML", k: int = 10) -> DataFrame:
    """Success rate and mean duration over each job's last ``k`` runs, for one job type."""
    typed = jobs.filter(F.col("job_type") == F.lit(job_type)).select("job_id", "job_name")
    their_runs = runs.join(typed.select("job_id"), "job_id", "left_semi")
    recent = run_stats.rank_newest(distinct_runs(their_runs, "job_id", "status", "start_time", "duration_seconds"), k)
    agg = recent.groupBy("job_id").agg(
        F.count("run_id").alias("runs_considered"),
        F.count_if(F.col("status") == "SUCCESS").alias("_ok"),
        F.avg("duration_seconds").alias("_avg"),
    )
    out = typed.join(agg, "job_id", "left")
    return out.select(
        "job_id", "job_name",
        F.coalesce("runs_considered", F.lit(0)).cast("bigint").alias("runs_considered"),
        pct(F.col("_ok"), F.col("runs_considered"), 1).alias("success_rate_pct"),
        half_up(F.col("_avg"), 1).alias("avg_duration_sec"),
    )


def longest_job_tasks(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """The catalog job with the highest mean duration, one row per distinct task it runs."""
    known = catalog_runs(distinct_runs(runs, "job_id", "duration_seconds", "tasks"), jobs)
    means = known.groupBy("job_id").agg(F.avg("duration_seconds").alias("_avg")).filter(F.col("_avg").isNotNull())
    top = means.orderBy(F.col("_avg").desc(), F.col("job_id").asc()).limit(1)
    tasks = (
        known.join(top.select("job_id"), "job_id", "left_semi")
        .select("job_id", F.explode(F.split(F.col("tasks"), ", ")).alias("task"))
        .filter(F.col("task") != "")
        .distinct()
    )
    return (
        top.join(jobs.select("job_id", "job_name"), "job_id")
        .join(tasks, "job_id")
        .select("job_id", "job_name", half_up(F.col("_avg"), 0).alias("avg_duration_sec"), "task")
    )


def total_runs(runs: DataFrame) -> DataFrame:
    """The number of distinct runs in the history."""
    return runs.agg(F.count_distinct("run_id").alias("total_runs"))


def most_failures(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """The catalog job with the most FAILED runs and the messages of those failures."""
    failed = catalog_runs(distinct_runs(runs.filter(F.col("status") == "FAILED"), "job_id", "error_message"), jobs)
    counts = failed.groupBy("job_id").agg(F.count("run_id").alias("failed_runs"))
    top = counts.orderBy(F.col("failed_runs").desc(), F.col("job_id").asc()).limit(1)
    msgs = (
        failed.join(top.select("job_id"), "job_id", "left_semi")
        .filter(run_stats.has_error(F.col("error_message")))
        .groupBy("job_id", "error_message").agg(F.count("run_id").alias("occurrences"))
    )
    out = top.join(jobs.select("job_id", "job_name"), "job_id").join(msgs, "job_id", "left")
    return out.select(
        "job_id", "job_name", "failed_runs", "error_message",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def failures_in_window(runs: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """FAILED runs starting in ``(as_of - days, as_of]``, repeated deliveries included."""
    start = F.col("start_time")
    return runs.filter((F.col("status") == "FAILED") & (start > ntz_literal(as_of - dt.timedelta(days=days))) & (start <= ntz_literal(as_of)))


def failed_in_window(runs: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Jobs with FAILED runs starting in ``(as_of - days, as_of]``, with counts and bounds."""
    hits = failures_in_window(runs, as_of, days)
    return distinct_runs(hits, "job_id", "start_time").groupBy("job_id").agg(
        F.count("run_id").alias("failed_runs"),
        F.min("start_time").alias("first_failure"),
        F.max("start_time").alias("last_failure"),
    )
