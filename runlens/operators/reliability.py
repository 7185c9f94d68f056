"""Reliability analytics over the run history: rates, streaks, overlap, anomalies.

Group-level questions aggregate runs per job before joining job attributes, so the join
moves one row per job rather than every run and a job with many runs costs no more than
one with few. Order-dependent questions (streaks, overlap) reduce each job's runs to the
smallest ordered form first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.sources.tables import catalog_runs, distinct_runs, ntz_literal, pct


def is_failed() -> Column:
    """Status exactly FAILED."""
    return F.col("status") == "FAILED"


def daily_status_counts(runs: DataFrame) -> DataFrame:
    """Runs and total run time per calendar day and exact status."""
    r = distinct_runs(runs, "status", "start_time", "duration_seconds").filter(F.col("start_time").isNotNull())
    return r.groupBy(F.to_date("start_time").alias("day"), "status").agg(
        F.count("run_id").alias("runs"), F.sum("duration_seconds").alias("total_duration_sec")
    )


def _per_job_counts(runs: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    """Per job (and optional extra keys): runs and counts by status, before any join."""
    keys = keys or []
    return runs.groupBy("job_id", *keys).agg(
        F.count("run_id").alias("runs"),
        F.count_if(is_failed()).alias("failed_runs"),
        F.count_if(F.col("status") == "TIMEDOUT").alias("timedout_runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_runs"),
    )


def monthly_failure_rate_by_type(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Failure rate per job type and month of start."""
    r = distinct_runs(runs, "job_id", "status", "start_time").filter(F.col("start_time").isNotNull())
    per_job = _per_job_counts(r, [F.trunc(F.to_date("start_time"), "month").alias("month")])
    typed = per_job.join(jobs.select("job_id", "job_type"), "job_id")
    agg = typed.groupBy("job_type", "month").agg(
        F.sum("runs").alias("runs"), F.sum("failed_runs").alias("failed_runs")
    )
    return agg.select("job_type", "month", "runs", "failed_runs", pct(F.col("failed_runs"), F.col("runs"), 2).alias("failure_rate_pct"))


def owner_key(owner: Column) -> Column:
    """Owner addresses compare without case and surrounding blanks; blank means unknown."""
    key = F.lower(F.trim(owner))
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def owner_reliability(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Run outcomes per normalized job owner."""
    per_job = _per_job_counts(distinct_runs(runs, "job_id", "status"))
    owned = per_job.join(jobs.select("job_id", owner_key(F.col("owner")).alias("owner")), "job_id")
    agg = owned.groupBy("owner").agg(
        F.count("job_id").alias("jobs"),
        F.sum("runs").alias("runs"),
        F.sum("failed_runs").alias("failed_runs"),
        F.sum("timedout_runs").alias("timedout_runs"),
        F.sum("success_runs").alias("_ok"),
    )
    return agg.select("owner", "jobs", "runs", "failed_runs", "timedout_runs", pct(F.col("_ok"), F.col("runs"), 1).alias("success_rate_pct"))


def trigger_source_breakdown(runs: DataFrame) -> DataFrame:
    """Runs and mean duration per trigger source and status."""
    r = distinct_runs(runs, "triggered_by", "status", "duration_seconds")
    return r.groupBy("triggered_by", "status").agg(
        F.count("run_id").alias("runs"), F.avg("duration_seconds").alias("avg_duration_sec")
    )


def task_names(tasks: Column) -> Column:
    """The distinct task names of a run's ``", "``-joined task list, empty pieces dropped."""
    return F.array_distinct(F.filter(F.split(tasks, ", "), lambda t: t != ""))


def task_failure_rates(runs: DataFrame) -> DataFrame:
    """Failure rate per task name over the runs that list it."""
    r = distinct_runs(runs, "status", "tasks").filter(F.col("tasks").isNotNull())
    per_task = r.select("run_id", "status", F.explode(task_names(F.col("tasks"))).alias("task"))
    agg = per_task.groupBy("task").agg(F.count("run_id").alias("runs"), F.count_if(is_failed()).alias("failed_runs"))
    return agg.select("task", "runs", "failed_runs", pct(F.col("failed_runs"), F.col("runs"), 2).alias("failure_rate_pct"))


def timeout_rate_by_cluster_type(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Timeout rate per cluster type and job type."""
    per_job = _per_job_counts(distinct_runs(runs, "job_id", "status"))
    typed = per_job.join(jobs.select("job_id", "cluster_type", "job_type"), "job_id")
    agg = typed.groupBy("cluster_type", "job_type").agg(
        F.sum("runs").alias("runs"), F.sum("timedout_runs").alias("timedout_runs")
    )
    return agg.select("cluster_type", "job_type", "runs", "timedout_runs", pct(F.col("timedout_runs"), F.col("runs"), 2).alias("timeout_rate_pct"))


def _day_streaks(runs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Runs ordered within (job, day), their in-day failure islands with the failure streak
    carried in from earlier days, and the per-(job, day) table.

    Returns ``(runs, islands, days)``: runs with ``_b`` (day), ``_seq``, ``_fseq`` and
    ``_f`` (failed); islands with ``len, first_seq, last_seq, start_run, end_run, n,
    carry_in, carry_start``; days with ``n`` per (job, day).
    """
    r = distinct_runs(runs, "job_id", "status", "start_time").filter(F.col("start_time").isNotNull())
    order = [F.col("start_time"), F.col("run_id")]
    r = r.withColumns({"_f": is_failed(), "_b": F.to_date("start_time")})
    r = r.withColumns({
        "_seq": F.row_number().over(Window.partitionBy("job_id", "_b").orderBy(*order)),
        "_fseq": F.row_number().over(Window.partitionBy("job_id", "_b", "_f").orderBy(*order)),
    })
    # Streaks inside one (job, day) bucket.
    islands = r.filter("_f").groupBy("job_id", "_b", (F.col("_seq") - F.col("_fseq")).alias("_island")).agg(
        F.count("run_id").alias("len"),
        F.min("_seq").alias("first_seq"),
        F.max("_seq").alias("last_seq"),
        F.min_by("run_id", "_seq").alias("start_run"),
        F.max_by("run_id", "_seq").alias("end_run"),
    )
    # One row per (job, day): size, whether every run failed, and the trailing failed run.
    buckets = r.groupBy("job_id", "_b").agg(
        F.count("run_id").alias("n"),
        F.max(F.when(~F.col("_f"), F.col("_seq"))).alias("last_ok"),
        F.min_by("run_id", "_seq").alias("first_run"),
    )
    trailing = islands.join(buckets.select("job_id", "_b", "n"), ["job_id", "_b"]).filter(
        F.col("last_seq") == F.col("n")
    ).select("job_id", "_b", F.col("start_run").alias("suffix_start"))
    buckets = buckets.join(trailing, ["job_id", "_b"], "left").withColumns({
        "all_failed": F.col("last_ok").isNull(),
        "suffix": F.coalesce(F.col("n") - F.col("last_ok"), F.col("n")),
    })
    days = Window.partitionBy("job_id").orderBy("_b")
    upto = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = days.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumns({
        "cum_n": F.sum("n").over(upto),
        "blk": F.sum(F.when(F.col("all_failed"), 0).otherwise(1)).over(upto),
    })
    buckets = buckets.withColumn(
        "brk",
        F.max(F.when(~F.col("all_failed"), F.struct("_b", "cum_n", "suffix", "suffix_start"))).over(before),
    )
    # The first run of each block of whole-failure days that follows a break (or starts the job).
    blocks = buckets.filter("all_failed").groupBy("job_id", "blk").agg(F.min_by("first_run", "_b").alias("block_start"))
    buckets = buckets.withColumn("prev_blk", F.col("blk") - F.when(F.col("all_failed"), 0).otherwise(1))
    buckets = buckets.join(
        blocks.withColumnRenamed("blk", "prev_blk"), ["job_id", "prev_blk"], "left"
    ).withColumns({
        "carry_in": F.col("cum_n") - F.col("n") - F.coalesce(F.col("brk.cum_n"), F.lit(0)) + F.coalesce(F.col("brk.suffix"), F.lit(0)),
        "carry_start": F.when(F.col("brk.suffix") > 0, F.col("brk.suffix_start")).otherwise(F.col("block_start")),
    })
    carried = islands.join(buckets.select("job_id", "_b", "n", "carry_in", "carry_start"), ["job_id", "_b"])
    return r, carried, buckets


def consecutive_failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest and current streak of back-to-back FAILED runs per job.

    A job's runs are ordered by start time, then run id, but never all in one task: they
    are ordered within (job, day) buckets, streaks inside a bucket are found as gaps and
    islands, and a per-job pass over the small table of days carries a streak that crosses
    midnight into the next day. The final choice per job is an aggregate, so a job with a
    large share of all runs spreads over as many tasks as it has days.
    """
    _, carried, buckets = _day_streaks(runs)
    joins_carry = (F.col("first_seq") == 1) & (F.col("carry_in") > 0)
    carried = carried.withColumns({
        "g_len": F.col("len") + F.when(joins_carry, F.col("carry_in")).otherwise(F.lit(0)),
        "g_start": F.when(joins_carry, F.col("carry_start")).otherwise(F.col("start_run")),
        "ends_day": F.col("last_seq") == F.col("n"),
    })
    # Earliest streak of the greatest length: larger length first, then earlier day and position.
    rank_key = F.struct(F.col("g_len"), F.datediff(F.lit("9999-12-31").cast("date"), F.col("_b")), -F.col("first_seq"))
    best = carried.groupBy("job_id").agg(
        F.max_by(F.struct("g_len", "g_start", "end_run"), rank_key).alias("best"),
        F.max_by(F.struct("_b", "g_len"), F.when(F.col("ends_day"), F.col("_b"))).alias("tail"),
    )
    last_day = buckets.groupBy("job_id").agg(F.max("_b").alias("last_b"))
    out = best.join(last_day, "job_id")
    current = F.when(F.col("tail._b") == F.col("last_b"), F.col("tail.g_len")).otherwise(F.lit(0))
    return out.select(
        "job_id",
        F.col("best.g_len").cast("bigint").alias("longest_streak"),
        F.col("best.g_start").alias("streak_start_run_id"),
        F.col("best.end_run").alias("streak_end_run_id"),
        current.cast("bigint").alias("current_streak"),
    )


def failure_streak_positions(runs: DataFrame) -> DataFrame:
    """Each FAILED run with its position in the unbroken FAILED sequence it belongs to.

    Positions count from 1 along the job's order (start time, then run id); a streak that
    crosses into a new day keeps counting. Returns ``job_id, run_id, start_time,
    streak_position``.
    """
    r, carried, _ = _day_streaks(runs)
    failed = r.filter("_f").withColumn("_island", F.col("_seq") - F.col("_fseq"))
    joined = failed.join(carried.select("job_id", "_b", "_island", "first_seq", "carry_in"), ["job_id", "_b", "_island"])
    carry = F.when((F.col("first_seq") == 1) & (F.col("carry_in") > 0), F.col("carry_in")).otherwise(F.lit(0))
    return joined.select(
        "job_id", "run_id", "start_time",
        (F.col("_seq") - F.col("first_seq") + 1 + carry).cast("bigint").alias("streak_position"),
    )


def mean_time_between_failures(runs: DataFrame) -> DataFrame:
    """Hours between a job's first and last failure divided by the gaps between failures."""
    r = distinct_runs(runs.filter(is_failed() & F.col("start_time").isNotNull()), "job_id", "start_time")
    agg = r.groupBy("job_id").agg(
        F.count("run_id").alias("failures"),
        F.min("start_time").alias("first_failure"),
        F.max("start_time").alias("last_failure"),
    ).filter(F.col("failures") >= 2)
    hours = F.timestamp_diff("MICROSECOND", F.col("first_failure"), F.col("last_failure")) / F.lit(3_600_000_000.0)
    return agg.withColumn("mtbf_hours", hours / (F.col("failures") - 1))


def max_concurrent_runs(runs: DataFrame) -> DataFrame:
    """The most runs of each job in progress at one instant, and when that first happened.

    Each run contributes +1 at its start and -1 at its end ([start, end) intervals). The
    deltas are summed per (job, instant) before the ordered running sum, so a job's
    ordered work is bounded by its distinct start and end instants, not its run count.
    """
    r = distinct_runs(runs, "job_id", "start_time", "end_time").filter(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time"))
    )
    events = r.select(
        "job_id",
        F.explode(F.array(
            F.struct(F.col("start_time").alias("t"), F.lit(1).alias("d")),
            F.struct(F.col("end_time").alias("t"), F.lit(-1).alias("d")),
        )).alias("e"),
    ).select("job_id", "e.t", "e.d")
    net = events.groupBy("job_id", "t").agg(F.sum("d").alias("d"))
    running = Window.partitionBy("job_id").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = net.withColumn("level", F.sum("d").over(running))
    peak = Window.partitionBy("job_id").orderBy(F.col("level").desc(), F.col("t").asc())
    return levels.withColumn("_r", F.row_number().over(peak)).filter(F.col("_r") == 1).select(
        "job_id", F.col("level").cast("bigint").alias("max_concurrent"), F.col("t").alias("first_peak_at")
    )


def duration_anomalies(runs: DataFrame, min_runs: int = 20, z: float = 3.0) -> DataFrame:
    """Successful runs longer than their job's mean plus ``z`` population deviations.

    Job statistics are one small row per job; the join back to runs lets adaptive
    execution broadcast them when they are small, or split a hot job's partition.
    """
    ok = distinct_runs(runs.filter((F.col("status") == "SUCCESS") & F.col("duration_seconds").isNotNull()), "job_id", "duration_seconds")
    stats = ok.groupBy("job_id").agg(
        F.count("run_id").alias("_n"),
        F.avg("duration_seconds").alias("mean_sec"),
        F.stddev_pop("duration_seconds").alias("stddev_sec"),
    ).filter((F.col("_n") >= min_runs) & (F.col("stddev_sec") > 0)).drop("_n")
    joined = ok.join(stats, "job_id")
    out = joined.filter(F.col("duration_seconds") > F.col("mean_sec") + F.lit(z) * F.col("stddev_sec"))
    return out.select(
        "job_id", "run_id", "duration_seconds", "mean_sec", "stddev_sec",
        ((F.col("duration_seconds") - F.col("mean_sec")) / F.col("stddev_sec")).alias("z_score"),
    )


def stale_jobs(jobs: DataFrame, runs: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Scheduled jobs whose last start is missing or older than ``days`` before ``as_of``."""
    last = runs.groupBy("job_id").agg(F.max("start_time").alias("last_start"))
    scheduled = jobs.filter(F.col("schedule_cron").isNotNull() & (F.col("schedule_cron") != ""))
    out = scheduled.select("job_id", "job_name", "schedule_cron").join(last, "job_id", "left")
    cutoff = ntz_literal(as_of - dt.timedelta(days=days))
    return out.filter(F.col("last_start").isNull() | (F.col("last_start") < cutoff))


def message_template(msg: Column) -> Column:
    """First line of a message, digit runs replaced by ``#``, surrounding whitespace removed."""
    first_line = F.regexp_extract(msg, r"^[^\r\n]*", 0)
    return F.regexp_replace(F.regexp_replace(first_line, "[0-9]+", "#"), r"^\s+|\s+$", "")


def error_message_templates(runs: DataFrame) -> DataFrame:
    """Error messages grouped into digit-free templates, per exact status."""
    msgs = distinct_runs(
        runs.filter(F.col("error_message").isNotNull() & (F.col("error_message") != "")),
        "job_id", "status", "error_message",
    )
    return msgs.groupBy(message_template(F.col("error_message")).alias("template"), "status").agg(
        F.count("run_id").alias("occurrences"),
        F.count_distinct("job_id").alias("jobs"),
        F.min("run_id").alias("example_run_id"),
    )
