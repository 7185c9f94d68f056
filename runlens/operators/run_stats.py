"""Reliability statistics, latest runs, recent runs and error rankings over the run history.

All operators take the raw ``jobs`` and ``job_runs`` DataFrames and treat repeated
deliveries of a run as one run. Aggregations run per job with partial aggregation before
the shuffle, and per-job top-k lists use a ranked window whose limit Spark applies on the
map side too, so a job holding a large share of all runs does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.functions.formatting import minute_text
from runlens.sources.tables import catalog_runs, distinct_runs, half_up, pct

# The four statuses the reports count separately; other statuses count only in totals.
COUNTED_STATUSES = ("SUCCESS", "FAILED", "TIMEDOUT", "CANCELLED")


def newest_first() -> list[Column]:
    """Run order of every report: latest start first, NULL starts last, ties to the higher id."""
    return [F.col("start_time").desc_nulls_last(), F.col("run_id").desc()]


def rank_newest(runs: DataFrame, k: int | None, partition: str = "job_id") -> DataFrame:
    """Number each job's runs newest first as ``rank`` and keep the first ``k`` (all if None)."""
    w = Window.partitionBy(partition).orderBy(*newest_first())
    ranked = runs.withColumn("rank", F.row_number().over(w))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def _status_count(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def run_aggregates(runs: DataFrame) -> DataFrame:
    """Per job_id: total runs, the four status counts and duration mean, minimum and maximum."""
    return runs.groupBy("job_id").agg(
        F.count("run_id").alias("total_runs"),
        _status_count("SUCCESS").alias("success_runs"),
        _status_count("FAILED").alias("failed_runs"),
        _status_count("TIMEDOUT").alias("timedout_runs"),
        _status_count("CANCELLED").alias("cancelled_runs"),
        F.avg("duration_seconds").alias("avg_duration_raw"),
        F.min("duration_seconds").alias("min_duration_sec"),
        F.max("duration_seconds").alias("max_duration_sec"),
        F.max("start_time").alias("last_start"),
    )


STAT_COLUMNS = [
    "total_runs", "success_runs", "failed_runs", "timedout_runs", "cancelled_runs",
    "success_rate_pct", "avg_duration_sec", "min_duration_sec", "max_duration_sec",
]


def job_stats(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Run counts by status, success rate and duration statistics for every catalog job.

    Jobs without runs get zero counts and NULL rate and durations; runs of jobs missing
    from the catalog are ignored. The aggregate runs before the join, so the join sees one
    row per job on each side.
    """
    agg = run_aggregates(distinct_runs(runs, "job_id", "status", "duration_seconds", "start_time"))
    joined = jobs.select("job_id").join(agg, "job_id", "left")
    counts = ["total_runs", "success_runs", "failed_runs", "timedout_runs", "cancelled_runs"]
    return joined.select(
        "job_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        pct(F.col("success_runs"), F.col("total_runs"), 1).alias("success_rate_pct"),
        half_up(F.col("avg_duration_raw"), 0).alias("avg_duration_sec"),
        "min_duration_sec",
        "max_duration_sec",
    )


def status_summary(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """The catalog preview: per job, runs by status, mean duration and last start, by id."""
    agg = run_aggregates(distinct_runs(runs, "job_id", "status", "duration_seconds", "start_time"))
    joined = jobs.select("job_id", "job_name", "job_type").join(agg, "job_id", "left")
    zero = F.lit(0)
    return joined.select(
        "job_id", "job_name", "job_type",
        F.coalesce("total_runs", zero).cast("bigint").alias("total_runs"),
        F.coalesce("success_runs", zero).cast("bigint").alias("success"),
        F.coalesce("failed_runs", zero).cast("bigint").alias("failed"),
        F.coalesce("timedout_runs", zero).cast("bigint").alias("timed_out"),
        F.coalesce("cancelled_runs", zero).cast("bigint").alias("cancelled"),
        half_up(F.col("avg_duration_raw"), 0).alias("avg_duration_sec"),
        F.col("last_start").alias("last_run"),
    ).orderBy("job_id")


LAST_RUN_FIELDS = {
    "run_id": "last_run_id",
    "status": "last_run_status",
    "start_time": "last_run_start",
    "duration_seconds": "last_run_duration_sec",
    "tasks": "last_run_tasks",
    "triggered_by": "last_run_triggered_by",
    "run_url": "last_run_url",
}


def latest_run(runs: DataFrame) -> DataFrame:
    """The newest run of every job_id in the history, catalog or not."""
    cols = [c for c in LAST_RUN_FIELDS if c != "run_id"]
    newest = rank_newest(distinct_runs(runs, "job_id", *cols), 1)
    return newest.select("job_id", *[F.col(c).alias(a) for c, a in LAST_RUN_FIELDS.items()])


def job_profile(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per catalog job: its attributes, statistics and latest run.

    Statistics and the latest run come from one aggregate over one scan: the latest run is
    the ``max_by`` of the run's fields ordered by (start present, start, run id), which
    Spark combines per map task before the shuffle like the counts. The catalog then
    left-joins one row per job, so jobs without runs keep NULL statistics and last run.
    """
    fields = ["status", "start_time", "duration_seconds", "tasks", "triggered_by", "run_url"]
    r = catalog_runs(distinct_runs(runs, "job_id", *fields), jobs)
    newest = F.struct(F.col("start_time").isNotNull(), F.col("start_time"), F.col("run_id"))
    agg = r.groupBy("job_id").agg(
        F.count("run_id").alias("total_runs"),
        _status_count("SUCCESS").alias("success_runs"),
        _status_count("FAILED").alias("failed_runs"),
        _status_count("TIMEDOUT").alias("timedout_runs"),
        _status_count("CANCELLED").alias("cancelled_runs"),
        F.avg("duration_seconds").alias("avg_duration_raw"),
        F.min("duration_seconds").alias("min_duration_sec"),
        F.max("duration_seconds").alias("max_duration_sec"),
        F.max_by(F.struct(*fields), newest).alias("_last"),
    )
    return _profiles(jobs, agg, fields)


def _profiles(jobs: DataFrame, agg: DataFrame, fields: list[str]) -> DataFrame:
    joined = jobs.join(agg, "job_id", "left")
    counts = ["total_runs", "success_runs", "failed_runs", "timedout_runs", "cancelled_runs"]
    return joined.select(
        *jobs.columns,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        pct(F.col("success_runs"), F.col("total_runs"), 1).alias("success_rate_pct"),
        half_up(F.col("avg_duration_raw"), 0).alias("avg_duration_sec"),
        "min_duration_sec",
        "max_duration_sec",
        *[F.col(f"_last.{c}").alias(LAST_RUN_FIELDS[c]) for c in fields],
        *[c for c in ("recent_runs",) if c in agg.columns],
    )


RUN_LOG_COLUMNS = [
    "run_id", "status", "start_time", "end_time", "duration_seconds",
    "triggered_by", "tasks", "error_message", "run_url",
]


def run_log_shape(runs: DataFrame) -> DataFrame:
    """Project runs into the report's run-log shape: minute times and '' for a NULL error."""
    return runs.withColumns({
        "start_time": minute_text(F.col("start_time")),
        "end_time": minute_text(F.col("end_time")),
        "error_message": F.coalesce(F.col("error_message"), F.lit("")),
    })


def recent_runs(runs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest runs of every job, ranked from 1, in run-log shape."""
    ranked = rank_newest(distinct_runs(runs, "job_id", *RUN_LOG_COLUMNS[1:]), k)
    return run_log_shape(ranked).select("job_id", F.col("rank").cast("int").alias("rank"), *RUN_LOG_COLUMNS)


def job_run_log(runs: DataFrame, job_id: int) -> DataFrame:
    """The full run log of one job, newest first; an unknown id gives no rows."""
    one = distinct_runs(runs.filter(F.col("job_id") == F.lit(job_id)), *RUN_LOG_COLUMNS[1:])
    # Sort on the raw start time, not on its minute text, so seconds still order runs.
    return (
        run_log_shape(one.withColumn("_start", F.col("start_time")))
        .orderBy(F.col("_start").desc_nulls_last(), F.col("run_id").desc())
        .select(*RUN_LOG_COLUMNS)
    )


def has_error(c: Column) -> Column:
    """A message counts as an error when it is neither NULL nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def runs_with_errors(runs: DataFrame) -> DataFrame:
    """Every distinct run carrying an error message, whatever its status."""
    return runs.filter(has_error(F.col("error_message"))).distinct()


def error_counts(runs: DataFrame) -> DataFrame:
    """Occurrences of each exact error message per job and status."""
    errs = distinct_runs(runs.filter(has_error(F.col("error_message"))), "job_id", "error_message", "status")
    return errs.groupBy("job_id", "error_message", "status").agg(F.count("run_id").alias("occurrences"))


def top_errors(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent (message, status) groups per job, ranked from 1."""
    w = Window.partitionBy("job_id").orderBy(
        F.col("occurrences").desc(), F.col("error_message").asc(), F.col("status").asc()
    )
    ranked = error_counts(runs).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("job_id", F.col("rank").cast("int").alias("rank"), "error_message", "status", "occurrences")


def jobs_with_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Catalog jobs with their distinct runs; jobs that never ran keep one row.

    Runs are inner-joined, which lets Spark split a job with very many of them, and the jobs
    without runs are added.
    """
    r = distinct_runs(runs, "job_id", "job_name", "status", "start_time", "duration_seconds")
    r = r.withColumnRenamed("job_name", "run_job_name")
    j = jobs.select("job_id", "job_name", "job_type")
    idle = j.join(runs.select("job_id").distinct(), "job_id", "left_anti")
    return j.join(r, "job_id").unionByName(idle, allowMissingColumns=True).select(
        "job_id", "job_name", "job_type", "run_id", "run_job_name", "status", "start_time", "duration_seconds"
    )


def preview_latest_runs(runs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest runs across all jobs, numbered by position.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task before a single
    small merge, so the whole history is never sorted.
    """
    cols = ["job_id", "job_name", "status", "start_time", "duration_seconds"]
    top = distinct_runs(runs, *cols).orderBy(*newest_first()).limit(n)
    w = Window.orderBy(*newest_first())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "run_id", *cols)


def _list_of(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Collect each key's rows as a list of structs ordered by their ``rank`` field."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("items"))


RECENT_FIELDS = ["rank"] + RUN_LOG_COLUMNS
ERROR_FIELDS = ["rank", "error_message", "status", "occurrences"]


def job_details(jobs: DataFrame, runs: DataFrame, recent_k: int = 10, errors_k: int = 5) -> DataFrame:
    """Each job's profile with its recent runs and top errors attached as ordered lists.

    The lists are built from the already-limited top-k rows, so each holds at most ``k``
    entries however many runs the job has. The latest run is the first of them, so only they
    need the runs' texts; the statistics are made from a few short columns.
    """
    known = catalog_runs(runs, jobs)
    fields = [c for c in LAST_RUN_FIELDS if c != "run_id"]
    newest = rank_newest(distinct_runs(known, "job_id", *RUN_LOG_COLUMNS[1:]), recent_k).withColumn("rank", F.col("rank").cast("int"))
    newest = run_log_shape(newest.withColumn("_last", F.when(F.col("rank") == 1, F.struct(*fields))))
    recent = newest.groupBy("job_id").agg(F.sort_array(F.collect_list(F.struct(*RECENT_FIELDS))).alias("recent_runs"), F.first("_last", ignorenulls=True).alias("_last"))
    stats = run_aggregates(distinct_runs(known, "job_id", "status", "duration_seconds", "start_time")).drop("last_start")
    errors = _list_of(top_errors(known, errors_k), "job_id", ERROR_FIELDS).withColumnRenamed("items", "top_errors")
    out = _profiles(jobs, stats.join(recent, "job_id", "left"), fields).join(errors, "job_id", "left")
    empty_recent = F.array().cast(out.schema["recent_runs"].dataType)
    empty_errors = F.array().cast(out.schema["top_errors"].dataType)
    return out.withColumns({
        "recent_runs": F.coalesce(F.col("recent_runs"), empty_recent),
        "top_errors": F.coalesce(F.col("top_errors"), empty_errors),
    })
