"""Checks of the run history against the catalog and against itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.sources.tables import distinct_runs

# Every status a run may carry, in exact case; anything else is quarantined.
KNOWN_STATUSES = ("SUCCESS", "FAILED", "TIMEDOUT", "CANCELLED", "RUNNING", "SKIPPED", "INTERNAL_ERROR")

RULES = ("unknown_job", "unknown_status", "end_before_start", "duration_mismatch")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole-microsecond difference ``end - start`` in seconds, as a double."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def flag_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """All distinct runs with the ordered list of rules each breaks (empty when clean)."""
    known = jobs.select("job_id").distinct().withColumn("_known", F.lit(True))
    r = runs.distinct().join(known, "job_id", "left")
    start, end, dur = F.col("start_time"), F.col("end_time"), F.col("duration_seconds")
    checks = [
        F.when(F.col("_known").isNull(), F.lit("unknown_job")),
        F.when(~F.col("status").isin(*KNOWN_STATUSES), F.lit("unknown_status")),
        F.when(start.isNotNull() & end.isNotNull() & (end < start), F.lit("end_before_start")),
        F.when(
            start.isNotNull() & end.isNotNull() & dur.isNotNull()
            & (end != start + F.make_dt_interval(secs=dur.cast("decimal(18,6)"))),
            F.lit("duration_mismatch"),
        ),
    ]
    reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return r.withColumn("reasons", reasons).drop("_known")


def validate_run_history(spark: SparkSession, jobs: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """Split runs into a clean table and a quarantine table with reasons; return the latter.

    Both tables are written in one pass as two partitions of ``out_dir`` (``table=clean``
    and ``table=quarantine``). The written rows are then counted back and compared with the
    distinct runs read; a mismatch fails the job.
    """
    flagged = flag_runs(jobs, runs).withColumn(
        "table", F.when(F.size("reasons") > 0, F.lit("quarantine")).otherwise(F.lit("clean"))
    )
    flagged.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    written = spark.read.schema(flagged.schema).parquet(out_dir)
    got = written.count()
    expected = runs.select("run_id").distinct().count()
    if got != expected:
        raise RuntimeError(f"run validation wrote {got} runs but read {expected} distinct runs")
    return written.filter(F.col("table") == "quarantine").select("run_id", "job_id", "status", "reasons")


def quarantined_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """The runs that break at least one rule, without writing anything."""
    return flag_runs(jobs, runs).filter(F.size("reasons") > 0).select("run_id", "job_id", "status", "reasons")


def orphan_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs of job ids missing from the catalog, one summary row per missing id."""
    orphans = distinct_runs(runs, "job_id", "job_name", "start_time").join(jobs.select("job_id"), "job_id", "left_anti")
    return orphans.groupBy("job_id").agg(
        F.count("run_id").alias("runs"),
        F.array_sort(F.collect_set("job_name")).alias("job_names"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def jobs_without_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Catalog jobs whose id occurs in no run."""
    return jobs.join(runs.select("job_id").distinct(), "job_id", "left_anti").select(
        "job_id", "job_name", "job_type", "owner", "created_at"
    )


def stale_run_job_names(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose recorded job name differs from the catalog name, by job and name.

    Runs are first reduced to one row per (job, recorded name) with partial counts, so the
    join with the catalog sees groups, not runs.
    """
    per_name = distinct_runs(runs, "job_id", "job_name", "start_time").groupBy("job_id", "job_name").agg(
        F.count("run_id").alias("runs"), F.max("start_time").alias("last_start")
    ).withColumnRenamed("job_name", "run_job_name")
    cat = jobs.select("job_id", F.col("job_name").alias("catalog_name"))
    return per_name.join(cat, "job_id").filter(F.col("run_job_name") != F.col("catalog_name")).select(
        "job_id", "run_job_name", "catalog_name", "runs", "last_start"
    )


def duplicate_run_deliveries(runs: DataFrame) -> DataFrame:
    """Run ids delivered more than once, with the number of copies."""
    return runs.groupBy("run_id").agg(F.max("job_id").alias("job_id"), F.count("*").alias("copies")).filter(
        F.col("copies") > 1
    )
