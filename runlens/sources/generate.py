"""Seeded synthetic job catalogs and run histories, generated in parallel.

Every random draw is a hash of ``(seed, key, field)``, so each row depends only on its
own key: the same keys give the same rows at any partition count and on any cluster,
and generation spreads over as many tasks as the keys do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Job types with their weight in the catalog, what their jobs do and what they do it to.
JOB_TYPES = {
    "ETL": (5, "load", ("orders", "shipments", "tickets", "sensor_readings", "price_lists")),
    "ML": (4, "fit", ("demand_model", "ranking_model", "anomaly_model", "routing_model")),
    "Reporting": (2, "publish", ("margin_figures", "staffing_figures", "delivery_times")),
    "Maintenance": (2, "tidy", ("old_snapshots", "scratch_tables", "access_lists")),
    "DQ": (1, "verify", ("key_columns", "row_counts", "late_rows")),
    "Streaming": (1, "follow", ("page_views", "machine_events", "chat_events")),
}
JOB_TEMPLATES = [
    (f"{verb}_{what}", kind, f"{verb.capitalize()} {what.replace('_', ' ')} for the {kind} team.")
    for kind, (weight, verb, subjects) in JOB_TYPES.items()
    for what in (subjects * weight)[:weight]
]

# Owners, cluster types and cron schedules drawn uniformly for each job.
OWNERS = [
    "alice.chen@company.com", "bob.kumar@company.com", "carol.smith@company.com",
    "david.lee@company.com", "emily.jones@company.com",
]
CLUSTER_TYPES = ["job_cluster", "all_purpose_cluster"]
SCHEDULES = ["0 2 * * *", "0 6 * * 1", "0 */4 * * *", "30 1 * * *", "0 0 * * 0", "0 8 * * 1-5"]

# Task names; each run lists 2 to 6 distinct ones.
TASK_POOL = [f"{verb}_{what}" for verb in ("fetch", "clean", "join", "store") for what in ("source", "lookups", "results")]

# Error messages per non-successful status; ``{}`` is a drawn number.
ERROR_MESSAGES = {
    "FAILED": [
        "Worker {} ran out of memory while sorting.",
        "Column c{} is missing from the input.",
        "Input folder {} is empty.",
        "Service answered with code {} three times in a row.",
        "Found {} rows without a key.",
    ],
    "TIMEDOUT": ["Stopped after waiting {} minutes for a free worker.", "Step {} was still running at the time limit."],
    "CANCELLED": ["Stopped by operator {}.", "Stopped because job {} before it didn't finish."],
}

# Run statuses with their probabilities, and each status's duration range in seconds.
STATUS_WEIGHTS = [("SUCCESS", 0.72), ("FAILED", 0.17), ("TIMEDOUT", 0.07), ("CANCELLED", 0.04)]
DURATION_RANGES = {"SUCCESS": (120, 3200), "FAILED": (30, 2000), "TIMEDOUT": (3600, 7200), "CANCELLED": (10, 600)}
TRIGGERS = ["SCHEDULE", "MANUAL", "API"]


def draw(seed: int, key: Column, field: str, n: int) -> Column:
    """A uniform integer in ``[0, n)`` determined by ``(seed, key, field)``."""
    return F.pmod(F.xxhash64(F.lit(seed), key, F.lit(field)), F.lit(n)).cast("int")


def between(seed: int, key: Column, field: str, lo: int, hi: int) -> Column:
    """A uniform integer in ``[lo, hi]``."""
    return draw(seed, key, field, hi - lo + 1) + F.lit(lo)


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def generate_jobs(keys: DataFrame, seed: int = 42, key_col: str = "job_id") -> DataFrame:
    """One synthetic catalog row per key: a template, owner, cluster, schedule, tags and time."""
    k = F.col("job_id")
    t = draw(seed, k, "template", len(JOB_TEMPLATES))
    name = _pick([n for n, _, _ in JOB_TEMPLATES], t)
    job_type = _pick([ty for _, ty, _ in JOB_TEMPLATES], t)
    created = F.make_timestamp_ntz(
        F.lit(2023), between(seed, k, "month", 1, 12), between(seed, k, "day", 1, 28),
        draw(seed, k, "hour", 24), draw(seed, k, "minute", 60), F.lit(0),
    )
    return keys.select(F.col(key_col).cast("bigint").alias("job_id")).distinct().select(
        "job_id",
        F.concat(name, F.lit("_"), F.col("job_id").cast("string")).alias("job_name"),
        job_type.alias("job_type"),
        _pick([d for _, _, d in JOB_TEMPLATES], t).alias("description"),
        _pick(OWNERS, draw(seed, F.col("job_id"), "owner", len(OWNERS))).alias("owner"),
        _pick(CLUSTER_TYPES, draw(seed, F.col("job_id"), "cluster", len(CLUSTER_TYPES))).alias("cluster_type"),
        _pick(SCHEDULES, draw(seed, F.col("job_id"), "schedule", len(SCHEDULES))).alias("schedule_cron"),
        F.to_json(F.struct(F.lit("production").alias("env"), F.lower(job_type).alias("team"))).alias("tags"),
        created.alias("created_at"),
    )


def _status(u: Column) -> Column:
    expr, acc = None, 0.0
    for status, weight in STATUS_WEIGHTS[:-1]:
        acc += weight
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(STATUS_WEIGHTS[-1][0]))


def generate_runs(jobs: DataFrame, seed: int = 42, url_base: str = "https://jobs.example.com/#job") -> DataFrame:
    """Fan each job out to 30-90 runs with weighted status, status-dependent duration and
    message, 2-6 distinct tasks and a trigger. ``run_id`` is ``job_id * 100 + ordinal``, so
    no global numbering is needed."""
    jid = F.col("job_id")
    per_job = jobs.select("job_id", "job_name", between(seed, jid, "runs", 30, 90).alias("_n"))
    runs = per_job.select("job_id", "job_name", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_ord"))
    runs = runs.withColumn("run_id", F.col("job_id") * 100 + F.col("_ord"))
    rid = F.col("run_id")
    status = _status(draw(seed, rid, "status", 10_000) / F.lit(10_000.0))
    runs = runs.withColumn("status", status)
    duration = None
    for st, (lo, hi) in DURATION_RANGES.items():
        d = between(seed, rid, f"duration_{st}", lo, hi)
        duration = F.when(F.col("status") == st, d) if duration is None else duration.when(F.col("status") == st, d)
    start = F.make_timestamp_ntz(F.lit(2024), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)) + F.make_dt_interval(
        between(seed, rid, "day", 0, 480), draw(seed, rid, "hour", 24), draw(seed, rid, "minute", 60), F.lit(0)
    )
    shuffled = F.array_sort(F.transform(
        F.array(*[F.lit(t) for t in TASK_POOL]),
        lambda t: F.struct(F.xxhash64(F.lit(seed), rid, t).alias("h"), t.alias("name")),
    ))
    tasks = F.array_join(F.transform(F.slice(shuffled, 1, between(seed, rid, "tasks", 2, 6)), lambda s: s["name"]), ", ")
    message = None
    for st, msgs in ERROR_MESSAGES.items():
        m = F.replace(_pick(msgs, draw(seed, rid, "message", len(msgs))), F.lit("{}"), between(seed, rid, "number", 2, 99).cast("string"))
        message = F.when(F.col("status") == st, m) if message is None else message.when(F.col("status") == st, m)
    runs = runs.withColumns({"duration_seconds": duration.cast("bigint"), "start_time": start})
    return runs.select(
        "run_id", "job_id", "job_name", "status", "start_time",
        (F.col("start_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("duration_seconds"))).alias("end_time"),
        "duration_seconds",
        tasks.alias("tasks"),
        message.alias("error_message"),
        _pick(TRIGGERS, draw(seed, rid, "trigger", len(TRIGGERS))).alias("triggered_by"),
        F.concat(F.lit(url_base + "/"), F.col("job_id").cast("string"), F.lit("/run/"), rid.cast("string")).alias("run_url"),
    )
