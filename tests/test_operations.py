"""Jobs for those who run the platform, against SQL and plain versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from runlens.functions.markdown import NO_ROWS, markdown_tables
from runlens.operators import incidents, schedules


def test_incidents_run_over_midnight(spark):
    # Runs made up for the test: two days joined at midnight, a gap of exactly an hour, one of a second more.
    at = lambda *x: dt.datetime(2025, 1, *x)
    starts = [at(1, 23, 30), at(2, 0, 10), at(2, 1, 10), at(2, 2, 10, 1), at(2, 2, 20), at(9, 0, 0), at(9, 0, 0)]
    rows = [(i, i % 3, "FAILED", s, f"no disk {i}") for i, s in enumerate(starts)]
    runs = spark.createDataFrame(rows + rows[:2], "run_id long, job_id long, status string, start_time timestamp_ntz, error_message string")
    found = sorted((r.started_at, r.last_failure_at, r.runs, r.jobs, r.first_run_id) for r in incidents.failure_incidents(runs).collect())
    assert found == [(starts[0], starts[2], 3, 3, 0), (starts[3], starts[4], 2, 2, 3), (starts[5], starts[5], 2, 2, 5)]


@pytest.mark.parametrize("text,good", [
    ("* * * * *", True), ("*/7 1-5/2,9 1,15 * 7", True), ("0 0 * * 5-7", True), ("5  6\t* * 0", True), ("60 * * * *", False), ("* * 0 * *", False), ("* * * * 8", False),
    ("5-1 * * * *", False), ("5/2 * * * *", False), ("*/0 * * * *", False), ("* * * *", False), ("* * * * * *", False), ("a * * * *", False), ("1, * * * *", False), ("", False), (None, False),
])
def test_cron_texts(text, good):
    assert (schedules.cron_schedule(text) is not None) == good


def is_due(cron: str, t: dt.datetime) -> bool:
    """Whether a schedule is due, field by field."""
    def allows(field, value, low, high):
        for item in field.split(","):
            span, _, step = item.partition("/")
            first, last = (low, high) if span == "*" else map(int, (span.split("-") * 2)[:2])
            if first <= value <= last and (value - first) % int(step or 1) == 0:
                return True
        return False
    minute, hour, day, month, week = cron.split()
    by_date, by_week = allows(day, t.day, 1, 31), any(allows(week, d, 0, 7) for d in {t.isoweekday() % 7, t.isoweekday()})
    days = by_date and by_week if "*" in (day[0], week[0]) else by_date or by_week
    return allows(minute, t.minute, 0, 59) and allows(hour, t.hour, 0, 23) and allows(month, t.month, 1, 12) and days


def test_schedule_adherence(spark):
    draw, start, end = random.Random(1), dt.datetime(2024, 2, 27, 5, 3), dt.datetime(2024, 3, 12, 1, 0)
    crons = ["*/30 * * * *", "5 4 * * 7", "0 6 1,5 * 1-5/2", "15 3-20/5 */2 * 0", "0 0 29 2 *", "7 7 31 4 *", "0 12 * 3 5-7", "bad", None]
    jobs = [(i, c, None if i % 2 else dt.datetime(2024, 3, 1, 0, 0)) for i, c in enumerate(crons * 2)]
    runs = [(n, draw.randrange(20), draw.choice(["SCHEDULE", "MANUAL"]), start - dt.timedelta(days=1) + dt.timedelta(seconds=draw.randrange(16 * 86400))) for n in range(1500)]
    runs += [(9000, 4, "SCHEDULE", dt.datetime(2024, 2, 29, 0, 0)), (9001, 0, "SCHEDULE", None)]
    found = schedules.schedule_adherence(
        spark.createDataFrame(jobs, "job_id long, schedule_cron string, created_at timestamp_ntz"),
        spark.createDataFrame(runs + runs[:99], "run_id long, job_id long, triggered_by string, start_time timestamp_ntz"), start, end,
    )
    want = {}
    for job, cron, created in jobs:
        if cron and cron != "bad":
            minutes = (start + dt.timedelta(minutes=m) for m in range(int((end - start).total_seconds() // 60)))
            due = [t for t in minutes if is_due(cron, t) and t >= (created or start)]
            made = [any(j == job and how == "SCHEDULE" and at and a <= at < b for _, j, how, at in runs) for a, b in zip(due, [*due[1:], end])]
            want[job] = (len(due), sum(made), len(due) - sum(made), max((t for t, m in zip(due, made) if not m), default=None))
    assert {r.job_id: tuple(r)[1:] for r in found.collect()} == want


def test_markdown_tables(spark):
    rows = spark.createDataFrame([("a", 2, "x|y"), ("a", 1, "one\r\ntwo\n"), ("a", 3, None), (None, 1, "")], "g string, n int, t string")
    groups = spark.createDataFrame([("a",), ("b",), (None,)], "g string")
    found = {r.g: r.table for r in markdown_tables(rows, "g", ["n", "t"], [F.col("n").asc()], most=2, groups=groups).collect()}
    head = "| n | t |\n|---|---|\n"
    assert found == {"a": head + "| 1 | one two  |\n| 2 | x\\|y |", "b": NO_ROWS, None: head + "| 1 |  |"}


def test_due_times_are_not_listed_for_each_job(spark):
    """A year of minutes for many jobs is counted from one calendar, not row by row."""
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    jobs = spark.range(20_000).select(F.col("id").alias("job_id"), F.lit("* * * * *").alias("schedule_cron"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    runs = spark.createDataFrame([(1, 7, "SCHEDULE", dt.datetime(2024, 12, 31, 23, 59, 30)), (2, 7, "SCHEDULE", dt.datetime(2024, 12, 31, 23, 57))],
                                 "run_id long, job_id long, triggered_by string, start_time timestamp_ntz")
    found = {tuple(r)[1:]: r.n for r in schedules.schedule_adherence(jobs, runs, start, end).groupBy("due", "met", "missed", "last_missed").agg(F.count("*").alias("n")).select("n", "due", "met", "missed", "last_missed").collect()}
    minutes = 366 * 1440
    assert found == {(minutes, 0, minutes, dt.datetime(2024, 12, 31, 23, 59)): 19_999, (minutes, 2, minutes - 2, dt.datetime(2024, 12, 31, 23, 58)): 1}
