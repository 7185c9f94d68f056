"""Scheduled starts: when a cron expression is due, and whether a run followed."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.sources.tables import ntz_literal

#: Lowest and highest number of minute, hour, day of month, month and day of week, where 0 and 7 are Sunday.
CRON_RANGES = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 7))
CRON_ITEM = re.compile(r"(?:(\*)|([0-9]+)-([0-9]+))(?:/([0-9]+))?|([0-9]+)", re.ASCII)
CALENDAR = ("minutes", "days", "minutes_until", "days_before")


def cron_field(text: str, low: int, high: int) -> set[int] | None:
    """The numbers that a field allows, or None if it isn't one."""
    allowed: set[int] = set()
    for item in text.split(","):
        m = CRON_ITEM.fullmatch(item)
        if not m:
            return None
        star, first, last, step, single = m.groups()
        first, last = (low, high) if star else (int(first or single), int(last or single))
        if not low <= first <= last <= high or step and not int(step):
            return None
        allowed.update(range(first, last + 1, int(step or 1)))
    return allowed


def cron_schedule(text: str | None) -> tuple | None:
    """Minutes of the day, days, months and weekdays (0 to 6, from Sunday), and whether one kind of day is enough.

    None for text that isn't a schedule of five fields.
    """
    fields = (text or "").split()
    if len(fields) != 5:
        return None
    allowed = [cron_field(field, *ends) for field, ends in zip(fields, CRON_RANGES)]
    if None in allowed:
        return None
    minutes, hours, days, months, weekdays = allowed
    either = not fields[2].startswith("*") and not fields[4].startswith("*")
    return sorted(60 * h + m for h in hours for m in minutes), sorted(days), sorted(months), sorted({d % 7 for d in weekdays}), either


def calendars(crons: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """When each distinct ``schedule_cron`` is due from ``first`` to ``last``, as ``(schedule_cron, c)``; texts that aren't schedules have none.

    A schedule has the same minutes on every day that it is due. So ``c`` has its minutes of the day and
    its days, counted from ``first``, and how many of them there are until each minute and before each day.
    """
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    day, month, week = (np.array(x) for x in zip(*((d.day, d.month, d.isoweekday() % 7) for d in dates)))

    def calendar(text: str) -> tuple | None:
        schedule = cron_schedule(text)
        if schedule is None:
            return None
        minutes, days, months, weekdays, either = schedule
        by_date, by_week = np.isin(day, days), np.isin(week, weekdays)
        due = np.isin(month, months) & (by_date | by_week if either else by_date & by_week)
        return text, minutes, np.flatnonzero(due), np.searchsorted(minutes, np.arange(1440), "right"), np.cumsum([0, *due])

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(filter(None, map(calendar, batch["schedule_cron"])), columns=["schedule_cron", *CALENDAR])

    texts = crons.select("schedule_cron").where("schedule_cron is not null").distinct()
    listed = texts.mapInPandas(found, ", ".join(["schedule_cron string", *(f"{name} array<int>" for name in CALENDAR)]))
    return listed.select("schedule_cron", F.struct(*CALENDAR).alias("c"))


def due_until(at: Column, first: dt.date) -> Column:
    """How many due times the calendar ``c``, which begins on ``first``, has until ``at``, itself included."""
    day, minute = F.datediff(at, F.lit(first)), F.hour(at) * 60 + F.minute(at)
    before, n = F.get("c.days_before", day), F.size("c.minutes")
    today = (F.get("c.days_before", day + 1) - before) * F.get("c.minutes_until", minute)
    return F.when(day < 0, 0).when(day >= F.size("c.days_before") - 1, F.size("c.days") * n).otherwise(before * n + today)


def schedule_adherence(jobs: DataFrame, runs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """How many scheduled starts each job made or missed.

    A due time is met by a scheduled run that starts before the next one. Due times are numbered by the
    calendar of their schedule and never listed for a job: each run tells the number of the time that it
    met, and the missed ones are the rest.
    """
    first, instant = start.date(), F.make_dt_interval(secs=F.lit(0.000001))
    before = lambda at: due_until(at - instant, first)
    own = jobs.select("job_id", "created_at", "schedule_cron").join(calendars(jobs, first, end.date()), "schedule_cron")
    # Due times are those numbered over ``low`` and up to ``high``.
    own = own.withColumns({"high": before(ntz_literal(end)), "low": F.greatest(before(ntz_literal(start)), before(F.col("created_at")))})
    started = runs.where((F.col("triggered_by") == "SCHEDULE") & (F.col("start_time") >= ntz_literal(start)) & (F.col("start_time") < ntz_literal(end)))
    minute = F.col("start_time") - F.make_dt_interval(secs=F.date_part(F.lit("SECOND"), "start_time"))
    started = started.select("job_id", minute.alias("at")).distinct()
    met = started.join(own, "job_id").select("job_id", "low", "high", due_until(F.col("at"), first).alias("number")).where("number > low").distinct()
    # Without a gap, the latest due times that were met are numbered from ``high`` down.
    place = F.row_number().over(Window.partitionBy("job_id").orderBy(F.col("number").desc()))
    met = met.withColumn("unbroken", F.col("number") == F.col("high") - place + 1)
    met = met.groupBy("job_id").agg(F.count("*").alias("met"), F.count_if("unbroken").alias("unbroken"))
    out = own.join(met, "job_id", "left").fillna(0, ["met", "unbroken"]).withColumn("due", F.greatest(F.col("high") - F.col("low"), F.lit(0)).cast("long"))
    last = (F.col("high") - F.col("unbroken") - 1).cast("int")
    n = F.size("c.minutes")
    day = F.date_add(F.lit(first), F.get("c.days", F.floor(last / n).cast("int")))
    last_missed = day.cast("timestamp_ntz") + F.make_dt_interval(mins=F.get("c.minutes", last % n))
    return out.select("job_id", "due", "met", (F.col("due") - F.col("met")).alias("missed"), F.when(F.col("due") > F.col("met"), last_missed).alias("last_missed"))
