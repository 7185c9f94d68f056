"""Failure streaks across day boundaries against a brute-force computation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from runlens.operators.reliability import consecutive_failure_streaks
from runlens.sources.tables import JOB_RUNS


def brute_force(rows):
    by_job = {}
    for r in {r[0]: r for r in rows}.values():
        if r[4] is not None:
            by_job.setdefault(r[1], []).append(r)
    out = {}
    for job, rs in by_job.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        streaks, cur = [], []
        for r in rs:
            if r[3] == "FAILED":
                cur.append(r[0])
            else:
                if cur:
                    streaks.append(cur)
                cur = []
        current = len(cur)
        if cur:
            streaks.append(cur)
        if not streaks:
            continue
        longest = max(len(s) for s in streaks)
        first = next(s for s in streaks if len(s) == longest)
        out[job] = (longest, first[0], first[-1], current)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_streaks_match_brute_force(spark, seed):
    # Made-up runs for the test: few days, long failure runs that cross midnight,
    # repeated deliveries and NULL starts.
    rnd = random.Random(seed)
    rows = []
    run_id = 1
    base = dt.datetime(2024, 1, 1)
    for job in range(1, 6):
        t = base
        p_fail = rnd.choice([0.3, 0.7, 0.95])
        for _ in range(rnd.randint(5, 120)):
            t = t + dt.timedelta(hours=rnd.choice([0, 1, 3, 7, 25]))
            status = "FAILED" if rnd.random() < p_fail else rnd.choice(["SUCCESS", "TIMEDOUT", "RUNNING"])
            start = None if rnd.random() < 0.03 else t
            row = (run_id, job, f"job{job}", status, start, None, 10, "a, b", None, "API", None)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
            run_id += 1
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, JOB_RUNS)
    got = {r.job_id: (r.longest_streak, r.streak_start_run_id, r.streak_end_run_id, r.current_streak)
           for r in consecutive_failure_streaks(df).collect()}
    assert got == brute_force(rows)


def brute_positions(rows):
    by_job = {}
    for r in {r[0]: r for r in rows}.values():
        if r[4] is not None:
            by_job.setdefault(r[1], []).append(r)
    out = {}
    for rs in by_job.values():
        rs.sort(key=lambda r: (r[4], r[0]))
        pos = 0
        for r in rs:
            pos = pos + 1 if r[3] == "FAILED" else 0
            if pos:
                out[r[0]] = pos
    return out


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_streak_positions_match_brute_force(spark, seed):
    # Made-up runs for the test, as above.
    rnd = random.Random(seed)
    rows, t = [], dt.datetime(2024, 3, 1)
    for run_id in range(1, 300):
        t = t + dt.timedelta(hours=rnd.choice([0, 2, 5, 26]))
        status = "FAILED" if rnd.random() < 0.8 else "SUCCESS"
        rows.append((run_id, rnd.randint(1, 3), "j", status, t, None, 1, None, None, None, None))
    df = spark.createDataFrame(rows, JOB_RUNS)
    from runlens.operators.reliability import failure_streak_positions

    got = {r.run_id: r.streak_position for r in failure_streak_positions(df).collect()}
    assert got == brute_positions(rows)
