"""The lasting tables: refreshes that write only what changed, and searches answered from them."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import pyarrow.fs as pafs
import pytest
import regex
from pyspark.sql import functions as F
from runlens.operators.job_knowledge import JobKnowledge
from runlens.plans import reports
from runlens.session import fresh_dir, stable_dir
from runlens.sources.tables import load_table
from tests.compare import duckdb_rows

UNTIL = "(SELECT * FROM job_runs WHERE start_time <= TIMESTAMP '2025-04-25 00:00:00')"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_hold_the_history_so_far(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = {r.job_id: r for r in reports.refresh_job_knowledge(spark, data_dir).collect()}
    assert len(found) == load_table(spark, data_dir, "jobs").count()
    for sql in (reports.REPORT_RECENT_RUNS_SECTION_SQL, reports.REPORT_TOP_ERRORS_SECTION_SQL):
        for job_id, *_, section in duckdb_rows(data_dir, sql.replace("FROM job_runs", f"FROM {UNTIL}"))[1]:
            assert section in found[job_id].report
    ran = {r[0] for r in duckdb_rows(data_dir, f"SELECT DISTINCT job_id FROM {UNTIL} WHERE start_time > TIMESTAMP '2025-04-18 00:00:00'")[1]}
    assert {j for j, r in found.items() if r.changed} == ran & set(found)
    knowledge = JobKnowledge(spark, stable_dir(spark, "job-knowledge", data_dir))
    want = Counter({r.file_name: r.chunks for r in found.values() if r.chunks})
    for table in (knowledge.chunks.read(), knowledge.index.read()):
        assert Counter(r.source_file for r in table.collect()) == want
    for r in found.values():
        starts = range(0, len(r.report), 700)
        assert r.chunks == (0 if r.file_name[0] in "._" else sum(r.report[i : i + 800].strip(" ") != "" for i in starts))


def folders_of(knowledge: JobKnowledge) -> list[dict[int, str]]:
    return [t.folders() for t in (knowledge.reports, knowledge.chunks, knowledge.index.index)]


def test_a_refresh_writes_only_what_changed(spark, sf0001):
    jobs, runs = load_table(spark, sf0001, "jobs"), load_table(spark, sf0001, "job_runs")
    knowledge, as_of = JobKnowledge(spark, fresh_dir(spark, "knowledge"), parts=16), dt.datetime(2025, 1, 1)
    before = {r.job_id: r for r in knowledge.refresh(jobs, runs, as_of).collect()}
    first = folders_of(knowledge)
    files = {f.base_name: f.mtime_ns for f in pafs.LocalFileSystem().get_file_info(pafs.FileSelector(knowledge.folder.removeprefix("file:")))}
    knowledge.refresh(jobs, runs.union(runs), as_of)  # the same runs, delivered twice
    assert folders_of(knowledge) == first

    chosen, left = sorted(before)[:2]
    late = runs.where(F.col("start_time") <= F.lit("2024-12-01").cast("timestamp_ntz")).limit(1)
    late = late.withColumns({"run_id": F.lit(10**12), "job_id": F.lit(chosen).cast("long"), "error_message": F.lit("made up for the test")})
    after = {r.job_id: r for r in knowledge.refresh(jobs.where(F.col("job_id") != left), runs.union(late), as_of).collect()}
    assert {j for j in after if after[j] != before[j]} == {chosen} and set(before) - set(after) == {left}
    assert after[chosen].report != before[chosen].report
    names = spark.createDataFrame([(before[j].source_file,) for j in (chosen, left)], "source_file string")
    parts = knowledge.reports.parts_of(names)
    for one, two in zip(first, folders_of(knowledge)):
        assert {p for p in one if one[p] != two.get(p)} == set(parts) & set(one)
    for f in pafs.LocalFileSystem().get_file_info(pafs.FileSelector(knowledge.folder.removeprefix("file:"))):
        assert (f.mtime_ns == files[f.base_name]) == (f.base_name != after[chosen].source_file)
    assert left not in {r.job_id for r in knowledge.index.read().collect()}


def letter_sums(text: str | None) -> Counter:
    return Counter(sum(map(ord, t)) % 256 for t in (x.lower() for x in regex.findall(r"[\p{L}\p{N}]+", text or "")))
