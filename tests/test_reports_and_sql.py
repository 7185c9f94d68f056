"""Report rendering and SQL tool jobs: SQL statements, edge cases and written files."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runlens.functions.formatting import escape_cell, format_duration, format_tags, parse_tags, document_name, parse_document_name
from runlens.operators import sql_tools
from runlens.plans import reports as rp
from tests.compare import assert_same

NAMES = ["report_file_names", "format_run_fields", "screen_sql_statements", "report_recent_runs_section", "report_top_errors_section"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(rp, name)(spark, data_dir), data_dir, getattr(rp, name.upper() + "_SQL"))


def test_format_duration_edges(spark):
    df = spark.createDataFrame([(None,), (0,), (59,), (60,), (3600,), (90061,)], "s long")
    got = [r[0] for r in df.select(format_duration(F.col("s"))).collect()]
    assert got == ["N/A", "0s", "59s", "1m 0s", "1h 0m 0s", "25h 1m 1s"]


def test_tags_tolerate_bad_json(spark):
    rows = [(None,), ("",), ("bad",), ("[1]",), ("{}",), ('{"a":"1","b":2,"a":"3"}',)]
    df = spark.createDataFrame(rows, "t string").select(format_tags(parse_tags(F.col("t"))).alias("x"))
    assert [r.x for r in df.collect()] == ["—"] * 5 + ["`a:3`, `b:2`"]


def test_escape_then_cut(spark):
    df = spark.createDataFrame([("a" * 119 + "|",), (None,)], "m string")
    got = [r[0] for r in df.select(escape_cell(F.col("m"))).collect()]
    assert got == ["a" * 119 + "\\", ""]


def test_document_name_round_trip(spark):
    df = spark.createDataFrame([("Daily Load/EU", 7), ("notes", None)], "n string, i long")
    name = df.select(document_name(F.col("n"), F.lit(7)).alias("f")).first().f
    assert name == "daily_load-eu__7.md"
    job_id, job_name = parse_document_name(F.lit("kb/" + name))
    row = spark.range(1).select(job_id.alias("i"), job_name.alias("n")).first()
    assert (row.i, row.n) == (7, "daily load-eu")
    row = spark.range(1).select(*[c.alias(a) for c, a in zip(parse_document_name(F.lit("notes.md")), ["i", "n"])]).first()
    assert (row.i, row.n) == (None, "notes.md")


@pytest.mark.parametrize("text,screen", [
    ("select 1", True),
    ("/* c */ SELECT 1", True),
    ("", False),
    ("DROP TABLE t", False),
    ("WITH a AS (SELECT 1) SELECT * FROM a", False),
    ("/* -- */ INSERT INTO t /*\n*/ SELECT 1", True),
    ("SELECT 1; DROP TABLE jobs", True),
    ("(SELECT 1)", False),
])
def test_screening(spark, text, screen):
    # Statements made up for the test.
    calls = spark.createDataFrame([(1, 1, text)], "call_id long, request_id long, sql_text string").withColumn("called_at", F.current_timestamp())
    assert sql_tools.screen_statements(calls).first().is_select is screen


def test_render_job_reports_writes_files(spark, sf0001):
    ledger = rp.render_job_reports(spark, sf0001).collect()
    assert ledger and all(r.error is None and r.bytes > 0 for r in ledger)
    names = {r.file_name for r in ledger}
    assert len(names) == len(ledger)
