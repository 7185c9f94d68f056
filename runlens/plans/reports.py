"""Report jobs: rendered job reports, their sections and display fields; screening of SQL statements.

Each job takes ``(spark, data_dir)``. ``*_SQL`` constants state exact results in SQL
over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.formatting import (
    document_name, escape_cell, format_duration, format_tags, format_timestamp, or_default, parse_tags, status_icon,
)
from runlens.operators import reports, run_stats, sql_tools
from runlens.operators.job_knowledge import JobKnowledge
from runlens.session import fresh_dir, stable_dir
from runlens.sources.tables import catalog_runs, distinct_runs, load_table, ntz_literal


def _jr(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "jobs"), load_table(spark, data_dir, "job_runs")


def render_job_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every catalog job's report and write it as ``<name>__<id>.md`` in a fresh folder.

    The generation time printed in each report is the newest run start in the history, so
    the same data always renders the same reports. Returns the write ledger joined to the
    job ids: ``(job_id, file_name, bytes, error)``; the job fails if any file failed.
    """
    jobs, runs = _jr(spark, data_dir)
    generated = runs.agg(F.max("start_time")).first()[0]
    stamp = ntz_literal(generated) if generated is not None else F.lit(None).cast("timestamp_ntz")
    docs = reports.job_reports(run_stats.job_details(jobs, runs), stamp)
    ledger = reports.publish_documents(docs, fresh_dir(spark, "job-reports"))
    # File names derive from the catalog alone, so attaching job ids needs no second pass over runs.
    names = jobs.select("job_id", document_name(F.col("job_name"), F.col("job_id")).alias("file_name"))
    return names.join(ledger, "file_name").select("job_id", "file_name", "bytes", "error")


def report_recent_runs_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Recent Runs block of every catalog job's report."""
    details = run_stats.job_details(*_jr(spark, data_dir))
    return details.select(
        "job_id", F.size("recent_runs").cast("int").alias("n"), reports.recent_runs_section(F.col("recent_runs")).alias("section")
    )


def report_top_errors_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Top Error Messages block of every catalog job that has errors."""
    jobs, runs = _jr(spark, data_dir)
    errors = run_stats.top_errors(catalog_runs(runs, jobs), 5).groupBy("job_id").agg(
        F.sort_array(F.collect_list(F.struct(*run_stats.ERROR_FIELDS))).alias("top_errors")
    )
    return errors.select("job_id", reports.top_errors_section(F.col("top_errors")).alias("section"))


def report_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report file name of every catalog job."""
    jobs = load_table(spark, data_dir, "jobs")
    return jobs.select("job_id", document_name(F.col("job_name"), F.col("job_id")).alias("file_name"))


def format_run_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display forms of every run's duration, start, status, trigger, link and error."""
    r = distinct_runs(load_table(spark, data_dir, "job_runs"), "duration_seconds", "start_time", "status", "triggered_by", "run_url", "error_message")
    return r.select(
        "run_id",
        format_duration(F.col("duration_seconds")).alias("duration_text"),
        format_timestamp(F.col("start_time")).alias("start_text"),
        status_icon(F.col("status")).alias("status_icon"),
        or_default(F.col("triggered_by")).alias("triggered_by_text"),
        or_default(F.col("run_url")).alias("url_text"),
        escape_cell(F.col("error_message")).alias("error_cell"),
    )


def parse_job_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job's tags as a map and as the back-ticked text the reports show."""
    jobs = load_table(spark, data_dir, "jobs")
    parsed = jobs.select("job_id", parse_tags(F.col("tags")).alias("tags_map"))
    return parsed.select("job_id", "tags_map", format_tags(F.col("tags_map")).alias("tags_text"))


def screen_sql_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged SQL statement labelled by the first-token rule."""
    return sql_tools.screen_statements(load_table(spark, data_dir, "sql_tool_calls"))


REFRESH_FROM, REFRESH_TO = dt.datetime(2025, 4, 18), dt.datetime(2025, 4, 25)


def refresh_job_knowledge(spark: SparkSession, data_dir: str, since: dt.datetime = REFRESH_FROM, until: dt.datetime = REFRESH_TO) -> DataFrame:
    """Bring every job's report, chunks and vectors from ``since`` to ``until``, each where later jobs find it.

    A first run publishes everything as of ``since``. From then on only jobs whose history or
    catalog row changed are written again. ``changed`` tells which jobs ran in between.
    """
    jobs, runs = _jr(spark, data_dir)
    knowledge = JobKnowledge(spark, stable_dir(spark, "job-knowledge", data_dir))
    if not knowledge.reports.exists():
        knowledge.refresh(jobs, runs, since)
    published = knowledge.refresh(jobs, runs, until)
    ran = runs.where((F.col("start_time") > ntz_literal(since)) & (F.col("start_time") <= ntz_literal(until))).select("job_id").distinct()
    return published.join(ran.withColumn("changed", F.lit(True)), "job_id", "left").select(
        "job_id", F.col("source_file").alias("file_name"), "report", "chunks", F.coalesce("changed", F.lit(False)).alias("changed")
    )


REPORT_FILE_NAMES_SQL = """
SELECT job_id, lower(replace(replace(job_name, ' ', '_'), '/', '-')) || '__' || job_id || '.md' AS file_name FROM jobs
"""

FORMAT_RUN_FIELDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM job_runs)
SELECT run_id,
       CASE WHEN duration_seconds IS NULL THEN 'N/A'
            WHEN duration_seconds // 3600 > 0 THEN (duration_seconds // 3600) || 'h ' || ((duration_seconds % 3600) // 60) || 'm ' || (duration_seconds % 60) || 's'
            WHEN (duration_seconds % 3600) // 60 > 0 THEN ((duration_seconds % 3600) // 60) || 'm ' || (duration_seconds % 60) || 's'
            ELSE (duration_seconds % 60) || 's' END AS duration_text,
       coalesce(strftime(start_time, '%Y-%m-%d %H:%M') || ' UTC', 'N/A') AS start_text,
       CASE status WHEN 'SUCCESS' THEN '✅' WHEN 'FAILED' THEN '❌' WHEN 'TIMEDOUT' THEN '⏱️'
                   WHEN 'CANCELLED' THEN chr(128683) ELSE '❓' END AS status_icon,
       coalesce(nullif(triggered_by, ''), 'N/A') AS triggered_by_text,
       coalesce(nullif(run_url, ''), 'N/A') AS url_text,
       coalesce(substring(replace(error_message, '|', '\\|'), 1, 120), '') AS error_cell
FROM r
"""

SCREEN_SQL_STATEMENTS_SQL = """
WITH s AS (
  SELECT call_id,
         regexp_replace(
           regexp_replace(regexp_replace(coalesce(sql_text, ''), '--[^\\n]*', '', 'g'), '/\\*(?s:.*?)\\*/', '', 'g'),
           '^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$',
           '', 'g') AS body
  FROM sql_tool_calls
)
SELECT call_id,
       upper(regexp_extract(body, '^[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')) AS first_token,
       upper(regexp_extract(body, '^[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')) = 'SELECT' AS is_select
FROM s
"""

REPORT_RECENT_RUNS_SECTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE job_id IN (SELECT job_id FROM jobs)),
k AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY start_time DESC NULLS LAST, run_id DESC) AS rn FROM r),
l AS (
  SELECT job_id, rn,
         '| ' || run_id || ' | ' ||
         CASE status WHEN 'SUCCESS' THEN '✅' WHEN 'FAILED' THEN '❌' WHEN 'TIMEDOUT' THEN '⏱️'
                     WHEN 'CANCELLED' THEN chr(128683) ELSE '❓' END || ' ' || status || ' | ' ||
         coalesce(strftime(start_time, '%Y-%m-%d %H:%M'), 'N/A') || ' | ' ||
         coalesce(strftime(end_time, '%Y-%m-%d %H:%M'), 'N/A') || ' | ' ||
         CASE WHEN duration_seconds IS NULL THEN 'N/A'
              WHEN duration_seconds // 3600 > 0 THEN (duration_seconds // 3600) || 'h ' || ((duration_seconds % 3600) // 60) || 'm ' || (duration_seconds % 60) || 's'
              WHEN (duration_seconds % 3600) // 60 > 0 THEN ((duration_seconds % 3600) // 60) || 'm ' || (duration_seconds % 60) || 's'
              ELSE (duration_seconds % 60) || 's' END || ' | ' ||
         coalesce(triggered_by, 'N/A') || ' | ' || coalesce(tasks, 'N/A') || ' |' AS line
  FROM k WHERE rn <= 10
),
g AS (SELECT job_id, count(*) AS n, string_agg(line, chr(10) ORDER BY rn) AS body FROM l GROUP BY job_id)
SELECT j.job_id, coalesce(g.n, 0)::INTEGER AS n,
       '## Recent Runs (last ' || coalesce(g.n, 0) || ')' || chr(10) || chr(10)
       || '| Run ID | Status | Start Time | End Time | Duration | Triggered By | Tasks |' || chr(10)
       || '|--------|--------|------------|----------|----------|--------------|-------|'
       || coalesce(chr(10) || g.body, '') AS section
FROM jobs j LEFT JOIN g USING (job_id)
"""

REPORT_TOP_ERRORS_SECTION_SQL = """
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE job_id IN (SELECT job_id FROM jobs)),
e AS (
  SELECT job_id, error_message, status, count(*) AS occurrences
  FROM r WHERE error_message IS NOT NULL AND error_message <> '' GROUP BY ALL
),
k AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY occurrences DESC, error_message, status) AS rn FROM e),
l AS (
  SELECT job_id, rn,
         '| ' || rn || ' | ' ||
         CASE status WHEN 'SUCCESS' THEN '✅' WHEN 'FAILED' THEN '❌' WHEN 'TIMEDOUT' THEN '⏱️'
                     WHEN 'CANCELLED' THEN chr(128683) ELSE '❓' END || ' ' || status || ' | ' ||
         occurrences || ' | `' || substring(replace(error_message, '|', '\\|'), 1, 120) || '` |' AS line
  FROM k WHERE rn <= 5
)
SELECT job_id,
       '## Top Error Messages' || chr(10) || chr(10) || '| # | Status | Occurrences | Error Message |' || chr(10)
       || '|---|--------|-------------|---------------|' || chr(10) || string_agg(line, chr(10) ORDER BY rn) AS section
FROM l GROUP BY job_id
"""
