"""Knowledge-base jobs: snapshots, chunk tables, the embedded index and its refresh.

Each job takes ``(spark, data_dir)`` and reads ``kb_files`` (and ``jobs`` where needed)
from ``data_dir``. Snapshot times default to the newest change in the log, so repeated
runs over the same data give the same result. ``*_SQL`` constants state exact results in
SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators import chunking, vector_index
from runlens.session import stable_dir
from runlens.sources.knowledge_base import folder_at, is_markdown_file, kb_snapshot, latest_modified, list_files, newest_versions
from runlens.sources.published import VersionedTable
from runlens.sources.tables import distinct_runs, load_table, ntz_literal

log = logging.getLogger(__name__)

REFRESH_WINDOW = dt.timedelta(days=30)


def _kb(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "kb_files")


def chunks_at(kb_files: DataFrame, as_of: dt.datetime, created_at: dt.datetime | None = None) -> DataFrame:
    """The chunk table of the folder at ``as_of``; load time defaults to the snapshot time."""
    snap = kb_snapshot(kb_files, as_of)
    return chunking.chunk_table(snap, ntz_literal(created_at or as_of))


def read_kb_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Markdown file in the folder at the newest change, with its whole text."""
    return kb_snapshot(_kb(spark, data_dir))


def list_kb_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the folder's Markdown files with sizes; an empty folder is an error."""
    files = list_files(kb_snapshot(_kb(spark, data_dir)))
    if files.isEmpty():
        raise FileNotFoundError(f"the knowledge-base folder in {data_dir} holds no Markdown file")
    return files


def parse_kb_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job id and job name recovered from every path ever seen in the folder."""
    from runlens.functions.formatting import base_name, parse_document_name

    paths = _kb(spark, data_dir).select("path").distinct()
    job_id, job_name = parse_document_name(F.col("path"))
    return paths.select("path", base_name(F.col("path")).alias("base_name"), job_id.alias("job_id"), job_name.alias("job_name"))


def chunk_kb_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk the folder at its newest change into a written chunk table, checked by count.

    The table has one place for this ``data_dir``, where a new version replaces the one before.
    It is read back, and the job fails if the written count differs from the computed one. Files read, chunks written
    and chunks per file are logged.
    """
    kb = _kb(spark, data_dir)
    as_of = latest_modified(kb)
    chunks = chunks_at(kb, as_of)
    written = VersionedTable(spark, stable_dir(spark, "kb-chunks", data_dir)).replace(chunks)
    got, expected = written.count(), chunks.count()
    if got != expected:
        raise RuntimeError(f"chunk table holds {got} rows, expected {expected}")
    stats = chunk_load_stats(kb_snapshot(kb, as_of), written).first()
    log.info("chunked %s files into %s chunks (%s per file)", stats.files_read, stats.total_chunks, stats.chunks_per_file)
    return written


def chunk_load_stats(snapshot: DataFrame, chunks: DataFrame) -> DataFrame:
    """Files read, chunks made and chunks per file (one row)."""
    # Two one-row counts stacked and folded into one row.
    files = snapshot.agg(F.count("*").alias("files_read"))
    total = chunks.agg(F.count("*").alias("total_chunks"))
    both = files.unionByName(total, allowMissingColumns=True).agg(
        F.max("files_read").alias("files_read"), F.max("total_chunks").alias("total_chunks")
    )
    return both.select(
        "files_read", "total_chunks",
        F.round(F.col("total_chunks") / F.greatest(F.col("files_read"), F.lit(1)), 1).cast("double").alias("chunks_per_file"),
    )


def chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files read, chunks made and chunks per file for the folder at its newest change."""
    kb = _kb(spark, data_dir)
    snap = kb_snapshot(kb)
    return chunk_load_stats(snap, chunking.chunk_fixed(snap))


def chunk_kb_files_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-aware chunks of the folder at its newest change, with offsets."""
    return chunking.chunk_by_line(kb_snapshot(_kb(spark, data_dir)))


def kb_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog job: documents in the folder naming its id, and their chunks."""
    from runlens.functions.formatting import parse_document_name

    kb = _kb(spark, data_dir)
    snap = kb_snapshot(kb)
    job_id, _ = parse_document_name(F.col("source_file"))
    docs = snap.select("source_file", job_id.alias("job_id")).filter(F.col("job_id").isNotNull())
    per_doc_chunks = chunking.chunk_fixed(snap).groupBy("source_file").agg(F.count("*").alias("_n"))
    per_job = docs.join(per_doc_chunks, "source_file", "left").groupBy("job_id").agg(
        F.count("source_file").alias("documents"), F.coalesce(F.sum("_n"), F.lit(0)).alias("chunks")
    )
    jobs = load_table(spark, data_dir, "jobs").select("job_id")
    out = jobs.join(per_job, "job_id", "left")
    return out.select("job_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["documents", "chunks"]])


def kb_file_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path: versions, deletions, first and last change, and whether it exists now."""
    kb = _kb(spark, data_dir)
    newest = F.max_by(F.col("deleted"), F.struct("modified_at", "file_id"))
    return kb.groupBy("path").agg(
        F.count_if(~F.col("deleted")).alias("versions"),
        F.count_if(F.col("deleted")).alias("deletions"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        (~newest).alias("present_now"),
    )


def _snapshot_times(kb: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    t_new = latest_modified(kb)
    return t_new - REFRESH_WINDOW, t_new


def index_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk inserts, updates and deletes from 30 days before the newest change to it."""
    kb = _kb(spark, data_dir)
    t_old, t_new = _snapshot_times(kb)
    return vector_index.change_set(chunks_at(kb, t_old), chunks_at(kb, t_new))


def embed_kb_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chunk of the folder at its newest change with its embedding vector."""
    chunks = chunks_at(_kb(spark, data_dir), latest_modified(_kb(spark, data_dir)))
    return vector_index.embed(chunks.select("source_file", "chunk_index", "content"))


def refresh_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the index of this ``data_dir`` level with the newest change.

    A first run builds it as of 30 days earlier and then refreshes it. A refresh chunks only files
    that changed, embeds only inserted and edited chunks, and writes only the parts of the index
    that hold them; without a change it publishes nothing.
    """
    kb = _kb(spark, data_dir)
    t_old, t_new = _snapshot_times(kb)
    index = vector_index.ChunkIndex(spark, stable_dir(spark, "kb-index", data_dir))
    if not index.exists():
        index.refresh(folder_at(kb, t_old))
    return index.refresh(folder_at(kb, t_new))


_SNAPSHOT = """
{name}_v AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
  FROM kb_files WHERE modified_at <= {as_of}
),
{name} AS (
  SELECT path AS source_file, content AS raw_content FROM {name}_v
  WHERE rn = 1 AND NOT deleted AND ends_with(path, '.md')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
)"""

_LATEST = "(SELECT max(modified_at) FROM kb_files)"

READ_KB_SNAPSHOT_SQL = "WITH " + _SNAPSHOT.format(as_of=_LATEST, name="snap") + "\nSELECT * FROM snap"

LIST_KB_FILES_SQL = "WITH " + _SNAPSHOT.format(as_of=_LATEST, name="snap") + """
SELECT source_file AS path, regexp_extract(source_file, '[^/]*$') AS file_name,
       coalesce(strlen(raw_content), 0)::BIGINT AS size_bytes
FROM snap ORDER BY file_name, path
"""

PARSE_KB_FILE_NAMES_SQL = """
WITH p AS (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS base_name FROM kb_files),
d AS (SELECT *, regexp_extract(base_name, '__([0-9]+)\\.md$', 1) AS digits FROM p)
SELECT path, base_name, TRY_CAST(nullif(digits, '') AS BIGINT) AS job_id,
       replace(CASE WHEN digits <> '' THEN regexp_replace(base_name, '__[0-9]+\\.md$', '') ELSE base_name END, '_', ' ') AS job_name
FROM d
"""


def _chunks_sql(as_of: str, name: str, created_at: str) -> str:
    return _SNAPSHOT.format(as_of=as_of, name=f"{name}_snap") + f""",
{name}_w AS (
  SELECT source_file, raw_content, unnest(range(0, length(raw_content), 700)) AS start FROM {name}_snap
),
{name}_c AS (
  SELECT source_file, (start // 700)::INTEGER AS chunk_index,
         trim(substring(raw_content, start + 1, 800), ' ') AS content,
         regexp_extract(source_file, '[^/]*$') AS base
  FROM {name}_w
),
{name} AS (
  SELECT sha256(source_file || ':' || chunk_index) AS chunk_id,
         TRY_CAST(nullif(regexp_extract(base, '__([0-9]+)\\.md$', 1), '') AS BIGINT) AS job_id,
         replace(CASE WHEN regexp_extract(base, '__([0-9]+)\\.md$', 1) <> ''
                      THEN regexp_replace(base, '__[0-9]+\\.md$', '') ELSE base END, '_', ' ') AS job_name,
         chunk_index, content, source_file, {created_at} AS created_at
  FROM {name}_c WHERE content <> ''
)"""


CHUNK_KB_FILES_SQL = "WITH " + _chunks_sql(_LATEST, "ch", _LATEST) + "\nSELECT * FROM ch"

_OLD = "((SELECT max(modified_at) FROM kb_files) - INTERVAL 30 DAY)"

INDEX_CHANGE_SET_SQL = "WITH " + _chunks_sql(_OLD, "o", _OLD) + ",\n" + _chunks_sql(_LATEST, "n", _LATEST) + """
SELECT coalesce(n.source_file, o.source_file) AS source_file, coalesce(n.chunk_index, o.chunk_index) AS chunk_index,
       CASE WHEN o.content IS NULL THEN 'insert' WHEN n.content IS NULL THEN 'delete' ELSE 'update' END AS change,
       n.job_id, n.job_name, n.content
FROM o FULL JOIN n ON o.source_file = n.source_file AND o.chunk_index = n.chunk_index
WHERE o.content IS NULL OR n.content IS NULL OR o.content <> n.content
"""

CHUNK_STATS_SQL = "WITH " + _chunks_sql(_LATEST, "ch", _LATEST) + """
SELECT (SELECT count(*) FROM ch_snap)::BIGINT AS files_read, (SELECT count(*) FROM ch)::BIGINT AS total_chunks,
       round((SELECT count(*) FROM ch)::DOUBLE / greatest((SELECT count(*) FROM ch_snap), 1), 1) AS chunks_per_file
"""

KB_COVERAGE_SQL = "WITH " + _chunks_sql(_LATEST, "ch", _LATEST) + """,
docs AS (
  SELECT source_file, TRY_CAST(nullif(regexp_extract(regexp_extract(source_file, '[^/]*$'), '__([0-9]+)\\.md$', 1), '') AS BIGINT) AS job_id
  FROM ch_snap
),
per AS (
  SELECT d.job_id, count(DISTINCT d.source_file) AS documents, count(c.chunk_id) AS chunks
  FROM docs d LEFT JOIN ch c USING (source_file) WHERE d.job_id IS NOT NULL GROUP BY d.job_id
)
SELECT j.job_id, coalesce(per.documents, 0)::BIGINT AS documents, coalesce(per.chunks, 0)::BIGINT AS chunks
FROM jobs j LEFT JOIN per USING (job_id)
"""

KB_FILE_HISTORY_SQL = """
SELECT path, count(*) FILTER (WHERE NOT deleted)::BIGINT AS versions, count(*) FILTER (WHERE deleted)::BIGINT AS deletions,
       min(modified_at) AS first_modified, max(modified_at) AS last_modified,
       NOT arg_max(deleted, (modified_at, file_id)) AS present_now
FROM kb_files GROUP BY path
"""

CHUNK_KB_FILES_BY_LINE_SQL = "WITH RECURSIVE " + _SNAPSHOT.format(as_of=_LATEST, name="snap") + """,
steps(source_file, raw_content, n, start, e0) AS (
  SELECT source_file, raw_content, length(raw_content), 0, least(800, length(raw_content))
  FROM snap WHERE length(raw_content) > 0
  UNION ALL
  SELECT source_file, raw_content, n, e - 100, least(e - 100 + 800, n)
  FROM (
    SELECT *, CASE WHEN e0 < n AND strpos(reverse(replace(substring(raw_content, start + 641, e0 - start - 640), chr(13), ' ')), chr(10)) > 0
                   THEN start + 640 + (e0 - start - 640) - strpos(reverse(replace(substring(raw_content, start + 641, e0 - start - 640), chr(13), ' ')), chr(10)) + 1
                   ELSE e0 END AS e
    FROM steps
  ) s WHERE e < n
),
ends AS (
  SELECT source_file, raw_content, start,
         CASE WHEN e0 < n AND strpos(reverse(replace(substring(raw_content, start + 641, e0 - start - 640), chr(13), ' ')), chr(10)) > 0
              THEN start + 640 + (e0 - start - 640) - strpos(reverse(replace(substring(raw_content, start + 641, e0 - start - 640), chr(13), ' ')), chr(10)) + 1
              ELSE e0 END AS e
  FROM steps
),
pieces AS (
  SELECT source_file, start, e,
         trim(substring(raw_content, start + 1, e - start), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS content
  FROM ends
)
SELECT source_file, (row_number() OVER (PARTITION BY source_file ORDER BY start) - 1)::INTEGER AS chunk_index,
       start::INTEGER AS start_offset, e::INTEGER AS end_offset, content
FROM pieces WHERE content <> ''
"""


def kb_stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Knowledge-base files whose job has runs newer than the file, so that their reports can be written again."""
    from runlens.functions.formatting import parse_document_name

    kb = _kb(spark, data_dir)
    files = newest_versions(kb.where(is_markdown_file(F.col("path")))).where("not deleted")
    files = files.select(F.col("path").alias("source_file"), parse_document_name(F.col("path"))[0].alias("job_id"), "modified_at")
    runs = distinct_runs(load_table(spark, data_dir, "job_runs"), "job_id", "start_time", "end_time", "error_message")
    runs = runs.withColumn("last_time", F.greatest("start_time", "end_time"))
    newer = files.where("job_id is not null").join(runs, "job_id").where("last_time > modified_at")
    return newer.groupBy("source_file", "job_id", "modified_at").agg(
        F.count("*").alias("newer_runs"), F.count_if(F.col("error_message") != "").alias("newer_errors"), F.max("last_time").alias("latest_run_at")
    )


KB_STALE_DOCUMENTS_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn FROM kb_files
           WHERE path LIKE '%.md' AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')),
f AS (SELECT path AS source_file, TRY_CAST(nullif(regexp_extract(path, '__([0-9]+)\\.md$', 1), '') AS BIGINT) AS job_id, modified_at
      FROM v WHERE rn = 1 AND NOT deleted),
r AS (SELECT DISTINCT run_id, job_id, error_message, greatest(start_time, end_time) AS last_time FROM job_runs)
SELECT source_file, job_id, modified_at, count(*) AS newer_runs, count(*) FILTER (error_message <> '') AS newer_errors, max(last_time) AS latest_run_at
FROM f JOIN r USING (job_id) WHERE last_time > modified_at GROUP BY ALL
"""
