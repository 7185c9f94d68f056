"""What is known about each job, kept current from its runs: a report file, its chunks and their vectors.

Four things lie under one lasting folder: the report files, a table of the reports with the history
that each was written from, the chunk table, and the embedded index. A refresh writes only what a
change in a job's history or catalog row makes necessary. It publishes the table of reports last, so
a refresh that fails half-way is done again by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.formatting import document_name
from runlens.functions.text import hashed_vector
from runlens.operators import reports, run_stats
from runlens.operators.chunking import chunk_table
from runlens.operators.vector_index import ChunkIndex, Encoder
from runlens.session import fresh_dir
from runlens.sources.knowledge_base import is_markdown_file
from runlens.sources.published import PartedTable
from runlens.sources.tables import ntz_literal

REPORTS_SCHEMA = "job_id long, source_file string, history string, report string, chunks long"
CHUNKS_SCHEMA = "chunk_id string, job_id long, job_name string, chunk_index int, content string, source_file string, created_at timestamp_ntz"


def job_histories(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each catalog job with its report's name and a ``history`` that changes whenever a run or the job's own row does."""
    rows = runs.select("job_id", "run_id", F.xxhash64(*runs.columns).alias("row")).distinct()
    seen = rows.groupBy("job_id").agg(F.concat_ws("-", F.count("*"), F.bit_xor("row")).alias("seen"))
    own = jobs.select("job_id", document_name("job_name", "job_id").alias("source_file"), F.xxhash64(*jobs.columns).alias("own"))
    return own.join(seen, "job_id", "left").select("job_id", "source_file", F.concat_ws("-", "own", F.coalesce("seen", F.lit("0"))).alias("history"))


class JobKnowledge:
    """Reports, chunks and index of all catalog jobs under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, encoder: Encoder = hashed_vector, parts: int = 64) -> None:
        self.spark, self.folder = spark, f"{root}/reports"
        self.reports = PartedTable(spark, f"{root}/report-table", "source_file", REPORTS_SCHEMA, parts)
        self.chunks = PartedTable(spark, f"{root}/chunks", "source_file", CHUNKS_SCHEMA, parts)
        self.index = ChunkIndex(spark, f"{root}/index", encoder, parts)

    def refresh(self, jobs: DataFrame, runs: DataFrame, as_of: dt.datetime) -> DataFrame:
        """Bring everything level with the runs that started by ``as_of``; return the table of reports.

        Jobs that left the catalog lose their chunks and vectors; their report files stay in the
        folder. Without a change, nothing is published.
        """
        runs = runs.where(F.col("start_time") <= ntz_literal(as_of))
        now, known = job_histories(jobs, runs), self.reports.read().drop("report", "chunks")
        changed = now.join(known, now.columns, "left_anti").withColumn("present", F.lit(True))
        gone = known.join(now, "source_file", "left_anti").withColumn("present", F.lit(False))
        changes = changed.unionByName(gone).persist()
        try:
            parts = self.reports.parts_of(changes)
            if parts or not self.reports.exists():
                self._publish(jobs, runs, as_of, changes, parts)
        finally:
            changes.unpersist()
        return self.reports.read()

    def _publish(self, jobs: DataFrame, runs: DataFrame, as_of: dt.datetime, changes: DataFrame, parts: list[int]) -> None:
        due = changes.where("present").select("job_id")
        details = run_stats.job_details(jobs.join(due, "job_id", "left_semi"), runs.join(due, "job_id", "left_semi"))
        # A report tells the time of its job's latest run, so it stays the same as long as its job does.
        written = reports.job_reports(details, F.col("last_run_start")).select("job_id", F.col("markdown").alias("report"))
        working = fresh_dir(self.spark, "changed-reports")
        changes.join(written, "job_id", "left").write.parquet(working)
        new = self.spark.read.parquet(working)
        reports.publish_documents(new.where("present").select(F.col("source_file").alias("file_name"), F.col("report").alias("markdown")), self.folder)

        files = new.select("source_file", F.col("history").alias("version"), (F.col("present") & is_markdown_file(F.col("source_file"))).alias("present"), F.col("report").alias("raw_content"))
        chunks = chunk_table(files.where("present").select("source_file", "raw_content"), ntz_literal(as_of))
        names = changes.select("source_file")
        self.chunks.write(self.chunks.read(parts).join(names, "source_file", "left_anti").unionByName(chunks), parts)
        self.index.apply(files)

        counts = self.chunks.read(parts).groupBy("source_file").agg(F.count("*").alias("chunks"))
        fresh = new.where("present").drop("present").join(counts, "source_file", "left").fillna(0, ["chunks"])
        self.reports.write(self.reports.read(parts).join(names, "source_file", "left_anti").unionByName(fresh), parts)
