"""Structured Streaming jobs that keep run statistics, latency, alerts and the index current.

Every stream reads a folder of Parquet files (new files are new rows) with a checkpoint,
so a stopped job resumes where it left off. Each micro-batch publishes one complete
result version named by its batch id; Spark re-runs a batch with the same id after a
failure, and a version that was already committed is then left as it is. Readers take the newest
committed version.

Repeated deliveries are removed with streaming deduplication on the natural key. No
watermark is set: a copy may arrive arbitrarily late and must still count once, so the
key state is kept for the life of the stream (use the RocksDB state store for large
histories).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.operators import vector_index
from runlens.operators.reliability import failure_streak_positions
from runlens.operators.service_log import hour_floor
from runlens.sources.knowledge_base import file_versions, is_markdown_file, newest_versions
from runlens.sources.published import VersionedTable
from runlens.sources.tables import JOB_RUNS, KB_FILES, SERVING_LOG, half_up, pct


@dataclass
class StreamPaths:
    """Where one streaming job keeps its checkpoint and published versions."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in the folder ``path``.

    ``glob`` keeps only matching file names, for a folder that holds other tables too.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream_df: DataFrame, paths: StreamPaths, handler, mode: str, available_now: bool = True):
    writer = stream_df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).foreachBatch(handler)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _publisher(spark: SparkSession, store: VersionedTable):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not store.has_version(batch_id):
            store.publish(batch, batch_id)

    return handle


# ---- per-job run statistics ------------------------------------------------------------

def run_stats_stream(runs: DataFrame) -> DataFrame:
    """Per-job running aggregates over deduplicated runs (complete-mode state)."""
    distinct = runs.dropDuplicates(["run_id"])
    return distinct.groupBy("job_id").agg(
        F.count("run_id").alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
        F.count_if(F.col("status") == "TIMEDOUT").alias("timedout_runs"),
        F.count_if(F.col("status") == "CANCELLED").alias("cancelled_runs"),
        F.sum("duration_seconds").alias("duration_sum"),
        F.count("duration_seconds").alias("duration_count"),
        F.min("duration_seconds").alias("min_duration_sec"),
        F.max("duration_seconds").alias("max_duration_sec"),
    )


def stream_job_stats(spark: SparkSession, jobs: DataFrame, runs_path: str, paths: StreamPaths,
                     files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Run the statistics stream to the end of its input; return job stats for every catalog job."""
    store = VersionedTable(spark, paths.table("job_stats"))
    stream = run_stats_stream(read_stream(spark, runs_path, JOB_RUNS, files_per_batch, glob))
    _run(stream, paths, _publisher(spark, store), "complete")
    return job_stats_from_aggregates(jobs, store.read())


def job_stats_from_aggregates(jobs: DataFrame, agg: DataFrame | None) -> DataFrame:
    """Finish the per-job aggregates into job statistics, including jobs without runs."""
    counts = ["total_runs", "success_runs", "failed_runs", "timedout_runs", "cancelled_runs"]
    if agg is None:
        out = jobs.select("job_id")
        return out.select("job_id", *[F.lit(0).cast("bigint").alias(c) for c in counts],
                          F.lit(None).cast("double").alias("success_rate_pct"), F.lit(None).cast("double").alias("avg_duration_sec"),
                          F.lit(None).cast("bigint").alias("min_duration_sec"), F.lit(None).cast("bigint").alias("max_duration_sec"))
    j = jobs.select("job_id").join(agg, "job_id", "left")
    avg = F.col("duration_sum") / F.nullif(F.col("duration_count"), F.lit(0))
    return j.select(
        "job_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        pct(F.col("success_runs"), F.col("total_runs"), 1).alias("success_rate_pct"),
        half_up(avg, 0).alias("avg_duration_sec"),
        "min_duration_sec", "max_duration_sec",
    )


# ---- hourly latency --------------------------------------------------------------------

def latency_stream(log: DataFrame) -> DataFrame:
    distinct = log.dropDuplicates(["request_id"])
    return distinct.groupBy(hour_floor(F.col("timestamp")).alias("hour")).agg(
        F.count("request_id").alias("requests"),
        F.sum("execution_duration_ms").alias("latency_sum"),
        F.count("execution_duration_ms").alias("latency_count"),
    )


def stream_hourly_latency(spark: SparkSession, log_path: str, paths: StreamPaths, files_per_batch: int | None = None,
                          glob: str | None = None) -> DataFrame:
    """Run the latency stream to the end of its input; return requests and mean latency per hour."""
    store = VersionedTable(spark, paths.table("hourly_latency"))
    stream = latency_stream(read_stream(spark, log_path, SERVING_LOG, files_per_batch, glob))
    _run(stream, paths, _publisher(spark, store), "complete")
    agg = store.read()
    if agg is None:
        return spark.createDataFrame([], "hour timestamp_ntz, requests long, avg_latency_ms double")
    return agg.select(
        "hour", F.col("requests").cast("bigint").alias("requests"),
        (F.col("latency_sum") / F.nullif(F.col("latency_count"), F.lit(0))).cast("double").alias("avg_latency_ms"),
    )


# ---- failure alerts ----------------------------------------------------------------------

def streak_alerts(runs: DataFrame, min_streak: int = 3) -> DataFrame:
    """Runs that are at least the ``min_streak``-th FAILED run in a row for their job."""
    positions = failure_streak_positions(runs)
    return positions.filter(F.col("streak_position") >= min_streak)


def stream_failure_alerts(spark: SparkSession, runs_path: str, paths: StreamPaths, files_per_batch: int | None = None,
                          glob: str | None = None) -> DataFrame:
    """Keep alerts for 3+ consecutive failures current as runs arrive, late ones included.

    Each batch stores its rows under its batch id, then recomputes alerts only for the
    jobs the batch touched, judged on each such job's complete run order, and publishes
    the union with the unchanged alerts of other jobs. A late run that breaks a streak
    therefore retracts the alerts after it.
    """
    runs_root = paths.table("runs")
    alerts = VersionedTable(spark, paths.table("alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if alerts.has_version(batch_id):
            return
        batch.write.mode("overwrite").parquet(f"{runs_root}/batch={batch_id}")
        touched = batch.select("job_id").distinct()
        all_runs = spark.read.parquet(runs_root).filter(F.col("batch") <= batch_id).drop("batch")
        fresh = streak_alerts(all_runs.join(touched, "job_id", "left_semi"))
        previous = alerts.read()
        kept = previous.join(touched, "job_id", "left_anti") if previous is not None else None
        result = fresh if kept is None else kept.unionByName(fresh)
        alerts.publish(result, batch_id)

    _run(read_stream(spark, runs_path, JOB_RUNS, files_per_batch, glob), paths, handle, "append")
    out = alerts.read()
    return out if out is not None else spark.createDataFrame([], "job_id long, run_id long, start_time timestamp_ntz, streak_position long")


# ---- vector index ------------------------------------------------------------------------

def stream_vector_index(spark: SparkSession, kb_path: str, paths: StreamPaths, files_per_batch: int | None = None,
                        glob: str | None = None) -> DataFrame:
    """Keep the embedded chunk index current while file changes stream in.

    The index remembers the newest version of every path. A batch takes in only versions that come
    after those, chunks and embeds what they changed, and writes only the parts of the index that
    hold their paths. A late, older version changes nothing, and neither does a batch that is
    played again after a stop. A deletion removes the path's chunks.
    """
    index = vector_index.ChunkIndex(spark, paths.table("index"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.filter(is_markdown_file(F.col("path")))
        index.update(file_versions(newest_versions(changes)))

    _run(read_stream(spark, kb_path, KB_FILES, files_per_batch, glob), paths, handle, "append")
    return index.index.read()
