"""Declared schemas and scans for the job, run, knowledge-base and service tables.

Every scan projects the declared columns with their declared types, so a source with an
extra column or a looser type yields the same DataFrame. A missing table is an error at
plan time, never an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()

JOBS = T.StructType([
    T.StructField("job_id", T.LongType(), False),
    T.StructField("job_name", T.StringType(), False),
    T.StructField("job_type", T.StringType(), False),
    T.StructField("description", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("cluster_type", T.StringType()),
    T.StructField("schedule_cron", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("created_at", TS),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("job_id", T.LongType(), False),
    T.StructField("job_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("start_time", TS),
    T.StructField("end_time", TS),
    T.StructField("duration_seconds", T.LongType()),
    T.StructField("tasks", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("run_url", T.StringType()),
])

KB_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("modified_at", TS, False),
    T.StructField("deleted", T.BooleanType(), False),
    T.StructField("content", T.StringType()),
])

MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])

SERVING_LOG = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("timestamp", TS, False),
    T.StructField("execution_duration_ms", T.LongType()),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("messages", T.ArrayType(MESSAGE)),
])

SQL_TOOL_CALLS = T.StructType([
    T.StructField("call_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("called_at", TS, False),
    T.StructField("sql_text", T.StringType()),
])

KB_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("searched_at", TS, False),
    T.StructField("query_text", T.StringType()),
    T.StructField("num_results", T.IntegerType()),
])

CHAT_SESSIONS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("session_id", T.LongType()),
])

AGENT_ROUNDS = T.StructType([
    T.StructField("round_id", T.LongType(), False),
    T.StructField("request_id", T.LongType(), False),
    T.StructField("round", T.IntegerType(), False),
    T.StructField("responded_at", TS, False),
    T.StructField("finish_reason", T.StringType()),
    T.StructField("content", T.StringType()),
])

HIT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

TOOL_RESULTS = T.StructType([
    T.StructField("result_id", T.LongType(), False),
    T.StructField("round_id", T.LongType()),
    T.StructField("search_id", T.LongType()),
    T.StructField("call_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("hits", T.ArrayType(HIT)),
])

SCHEMAS: dict[str, T.StructType] = {
    "jobs": JOBS,
    "job_runs": JOB_RUNS,
    "kb_files": KB_FILES,
    "serving_log": SERVING_LOG,
    "sql_tool_calls": SQL_TOOL_CALLS,
    "kb_searches": KB_SEARCHES,
    "chat_sessions": CHAT_SESSIONS,
    "agent_rounds": AGENT_ROUNDS,
    "tool_results": TOOL_RESULTS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a DataFrame onto a declared schema, casting each column to its type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan ``<data_dir>/<name>.<fmt>`` under the declared schema of ``name``.

    Spark resolves the path while planning, so a missing table fails here, before any job
    runs.
    """
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    df = spark.read.format(fmt).load(path)
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def distinct_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """One row per run, keeping ``run_id`` and the given columns.

    Rows with the same ``run_id`` are identical copies, so dropping duplicates over the
    projected columns is the same as keeping one row per ``run_id``. Projecting first keeps
    the shuffle narrow, and the partial aggregation merges copies before they are shuffled,
    so even a run delivered a great many times costs one row per map task.
    """
    cols = ["run_id"] + [c for c in columns if c != "run_id"]
    return runs.select(*cols).distinct()


def distinct_requests(log: DataFrame, *columns: str) -> DataFrame:
    """One row per request of the service log; repeated log rows are identical copies."""
    cols = ["request_id"] + [c for c in columns if c != "request_id"]
    return log.select(*cols).distinct()


def catalog_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs whose job is in the catalog (a semi join, so catalog columns do not travel)."""
    return runs.join(jobs.select("job_id"), "job_id", "left_semi")


def half_up(c: Column, places: int) -> Column:
    """Round half up (away from zero) to ``places`` decimals, keeping a double."""
    return F.round(c, places).cast("double")


def pct(part: Column, whole: Column, places: int) -> Column:
    """``part / whole * 100`` in double arithmetic, rounded half up; NULL when whole is 0."""
    return half_up(part.cast("double") / F.nullif(whole, F.lit(0)).cast("double") * 100.0, places)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone touches the wall time."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
