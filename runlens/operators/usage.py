"""How much of what is there is used: clusters by the hour, and documents by the searches that return them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.operators.chunking import chunk_fixed
from runlens.operators.service_log import hour_floor
from runlens.sources.knowledge_base import kb_snapshot
from runlens.sources.tables import distinct_runs


def cluster_load_hourly(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs in progress per cluster type and hour, their time, and the most at one instant.

    Runs are cut at full hours, so that each hour stands for itself and is put in order alone. A run is
    in progress from its start until just before its end.
    """
    timed = distinct_runs(runs.where("end_time > start_time"), "job_id", "start_time", "end_time")
    timed = timed.join(jobs.select("job_id", "cluster_type"), "job_id", "left")
    hour = F.make_dt_interval(hours=F.lit(1))
    last = hour_floor(F.col("end_time") - F.expr("interval 1 microsecond"))
    cut = timed.select("cluster_type", "start_time", "end_time", F.explode(F.sequence(hour_floor(F.col("start_time")), last, hour)).alias("hour"))
    cut = cut.select("cluster_type", "hour", F.greatest("start_time", "hour").alias("start"), F.least("end_time", F.col("hour") + hour).alias("end"))
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("busy")),
    )
    steps = cut.select("cluster_type", "hour", F.inline(ends)).groupBy("cluster_type", "hour", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("runs"), F.sum("busy").alias("busy")
    )
    level = F.sum("step").over(Window.partitionBy("cluster_type", "hour").orderBy("at"))
    return steps.withColumn("level", level).groupBy("cluster_type", "hour").agg(
        F.sum("runs").alias("runs"), (F.sum("busy") / 1e6).alias("busy_seconds"), F.max("level").alias("peak_runs")
    )


def kb_document_usage(kb_files: DataFrame, searches: DataFrame, results: DataFrame, as_of=None) -> DataFrame:
    """Per document, the hits that searches returned from it, the chunks that none returned, and hits after its removal.

    Documents are those in the folder at ``as_of`` (the latest change by default) and all that were returned.
    """
    hits = results.select("search_id", F.explode("hits").alias("hit")).where("hit.path is not null")
    hits = hits.join(searches.select("search_id", "searched_at"), "search_id").select("search_id", "searched_at", "hit.path", "hit.chunk_index")
    served = hits.groupBy(F.col("path").alias("source_file")).agg(
        F.count("*").alias("hits"), F.count_distinct("search_id").alias("searches"), F.max("searched_at").alias("last_served_at")
    )
    # A file is gone from each deletion until its next version.
    following = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at", "file_id"))
    gone = kb_files.select("path", "deleted", F.col("modified_at").alias("since"), following.alias("until")).where("deleted")
    late = hits.groupBy("path", "searched_at").count().join(gone, "path").where("searched_at >= since and (until is null or searched_at < until)")
    late = late.groupBy(F.col("path").alias("source_file")).agg(F.sum("count").alias("hits_after_removal"))

    folder = kb_snapshot(kb_files, as_of)
    used = hits.select(F.col("path").alias("source_file"), "chunk_index", F.lit(True).alias("used")).distinct()
    chunks = chunk_fixed(folder).select("source_file", "chunk_index").join(used, ["source_file", "chunk_index"], "left")
    chunks = chunks.groupBy("source_file").agg(F.count("*").alias("chunks"), F.count_if(F.col("used").isNull()).alias("unused_chunks"))
    present = folder.select("source_file", F.lit(True).alias("in_folder"))
    found = present.join(served, "source_file", "full").join(chunks, "source_file", "left").join(late, "source_file", "left")
    return found.fillna(False, ["in_folder"]).fillna(0, ["chunks", "unused_chunks", "hits", "searches", "hits_after_removal"]).select(
        "source_file", "in_folder", "chunks", "unused_chunks", "hits", "searches", "last_served_at", "hits_after_removal"
    )
