"""Predict how likely a run is to fail from what is known when it starts.

Features: job type, cluster type, trigger, hour of day, day of week, number of tasks, and
the job's failure share over the training runs (smoothed toward the overall share, so
jobs with few runs lean on the prior). The model is Spark ML logistic regression, trained
and applied on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.sources.tables import catalog_runs, ntz_literal

CATEGORICAL = ["job_type", "cluster_type", "triggered_by", "hour", "weekday"]
PRIOR_WEIGHT = 20.0


def run_features(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Distinct catalog runs with start-time features and the failure label."""
    r = catalog_runs(runs.dropDuplicates(["run_id"]), jobs).filter(F.col("start_time").isNotNull())
    r = r.join(jobs.select("job_id", "job_type", "cluster_type"), "job_id")
    return r.select(
        "run_id", "job_id", "start_time",
        F.coalesce("job_type", F.lit("?")).alias("job_type"),
        F.coalesce("cluster_type", F.lit("?")).alias("cluster_type"),
        F.coalesce("triggered_by", F.lit("?")).alias("triggered_by"),
        F.hour("start_time").cast("string").alias("hour"),
        F.dayofweek("start_time").cast("string").alias("weekday"),
        F.coalesce(F.size(F.split("tasks", ", ")), F.lit(0)).cast("double").alias("n_tasks"),
        (F.col("status") == "FAILED").cast("double").alias("label"),
    )


def predict_failure(jobs: DataFrame, runs: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``(run_id, p_failure)`` for runs at or after ``cutoff``, learned from runs before it."""
    feats = run_features(runs, jobs)
    before = F.col("start_time") < ntz_literal(cutoff)
    train, score = feats.filter(before), feats.filter(~before)
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    job_rate = train.groupBy("job_id").agg(F.sum("label").alias("_f"), F.count("*").alias("_n")).select(
        "job_id", ((F.col("_f") + F.lit(PRIOR_WEIGHT * overall)) / (F.col("_n") + F.lit(PRIOR_WEIGHT))).alias("job_rate")
    )

    def with_rate(df: DataFrame) -> DataFrame:
        return df.join(job_rate, "job_id", "left").withColumn("job_rate", F.coalesce("job_rate", F.lit(overall)))

    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["n_tasks", "job_rate"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(with_rate(train))
    scored = model.transform(with_rate(score))
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_failure"))
