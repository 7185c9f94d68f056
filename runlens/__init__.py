"""runlens: job-run analytics, Markdown reports and knowledge-base retrieval on Apache Spark.

Operators are plain functions from DataFrames to DataFrames (``runlens.operators``,
``runlens.functions``); ``runlens.plans`` wires them into named jobs that read a folder of
Parquet tables; ``runlens.streaming`` keeps the same results current from streams.
"""

__version__ = "0.1.0"
