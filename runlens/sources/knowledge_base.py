"""The knowledge-base folder as a table of file versions, read as of any time.

``kb_files`` records every change to the folder: one row per written version or
deletion. The folder at time T holds, per path, the latest version at or before T unless
that version is a deletion. Reading a snapshot is therefore a per-path top-1, which Spark
limits on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.formatting import base_name
from runlens.sources.tables import ntz_literal


def latest_modified(kb_files: DataFrame) -> dt.datetime | None:
    """The newest change time in the log: the default snapshot time (one scalar)."""
    return kb_files.agg(F.max("modified_at")).first()[0]


def is_markdown_file(path: Column) -> Column:
    """A readable report: ends in ``.md`` (case-sensitive) and its base name starts with
    neither ``_`` nor ``.``, the names file sources treat as hidden."""
    base = base_name(path)
    return path.endswith(".md") & ~base.startswith("_") & ~base.startswith(".")


def newest_versions(kb_files: DataFrame, as_of=None) -> DataFrame:
    """Per path, the change with the greatest ``modified_at`` at or before ``as_of``
    (ties to the higher ``file_id``), deletions included."""
    changes = kb_files if as_of is None else kb_files.filter(F.col("modified_at") <= ntz_literal(as_of))
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("file_id").desc())
    return changes.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def kb_snapshot(kb_files: DataFrame, as_of=None) -> DataFrame:
    """The Markdown files in the folder at ``as_of``: ``(source_file, raw_content)``."""
    md = kb_files.filter(is_markdown_file(F.col("path")))
    live = newest_versions(md, as_of).filter(~F.col("deleted"))
    return live.select(F.col("path").alias("source_file"), F.col("content").alias("raw_content"))


def file_versions(changes: DataFrame) -> DataFrame:
    """Changes as ``(source_file, version, present, raw_content)``.

    Versions of a file are texts that sort in the order of its changes.
    """
    version = F.concat_ws("#", F.col("modified_at").cast("string"), F.lpad(F.col("file_id").cast("string"), 20, "0"))
    return changes.select(F.col("path").alias("source_file"), version.alias("version"), (~F.col("deleted")).alias("present"), F.col("content").alias("raw_content"))


def folder_at(kb_files: DataFrame, as_of=None) -> DataFrame:
    """The Markdown files in the folder at ``as_of`` with their versions: ``(source_file, version, raw_content)``."""
    return file_versions(newest_versions(kb_files.filter(is_markdown_file(F.col("path"))), as_of)).where("present").drop("present")


def list_files(snapshot: DataFrame) -> DataFrame:
    """Inventory of a snapshot: path, file name and UTF-8 size, ordered by name then path."""
    return snapshot.select(
        F.col("source_file").alias("path"),
        base_name(F.col("source_file")).alias("file_name"),
        F.coalesce(F.octet_length("raw_content"), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).orderBy("file_name", "path")


def read_documents(spark: SparkSession, folder: str, glob: str = "*.md") -> DataFrame:
    """Read every matching file under ``folder`` as one row ``(source_file, raw_content)``.

    ``wholetext`` keeps each file whole; the glob filter is applied while listing, so other
    files are never opened. File paths come back URL-encoded and are decoded here (a ``+``
    is protected first, because URL decoding would turn it into a space).
    """
    df = spark.read.text(folder, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
    raw_path = F.col("_metadata.file_path")
    decoded = F.url_decode(F.replace(raw_path, F.lit("+"), F.lit("%2B")))
    return df.select(decoded.alias("source_file"), F.col("value").alias("raw_content"))


def list_documents(spark: SparkSession, folder: str, glob: str = "*.md") -> DataFrame:
    """File inventory of a folder from file metadata only: path, name and byte size.

    Fails when the folder holds no matching file, since an empty knowledge base would
    silently answer every question with nothing.
    """
    df = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
        .load(folder).select("path", "length")
    )
    out = df.select(
        F.col("path"), base_name(F.col("path")).alias("file_name"), F.col("length").alias("size_bytes")
    ).orderBy("file_name", "path")
    if out.isEmpty():
        raise FileNotFoundError(f"no {glob} files in {folder}")
    return out
