"""Screening of the statements that the service's SQL tool was asked to run.

The service's historical first-token rule is kept as a label, so that audits can find what it let through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def strip_comments(sql: Column) -> Column:
    """Remove ``--`` comments to the end of their line, then ``/* ... */`` comments.

    The order matters and is kept on purpose: removing line comments first can erase the
    start of a block comment, which is how a write can hide from this rule.
    """
    no_line = F.regexp_replace(sql, r"--[^\n]*", "")
    return F.regexp_replace(no_line, r"(?s)/\*.*?\*/", "")


def first_token(sql: Column) -> Column:
    """The upper-cased text before the first white space of the comment-free statement."""
    stripped = F.regexp_replace(strip_comments(sql), r"(?U)^\s+|\s+$", "")
    return F.coalesce(F.upper(F.regexp_extract(stripped, r"(?U)^\S*", 0)), F.lit(""))


def screen_statements(calls: DataFrame) -> DataFrame:
    """Label each call by the first-token rule: ``(call_id, first_token, is_select)``."""
    tok = first_token(F.col("sql_text"))
    return calls.select("call_id", tok.alias("first_token"), (tok == "SELECT").alias("is_select"))
