"""Rows of any table as Markdown tables, one for each group, rendered on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_ROWS = "Query returned 0 rows."


def markdown_cell(value: Column) -> Column:
    """A value as text that can't break its row: bars are escaped, line ends become blanks, NULL is empty."""
    escaped = F.replace(value.cast("string"), F.lit("|"), F.lit("\\|"))
    return F.coalesce(F.regexp_replace(escaped, "\r\n|\r|\n", " "), F.lit(""))


def markdown_tables(rows: DataFrame, group: str, columns: list[str], order: list[Column], most: int | None = None,
                    groups: DataFrame | None = None) -> DataFrame:
    """One table per value of ``group`` with the given columns, as ``(group, table)``.

    ``most`` keeps a group's first rows by ``order``; the others are dropped before rows are brought
    together. With ``groups``, a table of all groups, those without rows get a notice.
    """
    ranked = rows.withColumn("_place", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    ranked = ranked if most is None else ranked.where(F.col("_place") <= most)
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *(markdown_cell(F.col(c)) for c in columns)), F.lit(" |"))
    lines = ranked.select(group, F.struct("_place", line.alias("line")).alias("_row"))
    head = F.array(F.lit("| " + " | ".join(columns) + " |"), F.lit("|" + "---|" * len(columns)))
    tables = lines.groupBy(group).agg(F.concat_ws("\n", head, F.sort_array(F.collect_list("_row"))["line"]).alias("table"))
    if groups is None:
        return tables
    keys = groups.select(F.col(group).alias("_group")).distinct()
    return keys.join(tables, F.col("_group").eqNullSafe(F.col(group)), "left").select(F.col("_group").alias(group), F.coalesce("table", F.lit(NO_ROWS)).alias("table"))
