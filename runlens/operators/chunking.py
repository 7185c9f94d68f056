"""Cut documents into overlapping chunks and give each chunk a stable identity.

Two chunkers: fixed windows (the one the index uses), computed with native array
generators, and line-aware windows that prefer to end after a newline. The line-aware walk
is sequential within a document, so it runs as a small vectorized helper over Arrow
batches; each document is still one row, spread across tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlens.functions.formatting import parse_document_name

# Whitespace stripped from line-aware chunks: space, tab, LF, CR, VT and FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def _check(size: int, overlap: int) -> None:
    if not 0 <= overlap < size:
        raise ValueError(f"chunking needs 0 <= overlap < size, got size={size}, overlap={overlap}")


def chunk_fixed(docs: DataFrame, size: int = 800, overlap: int = 100, text_col: str = "raw_content") -> DataFrame:
    """Fixed windows of ``size`` characters every ``size - overlap`` characters.

    Windows start at 0, stride, 2*stride, ... while the start is inside the text. Each
    window is stripped of surrounding spaces (only U+0020, so line breaks stay); empty
    windows are dropped but keep their place in ``chunk_index``. NULL or empty text gives no
    chunks. Returns the input columns except the text, plus ``chunk_index`` and ``content``.
    """
    _check(size, overlap)
    stride = size - overlap
    text = F.col(text_col)
    n = F.length(text)
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    keep = [c for c in docs.columns if c != text_col]
    exploded = docs.select(*keep, text, F.posexplode(starts).alias("chunk_index", "_start"))
    piece = F.substring(text, F.col("_start") + 1, F.lit(size))
    out = exploded.select(*keep, F.col("chunk_index").cast("int").alias("chunk_index"), F.btrim(piece, F.lit(" ")).alias("content"))
    return out.filter(F.col("content") != "")


def line_windows(text: str | None, size: int = 800, overlap: int = 100, lookback: float = 0.8) -> list[tuple[int, int, str]]:
    """Offsets and text of line-aware windows of one document.

    From ``start``, the window ends at ``min(start + size, len)``; if that is short of the
    end and a newline lies in ``[start + int(lookback * size), end)``, it ends just after
    the last such newline. The next window starts ``overlap`` characters before the end;
    the walk stops after the window that reaches the end of the text.
    """
    if not text:
        return []
    n = len(text)
    min_break = int(lookback * size)
    out = []
    start = 0
    while True:
        end = min(start + size, n)
        if end < n:
            p = text.rfind("\n", start + min_break, end)
            if p != -1:
                end = p + 1
        piece = text[start:end].strip(ASCII_WHITESPACE)
        if piece:
            out.append((start, end, piece))
        if end >= n:
            return out
        start = end - overlap


LINE_WINDOW = T.StructType([
    T.StructField("chunk_index", T.IntegerType()),
    T.StructField("start_offset", T.IntegerType()),
    T.StructField("end_offset", T.IntegerType()),
    T.StructField("content", T.StringType()),
])
TEXTS_AT_ONCE = 100


def chunk_by_line(docs: DataFrame, size: int = 800, overlap: int = 100, text_col: str = "raw_content") -> DataFrame:
    """Line-aware windows, numbered from 0 after empty ones are dropped.

    Returns ``source_file``-style key columns (all input columns except the text) with
    ``chunk_index``, ``start_offset``, ``end_offset`` and ``content``.
    """
    _check(size, overlap)
    if overlap > int(0.8 * size):
        raise ValueError("line-aware chunking needs overlap <= 0.8 * size to make progress")

    keep = [c for c in docs.columns if c != text_col]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A few texts at a time, so that memory doesn't grow with the batch.
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                found = [(row, i, *window) for row, text in enumerate(some[text_col].to_pylist()) for i, window in enumerate(line_windows(text, size, overlap))]
                if found:
                    row, *columns = zip(*found)
                    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.string())
                    yield pa.RecordBatch.from_arrays([*(some[c].take(pa.array(row)) for c in keep), *map(pa.array, columns, kinds)], [*keep, *LINE_WINDOW.names])

    return docs.mapInArrow(windows, T.StructType([*(docs.schema[c] for c in keep), *LINE_WINDOW]))


def chunk_id(source_file: Column, chunk_index: Column) -> Column:
    """A stable key per (file, position): the same file and index give the same id in
    every run, so an index can be refreshed by key. The index is all digits, so the text
    after the last ``:`` is always the index and distinct keys never share an id."""
    return F.sha2(F.concat(source_file, F.lit(":"), chunk_index.cast("string")), 256)


def chunk_table(snapshot: DataFrame, created_at: Column, size: int = 800, overlap: int = 100) -> DataFrame:
    """The chunk table of a knowledge-base snapshot, with identity and provenance."""
    chunks = chunk_fixed(snapshot, size, overlap)
    job_id, job_name = parse_document_name(F.col("source_file"))
    return chunks.select(
        chunk_id(F.col("source_file"), F.col("chunk_index")).alias("chunk_id"),
        job_id.alias("job_id"),
        job_name.alias("job_name"),
        "chunk_index",
        "content",
        "source_file",
        created_at.alias("created_at"),
    )
