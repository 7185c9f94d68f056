"""Knowledge-base jobs against their SQL statements, and chunker edge cases."""

from __future__ import annotations

import pytest

from runlens.operators import chunking
from runlens.operators.chunking import chunk_by_line, chunk_fixed, line_windows
from runlens.plans import knowledge_base as kbp
from tests.compare import assert_same

NAMES = [
    ("read_kb_snapshot", False), ("list_kb_files", True), ("parse_kb_file_names", False),
    ("chunk_kb_files", False), ("index_change_set", False), ("chunk_stats", False),
    ("kb_coverage", False), ("kb_file_history", False), ("chunk_kb_files_by_line", False),
]


@pytest.mark.parametrize("name,ordered", NAMES, ids=[n for n, _ in NAMES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    job = getattr(kbp, name)
    sql = getattr(kbp, name.upper() + "_SQL")
    assert_same(job(spark, data_dir), data_dir, sql, ordered=ordered)


def _fixed_lengths(spark, text):
    df = spark.createDataFrame([("f.md", text)], "source_file string, raw_content string")
    return [len(r.content) for r in chunk_fixed(df).orderBy("chunk_index").collect()]


@pytest.mark.parametrize("n,expected", [(0, []), (700, [700]), (701, [701, 1]), (800, [800, 100]), (1401, [800, 701, 1])])
def test_fixed_chunk_lengths(spark, n, expected):
    assert _fixed_lengths(spark, "a" * n) == expected


def test_fixed_chunks_keep_index_gaps(spark):
    df = spark.createDataFrame([("f.md", " " * 800 + "b" * 700)], "source_file string, raw_content string")
    assert [r.chunk_index for r in chunk_fixed(df).orderBy("chunk_index").collect()] == [1, 2]


def test_line_windows_edges():
    assert [e - s for s, e, _ in line_windows("a" * 800)] == [800]
    assert [e - s for s, e, _ in line_windows("a" * 1000)] == [800, 300]
    text = "a" * 700 + "\n" + "b" * 299
    assert [(s, e) for s, e, _ in line_windows(text)] == [(0, 701), (601, 1000)]
    assert line_windows("") == [] and line_windows(None) == []


def test_line_windows_cover_text():
    text = ("word " * 37 + "\n") * 300
    wins = line_windows(text)
    assert wins[0][0] == 0 and wins[-1][1] == len(text)
    for (s0, e0, _), (s1, e1, _) in zip(wins, wins[1:]):
        assert s1 == e0 - 100 and e0 - s0 <= 800


def test_chunk_by_line_numbering(spark):
    df = spark.createDataFrame([("f.md", "a" * 1000), ("g.md", ""), ("h.md", None)], "source_file string, raw_content string")
    rows = chunk_by_line(df).orderBy("source_file", "chunk_index").collect()
    assert [(r.source_file, r.chunk_index, r.start_offset, r.end_offset) for r in rows] == [("f.md", 0, 0, 800), ("f.md", 1, 700, 1000)]


def test_line_chunks_leave_in_small_batches(spark, monkeypatch):
    """Texts are cut a few at a time; texts without chunks and the other columns stay in step."""
    monkeypatch.setattr(chunking, "TEXTS_AT_ONCE", 3)
    texts = [None if i % 5 == 0 else " " * i if i % 5 == 1 else f"line {i}\n" * (40 * i) for i in range(23)]
    docs = spark.createDataFrame([(f"f{i}", t, i) for i, t in enumerate(texts)], "source_file string, raw_content string, n int").coalesce(1)
    found = sorted((r.n, r.source_file, r.chunk_index, (r.start_offset, r.end_offset, r.content)) for r in chunking.chunk_by_line(docs).collect())
    assert found == [(n, f"f{n}", i, w) for n, t in enumerate(texts) for i, w in enumerate(chunking.line_windows(t))]
