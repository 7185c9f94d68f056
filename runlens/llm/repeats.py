"""Cut passages that occur more than once in a corpus, byte for byte, by merged Burrows-Wheeler transforms.

A byte goes when it is covered by a string of ``length`` bytes that also starts anywhere else,
in another text or in the same one. Such strings are found exactly, in four steps:

1. Every window of ``length`` bytes is filed under its core, the substring of ``length`` -
   ``reach`` + 1 bytes in it with the smallest hash. Equal windows have equal cores, so a window
   whose core occurs once in the corpus can't repeat. Neighbouring windows mostly share their
   core and travel as one segment.
2. A core whose segments are all the same text settles all their windows at once.
3. The remaining segments are few. Since a core is equal in all its segments, it shrinks to one
   symbol, which leaves windows of ``reach`` symbols. Segments are dealt by core into groups, and
   each group into shards. A shard's suffixes are sorted into its Burrows-Wheeler transform. The
   transforms are merged by refining how they interleave, one symbol deeper in each pass, without
   sorting suffixes again. The pass in which two neighbours part is their common prefix; neighbours
   that haven't parted after ``reach`` passes are repeated windows.
4. A core with very many different segments isn't gathered into a group. Its windows are counted
   by hash instead.

Passages can also be found by their number of words, whatever their length in bytes and the blanks
between the words. Windows of words are filed under cores in the same way, and those whose core
occurs more than once are counted by hash.

Texts are UTF-8 bytes; null and empty texts have none and lose none. Every row counts as a text
of its own, also repeated rows and rows with a repeated or null doc_id. Extra columns don't
matter. Texts and cores are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrays import BASE, SubstringHashes, mix, text_bytes, text_slices, word_spans
from runlens.llm.near_duplicates import probably_among
from runlens.llm.storage import stored, with_text

SLICE_BYTES = 2_000_000  # of text at a time, for each of which hashing takes some 80 bytes of memory
SHARD_SEGMENTS = 2_000
GROUP_SEGMENTS = 8_000
TERMINATOR, FIRST_CORE = 0, 257


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def segments(data: np.ndarray, offsets: np.ndarray, length: int, reach: int) -> dict[str, np.ndarray]:
    """Runs of windows that share a core: text, first window, number of windows, place and hash of
    the core, and hash of all bytes that the windows cover."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "windows", "at", "core", "whole")}
    hashes = SubstringHashes(data)
    cores = hashes.windows(length - reach + 1)
    high = np.uint64(0xFFFFFFFF00000000)
    lowest = sliding_minimum(cores & high | np.arange(len(cores), dtype=np.uint64), reach)[starts]
    at = (lowest & ~high).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    last = np.append(first[1:], len(starts)) - 1
    return {
        "row": np.searchsorted(offsets, starts[first], "right") - 1, "start": starts[first], "windows": last - first + 1,
        "at": at[first], "core": cores[at[first]].view(np.int64), "whole": hashes.of(starts[first], starts[last] + length).view(np.int64),
    }


def sorted_rotations(symbols: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Positions in the order of the text that starts there, each string read as a circle."""
    ranks = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        distinct, ranks = np.unique(ranks * len(ranks) + ranks[following], return_inverse=True)
        if len(distinct) == len(ranks):
            return np.argsort(ranks)
        following = following[following]


def repeated_positions(strings: list[np.ndarray], depth: int, per_shard: int = SHARD_SEGMENTS) -> list[np.ndarray]:
    """For each of the different ``strings``, the positions at which ``depth`` symbols start that also start elsewhere."""
    sizes = np.array([len(x) + 1 for x in strings])
    firsts = np.cumsum(sizes) - sizes
    symbols = np.full(sizes.sum(), TERMINATOR, np.uint16)
    for first, string in zip(firsts, strings):
        symbols[first : first + len(string)] = string
    following = np.arange(1, len(symbols) + 1)
    following[firsts + sizes - 1] = firsts
    before = np.empty(len(symbols), np.uint16)
    before[following] = symbols
    shards = range(0, len(strings), per_shard)
    order = []
    for shard in shards:
        start, end = firsts[shard], (sizes + firsts)[min(shard + per_shard, len(strings)) - 1]
        order.append(start + sorted_rotations(symbols[start:end], following[start:end] - start))
    source = np.repeat(np.arange(len(order)), [len(x) for x in order]).astype(np.uint8 if len(order) < 256 else np.uint16)
    suffixes = np.concatenate(order)
    transform = before[suffixes]  # the shards' transforms, end to end

    common = np.full(len(symbols), -1, np.int32)  # common prefix with the neighbour before, once known
    common[0] = 0
    blocks = np.zeros(len(symbols), np.int32)
    column = np.empty_like(transform)
    for deep in range(depth):
        column[np.argsort(source, kind="stable")] = transform
        step = np.argsort(column, kind="stable")
        source, symbol, block = source[step], column[step], blocks[step]
        parted = np.flatnonzero((symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])) + 1
        common[parted[common[parted] < 0]] = deep
        blocks = np.cumsum(common >= 0, dtype=np.int32)
    merged = np.empty_like(suffixes)
    merged[np.argsort(source, kind="stable")] = suffixes
    repeats = common < 0
    repeats[:-1] |= common[1:] < 0
    found = np.sort(merged[repeats])
    cuts = np.searchsorted(found, firsts)
    return [x - first for x, first in zip(np.split(found, cuts[1:]), firsts)]


def runs(places: np.ndarray) -> list[dict[str, int]]:
    """Neighbouring places as runs, the end exclusive."""
    cuts = np.flatnonzero(np.diff(places) > 1) + 1
    return [{"from": int(x[0]), "to": int(x[-1]) + 1} for x in np.split(places, cuts) if len(x)]


RUNS = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))


def repeated_windows(group: pa.Table, reach: int) -> pa.Table:
    """Repeated windows of a group of segments, given by core and the bytes to both sides of it."""
    core = np.unique(group["core"].to_numpy(), return_inverse=True)[1]
    strings = []
    for symbol, left, right in zip(core, group["left"].to_pylist(), group["right"].to_pylist()):
        sides = np.frombuffer(left + b"\0" + right, np.uint8).astype(np.uint16) + np.uint16(1)
        sides[len(left)] = FIRST_CORE + symbol
        strings.append(sides)
    windows = group["windows"].to_numpy()
    found = [runs(places[places < n]) for places, n in zip(repeated_positions(strings, reach), windows)]
    return pa.table({"core": group["core"], "whole": group["whole"], "runs": pa.array(found, RUNS)})


def repeated_spans(docs: DataFrame, length: int = 400, reach: int = 80, most_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """Return text_key (xxhash64 of the text) and ``spans``, bytes of the text that repeat, for texts that have any."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= length)

    def core_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                s = segments(*text_bytes(part["text"]), length, reach)
                yield pa.RecordBatch.from_arrays([part["text_key"].take(pa.array(s["row"])), pa.array(s["core"]), pa.array(s["whole"])], ["text_key", "core", "whole"])

    rows = texts.mapInArrow(core_rows, "text_key long, core long, whole long")
    repeated = rows.groupBy("core").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    repeated = stored(repeated.where("n > 1").select("core", F.col("low").eqNullSafe(F.col("high")).alias("same")), "repeated-cores")
    of_text = rows.select("text_key", "core").join(repeated, "core").distinct().groupBy("text_key")
    of_text = of_text.agg(F.collect_list(F.when(F.col("same"), F.col("core"))).alias("same"), F.collect_list(F.when(~F.col("same"), F.col("core"))).alias("mixed"))

    def open_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of settled windows (core null), and the segments that are still open with their sides."""
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                data, offsets = text_bytes(part["text"])
                s = segments(data, offsets, length, reach)
                out: dict[str, list] = {k: [] for k in ("text_key", "start", "windows", "core", "whole", "left", "right")}
                cuts = np.searchsorted(s["row"], np.arange(part.num_rows + 1))
                for row, (key, same, mixed) in enumerate(zip(*(part[k].to_pylist() for k in ("text_key", "same", "mixed")))):
                    own = slice(cuts[row], cuts[row + 1])
                    core, start, windows = s["core"][own], s["start"][own] - offsets[row], s["windows"][own]
                    settled = np.isin(core, np.array(same, np.int64))
                    joined = np.flatnonzero(settled)
                    for run in np.split(joined, np.flatnonzero(np.diff(joined) > 1) + 1):
                        if len(run):
                            for k, v in zip(out, (key, start[run[0]], windows[run].sum(), None, None, None, None)):
                                out[k].append(v)
                    for i in np.flatnonzero(np.isin(core, np.array(mixed, np.int64))):
                        j = cuts[row] + i
                        left = data[s["start"][j] : s["at"][j]].tobytes()
                        right = data[s["at"][j] + length - reach + 1 : s["start"][j] + windows[i] - 1 + length].tobytes()
                        for k, v in zip(out, (key, start[i], windows[i], core[i], s["whole"][j], left, right)):
                            out[k].append(v)
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(out.values(), kinds)], list(out))

    kinds = "text_key long, start int, windows int, core long, whole long, left binary, right binary"
    found = stored(texts.join(of_text, "text_key").mapInArrow(open_segments, kinds), "repeat-segments")
    mixed = found.where("core is not null")
    different = stored(
        mixed.groupBy("core", "whole").agg(F.count("*").alias("n"), F.first("windows").alias("windows"), F.first("left").alias("left"), F.first("right").alias("right")),
        "different-segments",
    )
    crowded = different.groupBy("core").agg(F.count("*").alias("segments")).withColumn("crowded", F.col("segments") > most_segments).drop("segments")
    different = different.join(crowded, "core")
    groups = max(1, -(-different.count() // GROUP_SEGMENTS))
    columns = ["core", "whole", "windows", "left", "right"]
    merged = (
        different.where("not crowded").select(F.pmod(F.xxhash64("core"), F.lit(groups)).alias("group"), *columns)
        .groupBy("group").applyInArrow(lambda group: repeated_windows(group, reach), "core long, whole long, runs array<struct<from:int,to:int>>")
    )
    # A crowded core's windows, by their distance from the core and the bytes to both sides of it.
    ways = different.where("crowded").select(*columns, F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("from"))
    aside = F.octet_length("left") - F.col("from")
    ways = ways.select("core", "whole", "from", F.xxhash64("core", aside, F.substring("left", F.col("from") + 1, F.lit(reach)), F.substring("right", F.lit(1), F.lit(reach - 1) - aside)).alias("window"))
    twice = ways.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    counted = ways.join(twice, "window").groupBy("core", "whole").agg(F.collect_list(F.struct("from", (F.col("from") + 1).alias("to"))).alias("runs"))
    repeats = merged.union(counted.select("core", "whole", "runs"))
    all_windows = F.array(F.struct(F.lit(0).alias("from"), F.col("windows").alias("to")))
    repeats = different.select("core", "whole", "n", "windows").join(repeats, ["core", "whole"], "left").select("core", "whole", F.when(F.col("n") > 1, all_windows).otherwise(F.col("runs")).alias("runs"))
    opened = mixed.select("text_key", "start", "core", "whole").join(repeats, ["core", "whole"]).select("text_key", "start", F.explode("runs").alias("run"))
    spans = found.where("core is null").select("text_key", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")).union(
        opened.select("text_key", F.col("start") + F.col("run.from"), F.col("start") + F.col("run.to") - 1 + length)
    )
    return stored(spans.distinct().groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")), "repeated-spans")


def word_windows(text: pa.Array, words: int) -> dict[str, np.ndarray]:
    """Every run of ``words`` words: text, first and last byte in it (the end exclusive), hash, and
    place and hash of its core, the half of it with the smallest hash."""
    data, offsets = text_bytes(text)
    starts, ends, firsts = word_spans(data, offsets)
    n, half = max(0, len(starts) - words + 1), words // 2 + 1
    if not n:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "end", "window", "at", "core")}
    hashes = SubstringHashes(data).of(starts, ends)
    in_a_row = SubstringHashes(np.arange(len(hashes)), hashes)
    cores, high = in_a_row.windows(half), np.uint64(0xFFFFFFFF00000000)
    at = (sliding_minimum(cores & high | np.arange(len(cores), dtype=np.uint64), words - half + 1) & ~high).astype(np.int64)
    row = np.searchsorted(firsts, np.arange(n), "right") - 1
    inside = np.flatnonzero(np.arange(n) + words <= firsts[row + 1])
    row, at = row[inside], at[inside]
    return {
        "row": row, "start": starts[inside] - offsets[row], "end": ends[inside + words - 1] - offsets[row],
        "window": in_a_row.windows(words)[inside].view(np.int64), "at": at, "core": cores[at].view(np.int64),
    }


def repeated_word_spans(docs: DataFrame, words: int) -> DataFrame:
    """Return text_key and ``spans``, bytes of the text in runs of ``words`` words that repeat, for texts that have any.

    Neighbouring windows with one core travel as a segment. Where a core's segments are all the same,
    their windows all repeat; only those of other cores are counted one by one.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").where(F.octet_length("text") >= 2 * words - 1)

    def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found = word_windows(part["text"], words)
                first = np.unique(found["at"], return_index=True)[1]
                last = np.append(first[1:], len(found["at"]))[: len(first)] - 1
                ends = found["window"][[first, last]].view(np.uint64)  # these two windows hold all words of the segment
                whole = mix(ends[0] * BASE + ends[1] + (last - first).astype(np.uint64)).view(np.int64)
                columns = [found["core"][first], whole, found["start"][first], found["end"][last]]
                yield pa.RecordBatch.from_arrays([part["text_key"].take(pa.array(found["row"][first])), *map(pa.array, columns)], ["text_key", "core", "whole", "start", "end"])

    segments = stored(texts.mapInArrow(segment_rows, "text_key long, core long, whole long, start long, end long"), "word-segments")
    repeated = segments.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("same")).where("n > 1")
    found = stored(segments.join(repeated, "core").select("text_key", "core", "start", "end", "same"), "repeated-word-segments")
    of_text = stored(found.where("not same").groupBy("text_key").agg(F.collect_set("core").alias("cores")), "texts-with-cores")

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found = word_windows(part["text"], words)
                cuts = np.searchsorted(found["row"], np.arange(part.num_rows + 1))
                own = [np.isin(found["core"][a:b], np.array(c, np.int64)) for a, b, c in zip(cuts, cuts[1:], part["cores"].to_pylist())]
                places = np.flatnonzero(np.concatenate(own))
                columns = [part["text_key"].take(pa.array(found["row"][places])), *(pa.array(found[k][places]) for k in ("start", "end", "window"))]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "start", "end", "window"])

    likely = probably_among(texts, of_text, "text_key").join(of_text, "text_key")
    windows = stored(likely.mapInArrow(window_rows, "text_key long, start long, end long, window long"), "word-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    spans = windows.join(twice, "window").select("text_key", "start", "end").union(found.where("same").select("text_key", "start", "end"))
    span = F.struct(F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    return stored(spans.groupBy("text_key").agg(F.sort_array(F.collect_set(span)).alias("spans")), "repeated-word-spans")


def cut_repeats(docs: DataFrame, length: int = 400, reach: int = 80, most_segments: int = GROUP_SEGMENTS, words: int | None = None) -> DataFrame:
    """Return the documents with ``kept`` (the remaining bytes), n_removed bytes and n_spans, the maximal removed runs.

    With ``words``, repeated runs of so many words go too, also those shorter than ``length``.
    """
    names = docs.columns
    spans = repeated_spans(docs, length, reach, most_segments)
    if words:
        both = spans.union(repeated_word_spans(docs, words))
        spans = both.groupBy("text_key").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
    own = docs.select(*names, F.xxhash64("text").alias("__text_key")).join(
        spans.select(F.col("text_key").alias("__text_key"), F.col("spans").alias("__spans")), "__text_key", "left"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, n_spans = [], [], []
            for text, spans in zip(batch["text"], batch["__spans"]):
                data = (text.as_py() or "").encode()
                parts, at, n, gone = [], 0, 0, 0
                end = -1
                for span in spans.as_py() or ():
                    if span["start"] > end:
                        parts.append(data[at : span["start"]])
                        n += 1
                        end = span["start"]
                    gone += max(0, span["end"] - end)
                    at = end = max(end, span["end"])
                kept.append(b"".join([*parts, data[at:]]))
                removed.append(gone)
                n_spans.append(n)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())], [*names, "kept", "n_removed", "n_spans"])

    schema = docs.select("*", F.lit(b"").alias("kept"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")).schema
    return own.drop("__text_key").mapInArrow(cut, schema)


def covered_bytes(spans: Column) -> Column:
    """How many bytes lie in sorted spans, those in several of them once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    more = lambda x, s: F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], x["end"]))
    return F.aggregate(spans, start, lambda x, s: F.struct((x["n"] + more(x, s)).alias("n"), F.greatest(x["end"], s["end"]).alias("end")), lambda x: x["n"])


def repeat_report(spark, data_dir: str, words: int = 51) -> DataFrame:
    """Bytes of every document, those that repeat elsewhere, and a digest of what remains.

    n_passage_bytes counts the bytes in runs of ``words`` words that occur more than once; such
    passages can be shorter than the byte strings that are removed.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = cut_repeats(docs).select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text_key")
    passages = repeated_word_spans(docs, words).select("text_key", covered_bytes(F.col("spans")).cast("long").alias("n_passage_bytes"))
    return found.join(passages, "text_key", "left").drop("text_key").fillna(0, ["n_passage_bytes"])


def drop_repeats(docs: DataFrame, words: int = 51) -> DataFrame:
    """Return the documents, in their own columns, without the repeated passages; n_chars is counted anew.

    Passages of ``words`` words go, and of 400 bytes, for scripts that don't part words by blanks.

    Where a cut splits a letter of several bytes, U+FFFD stands for what remains of it. Texts that
    consisted of repeated passages only stay as empty texts.
    """
    own = docs.select(F.struct(*docs.columns).alias("document"), "text")  # so that no name clashes
    left = cut_repeats(own, words=words)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("text"))
    return with_text(left.select(text.alias("text"), "document"), docs)
