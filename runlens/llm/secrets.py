"""Find and redact secrets in texts.

Three patterns catch secrets of known form: values assigned to a secret's name
(``assign``), cloud access keys (``access``) and long runs of hexadecimal digits (``hex``).
A token-efficiency test catches the rest (``random``): a byte-pair vocabulary has long
tokens for whatever people write, so a string that needs a token for every two characters
is random. Digests, UUIDs, dates and numbers look like that without being secrets and are left
out. Where signs join letters and numbers, as in paths and names, the test is made on the letters.

Null and empty texts have no spans. Spans are in code points, the end exclusive. Repeated
rows give repeated results; other columns don't matter.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import with_text
from runlens.llm.tokens import encoding, vocabulary_path

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9+/_=-]*"  # numbers and dates
)
JOINED = re.compile(r"([A-Za-z]*|[0-9]*)([+/_=-]+([A-Za-z]+|[0-9]+))*[+/_=-]*")
LETTERS = re.compile(r"[A-Za-z]{2,}")
SPANS = "array<struct<kind:string,start:long,end:long>>"


def is_random(found: str, tokens_of, most_chars_per_token: float) -> bool:
    """Whether a candidate needs too many tokens for its length.

    Letters joined by signs are taken without the signs, all together and each run that is long
    enough to be a candidate itself. They don't count if they are less than half of the string.
    """
    if KNOWN.fullmatch(found):
        return False
    if not JOINED.fullmatch(found):
        return len(found) < most_chars_per_token * len(tokens_of(found))
    runs = [(len(run), len(tokens_of(run))) for run in LETTERS.findall(found)]
    chars, n_tokens = sum(c for c, _ in runs), sum(n for _, n in runs)
    return 2 * chars >= len(found) and chars < most_chars_per_token * n_tokens or any(
        c >= 20 and c < most_chars_per_token * n for c, n in runs
    )


def secret_spans(text: str, tokens_of, most_chars_per_token: float) -> list[tuple[int, int, int]]:
    """Spans as (start, place of the kind in KINDS, end), in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b in spans)
    starts, reach = [a for a, _ in known], list(accumulate((b for _, b in known), max))  # how far the spans up to each one go
    for m in CANDIDATE.finditer(text):
        at, first = m.start(), bisect_right(reach, m.start())
        # What a known pattern covers is taken out of the candidate; each part that is left is tested.
        for start, end in [*known[first : bisect_left(starts, m.end())], (m.end(), m.end())]:
            part = text[at:start]
            if CANDIDATE.fullmatch(part) and is_random(part, tokens_of, most_chars_per_token):
                spans.append((at, 3, start))
            at = max(at, end)
    return sorted(spans)


def find_secrets(docs: DataFrame, vocabulary: str | None = None, most_chars_per_token: float = 2.0) -> DataFrame:
    """Return doc_id and ``spans``, the secrets of each whole text in order of start and kind."""
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoding(path).encode_ordinary
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text.as_py() or "", tokens_of, most_chars_per_token)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def redact_secrets(
    docs: DataFrame, mark: str = "[secret]", vocabulary: str | None = None, most_chars_per_token: float = 2.0
) -> DataFrame:
    """Return the documents with every secret replaced by ``mark``, and n_chars, where there is one, counted anew.

    Overlapping spans are replaced together. Texts without secrets stay as they are.
    """
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")

    def clean(text: str | None, tokens_of) -> str | None:
        parts, at = [], 0
        for start, _, end in secret_spans(text or "", tokens_of, most_chars_per_token):
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoding(path).encode_ordinary
        for batch in batches:
            texts = pa.array([clean(text.as_py(), tokens_of) for text in batch["text"]], batch["text"].type)
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), texts)

    redacted = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return with_text(redacted.mapInArrow(redact, redacted.schema), docs)


def secret_report(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans as text."""

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )
