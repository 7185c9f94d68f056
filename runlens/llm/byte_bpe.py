"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one correct encoding, and dropping its last token
leaves the correct encoding of a shorter prefix. So one token for each prefix, its last, holds
the encodings of all prefixes. It is the one token that ends there and can follow the last token
of the prefix before it, and whether a token can follow another depends on these two only. Bytes
can therefore be appended without encoding anything again, and after an edit only prefixes near
it have to be looked at.

Null and empty texts have no ids. Repeated rows give repeated results; extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tokens import PATTERN, read_ranks, vocabulary_path

MOST_CACHED = 500_000


class Vocabulary:
    """Token ids by their bytes, and which tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.sides: dict[tuple[bytes, bool], list[tuple[bytes, float]]] = {}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}

    def split(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = parts[0], parts[1]
        return self.halves[token]

    def side(self, token: bytes, right: bool) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is merged, from a byte to the whole, with the rank that ends it."""
        whole = token
        if (whole, right) not in self.sides:
            steps = [(whole, inf)]
            while len(token) > 1:
                ends, token = self.ranks[token], self.split(token)[right]
                steps.append((token, ends))
            self.sides[whole, right] = steps[::-1]
        return self.sides[whole, right]

    def can_follow(self, one: bytes, two: bytes) -> bool:
        """Whether both stay as they are when their bytes are merged together.

        They don't if, at any moment, merging across the boundary ranks before the next merge on
        either side. Of equal ranks the leftmost merge goes first.
        """
        known = self.pairs.get((one, two))
        if known is None:
            left, right, i, j, known = self.side(one, True), self.side(two, False), 0, 0, True
            while known:
                (a, a_ends), (b, b_ends) = left[i], right[j]
                across = self.ranks.get(a + b, inf)
                if across < a_ends and across <= b_ends and across < inf:
                    known = False
                elif a_ends == b_ends == inf:
                    break
                elif a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= MOST_CACHED:
                self.pairs.clear()
            self.pairs[one, two] = known
        return known


class Prefixes:
    """The last token of every prefix of a byte string that grows and changes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [b""]
        self.append(data)

    def token_at(self, end: int) -> bytes:
        ranks, last = self.vocabulary.ranks, self.last
        for start in range(max(0, end - self.vocabulary.longest), end):
            token = self.data[start:end]
            if token in ranks and (not start or self.vocabulary.can_follow(last[start], token)):
                return token
        raise ValueError(f"no token ends with byte {self.data[end - 1]}")

    def append(self, data: bytes) -> None:
        first = len(self.data) + 1
        self.data += data
        for end in range(first, len(self.data) + 1):
            self.last.append(self.token_at(end))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in the place of bytes ``start`` to ``end``; returns how many prefixes were encoded again.

        Once as many neighbouring prefixes as the longest token has bytes end as they did before,
        so do all that follow.
        """
        after, old = self.data[end:], self.last[end + 1 :]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self.append(data)
        first, same = len(self.data), 0
        self.data += after
        for i, token in enumerate(old):
            if same >= self.vocabulary.longest:
                self.last += old[i:]
                return len(data) + i
            self.last.append(self.token_at(first + i + 1))
            same = same + 1 if self.last[-1] == token else 0
        return len(data) + len(old)

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.vocabulary.ranks[self.last[end]])
            end -= len(self.last[end])
        return found[::-1]


class PieceIds(dict):
    """Ids of text pieces as 32-bit numbers; a missing piece is encoded when asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(Prefixes(self.vocabulary, piece.encode()).ids(), np.int32).tobytes()
        if len(piece) < 100:
            if len(self) >= MOST_CACHED:
                self.clear()
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def loaded(path: str) -> PieceIds:
    return PieceIds(Vocabulary(read_ranks(path)))


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Return doc_id and ``ids``, the token ids of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, pieces = loaded(path).__getitem__, regex.compile(PATTERN).findall
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [b"".join(map(ids_of, pieces(text.as_py() or ""))) for text in part["text"]]
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """Return doc_id, ids and ``data``, the bytes that the ids stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = loaded(path).vocabulary.tokens.__getitem__
        for batch in batches:
            data = [b"".join(map(token, ids.values.to_pylist())) if ids.is_valid else b"" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def encoding_report(spark, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    docs = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))
