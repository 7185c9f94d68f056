"""Documents as token ids, cut into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tokens import encoding, vocabulary_path

SEPARATOR = 0


def token_pieces(docs: DataFrame, length: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Return doc_id, piece, start, length and ids (little-endian 32-bit numbers) of every piece.

    A document is its text's ids and one separator. Only a longer one is cut, into pieces of
    ``length`` ids, of which the first may be shorter. A null text is an empty one.
    """
    path = vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_ordinary
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows, pieces, starts, sizes, ids = [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    tokens = encode(text.as_py() or "")
                    tokens.append(SEPARATOR)
                    data, first = np.array(tokens, np.uint32).tobytes(), len(tokens) % length or length
                    for piece, end in enumerate(range(first, len(tokens) + 1, length)):
                        start = end - (length if piece else first)
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        sizes.append(end - start)
                        ids.append(data[4 * start : 4 * end])
                columns = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
