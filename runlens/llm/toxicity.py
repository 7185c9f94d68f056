"""Toxicity by a classifier chain.

Each category has a logistic model over the words of a text, their beginnings, and the beginnings
that several of its words share, so that inflected forms count together in any language. The models form a chain: every model after the first also
gets the probabilities that the earlier ones gave. While the chain is trained, those are
out-of-fold predictions, so that a later model learns how far to trust an earlier one on
texts that it has not seen.

The general label says only whether a text is toxic. The two narrower categories come from the
labelled texts themselves: toxic texts are ranked by how many telling words they hold, those of all
languages alike. ``severe`` is the upper third of them and ``marked`` the upper two thirds. The last
link predicts the label itself from all words and both earlier probabilities.

Null and empty texts have no words and get the chain's probabilities for that, which are low.
Labels that are null, or whose document is missing, are not used; of repeated labels the
higher is. Without both toxic and clean labels nothing can be learned, and every probability
is 0. Extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrays import BASE, LOWER, SubstringHashes, mix, text_bytes, text_slices, word_spans
from runlens.llm.storage import stored

#: Each narrower category with the share of toxic texts that it leaves out; the label itself comes last.
LEFT_OUT = {"severe": 2 / 3, "marked": 1 / 3}
CATEGORIES = (*LEFT_OUT, "toxic")
STEMS = (4, 5, 6, 7, 8)
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Chain(NamedTuple):
    """The words that have weights, in order, and for each category the weights of these
    words, of the earlier categories' probabilities and of a constant."""

    words: np.ndarray
    weights: list[np.ndarray]


def text_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different words of each text, of their first bytes, and of first bytes that several of its words share,
    with the text that each is in."""
    data, offsets = text_bytes(text)
    starts, ends, firsts = word_spans(data, offsets, NOT_LETTERS)
    hashes, rows = SubstringHashes(LOWER[data]), np.repeat(np.arange(len(text), dtype=np.uint64), np.diff(firsts))
    words, apart = hashes.of(starts, ends), rows * BASE  # so that equal words of two texts differ
    once = np.unique(words ^ apart, return_index=True)[1]
    starts, ends, rows, apart = starts[once], ends[once], rows[once], apart[once]
    found, places = [words[once]], [rows]
    for length in STEMS:
        longer = np.flatnonzero(ends - starts > length)
        stems = hashes.of(starts[longer], starts[longer] + length)
        _, first, n = np.unique(stems ^ apart[longer], return_index=True, return_counts=True)
        shared = first[n > 1]
        found += [stems[first], mix(stems[shared])]
        places += [rows[longer[first]], rows[longer[shared]]]
    return np.concatenate(found).view(np.int64), np.concatenate(places).astype(np.int64)


def known_words(text: pa.Array, words: np.ndarray) -> np.ndarray:
    """A row per text and a column per word of the sorted ``words``: 1 where the text has it."""
    hashes, rows = text_words(text)
    there = np.zeros((len(text), len(words)), np.float32)
    if len(words):
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        same = words[at] == hashes
        there[rows[same], at[same]] = 1
    return there


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_constant(texts: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([texts, earlier, np.ones(len(texts))]).astype(np.float32)


def fit(inputs: np.ndarray, label: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient descent."""
    weights, label = np.zeros(inputs.shape[1], np.float32), label.astype(np.float32)
    ahead, rate = weights.copy(), np.float32(4 / max(1.0, (inputs**2).sum(1).mean() * 2))
    for step in range(steps):
        slope = (sigmoid(inputs @ ahead) - label) @ inputs / max(1, len(label)) + decay * ahead
        new = ahead - rate * slope
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def train_chain(texts: np.ndarray, labels: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """Fit one model per column of ``labels``, in order, on out-of-fold predictions of the earlier ones."""
    fold, earlier, chain = np.arange(len(texts)) % folds, np.zeros((len(texts), 0)), []
    for label in labels.T.astype(float):
        inputs, held_out = with_constant(texts, earlier), np.zeros(len(texts))
        chain.append(fit(inputs, label))
        for i in range(folds) if len(chain) < labels.shape[1] else ():
            held_out[fold == i] = sigmoid(inputs[fold == i] @ fit(inputs[fold != i], label[fold != i]))
        earlier = np.column_stack([earlier, held_out])
    return chain


def apply_chain(chain: list[np.ndarray], texts: np.ndarray) -> np.ndarray:
    """Probabilities: a row per text and a column per category."""
    found = np.zeros((len(texts), 0))
    for weights in chain:
        found = np.column_stack([found, sigmoid(with_constant(texts, found) @ weights)])
    return found


def labelled_documents(docs: DataFrame, labels: DataFrame, most_labels: int) -> DataFrame:
    """doc_id, text and label of at most ``most_labels`` labelled documents, chosen by a hash of the id."""
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")


def telling_words(labelled: DataFrame, least: int, chi_squared: float, most_words: int) -> np.ndarray:
    """The words that toxic texts have more often than chance explains, in ``least`` texts or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for start in range(0, batch.num_rows, 500):
                hashes, rows = text_words(batch["text"].slice(start, 500))
                pairs = np.unique(np.stack([hashes, rows]), axis=1) if len(hashes) else np.zeros((2, 0), np.int64)
                words, place, n = np.unique(pairs[0], return_inverse=True, return_counts=True)
                bad = np.bincount(place, toxic[start + pairs[1]], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64)), pa.array(bad)], ["word", "n", "bad"])

    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    counts = labelled.mapInArrow(count, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    over = F.col("bad") - F.col("n") * share
    strength = over * over / (F.col("n") * max(share * (1 - share), 1e-9))
    found = counts.where((F.col("n") >= least) & (over > 0) & (strength > chi_squared)).orderBy(strength.desc(), "word").limit(most_words)
    return np.sort(np.array([r.word for r in found.select("word").collect()], np.int64))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_labels: int = 10_000, least: int = 8, chi_squared: float = 40, most_words: int = 1_000
) -> Chain:
    """Train the chain on at most ``most_labels`` labelled documents and their ``most_words`` most telling words."""
    labelled = stored(labelled_documents(docs, labels, most_labels), "labelled-documents")
    words = telling_words(labelled, least, chi_squared, most_words)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                there = [np.flatnonzero(x).astype(np.int32) for x in known_words(part["text"], words)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.array(there, pa.list_(pa.int32()))], ["doc_id", "toxic", "there"])

    rows = sorted(labelled.mapInArrow(inputs, "doc_id long, toxic int, there array<int>").collect())
    toxic = np.array([r.toxic for r in rows], bool)
    if not toxic.any() or toxic.all():
        return Chain(words, [])
    texts = np.zeros((len(rows), len(words)), np.float32)
    for text, row in zip(texts, rows):
        text[row.there] = 1
    held = texts.sum(1)
    narrow = [toxic & (held > np.quantile(held[toxic], share)) for share in LEFT_OUT.values()]
    return Chain(words, train_chain(texts, np.column_stack([*narrow, toxic])))


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Return doc_id and the probability of each category for every whole text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = apply_chain(chain.weights, known_words(part["text"], chain.words)) if chain.weights else np.zeros((part.num_rows, len(CATEGORIES)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.array(x, pa.float64()) for x in found.T)], ["doc_id", *CATEGORIES])

    kinds = ", ".join(f"{name} double" for name in CATEGORIES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, f"doc_id long, {kinds}")


def toxicity_report(spark, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chain = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, chain).withColumn("is_toxic", F.col("toxic") >= threshold)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the documents, in all their columns, that the chain doesn't find toxic.

    Rows with the same doc_id share a fate; a document without an id stays.
    """
    toxic = stored(score_toxicity(docs, train_toxicity(docs, labels)).where(F.col("toxic") >= threshold).select("doc_id").distinct(), "toxic-documents")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
