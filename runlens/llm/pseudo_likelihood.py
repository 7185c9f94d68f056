"""Score documents by masked pseudo-likelihood under a small bidirectional network.

The network sees a token's neighbours on both sides and predicts the token between them. A
document's score is the sum of the logarithms of the probabilities that it gives to the tokens
that are there. Ordinary prose has much the same mean for each token; repeated lines, strings of
signs and other junk lie far off it.

Tokens are those of a byte-pair vocabulary, so rare words and random letters are predicted piece
by piece, and nothing in a text is left out. The network learns from how often each token stands
between each two neighbours. Those counts are taken in Spark over all documents and stay there as
sparse rows. Every task trains the network on its share of them, and the weights are averaged
after each round. Tokens are leaves of a Huffman tree, and the network predicts the way to the
leaf, so a prediction costs about as many steps as the token has bits.

Null and empty texts have no tokens, a sum of 0 and a null mean. Repeated rows count as often as
they occur; extra columns don't matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrays import text_slices
from runlens.llm.storage import stored
from runlens.llm.tokens import encoding, vocabulary_path

BITS = 20  # of a token number; three tokens fit into a long
EDGE = 2**BITS - 1  # before the first and after the last token of a text
HIDDEN = 32
BATCH = 10_000
LEAST_STEPS = 80
TASK_ROWS = 500_000
BLOCKS = 64


def tokenized(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and the token numbers of each text, four bytes each."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoding(path).encode_ordinary
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [np.array(tokens_of(text or ""), np.int32).tobytes() for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def places_of(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token with its left and right neighbour, as one number, and each text's first token."""
    texts = ids.to_pylist()
    tokens = np.frombuffer(b"".join(texts), np.int32).astype(np.int64)
    firsts = np.cumsum([0, *(len(x) // 4 for x in texts)])
    left, right = np.full(len(tokens), EDGE), np.full(len(tokens), EDGE)
    left[1:], right[:-1] = tokens[:-1], tokens[1:]
    filled = np.diff(firsts) > 0
    left[firsts[:-1][filled]] = EDGE
    right[firsts[1:][filled] - 1] = EDGE
    return (left << 2 * BITS) | (right << BITS) | tokens, firsts


def neighbour_counts(tokens: DataFrame) -> DataFrame:
    """How often each token stands between each two neighbours, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "ids"):
                places, n = np.unique(places_of(part["ids"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(n)], ["place", "n"])

    return tokens.select("ids").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))


class Network:
    """Both neighbours have a vector for their side; their sum goes through tanh, and each inner
    node of the tree on the way to the token decides on left or right from it."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """``tokens`` are all that occur, in order, ``counts`` how often."""
        self.tokens, self.total, size = tokens, int(counts.sum()), len(tokens)
        parent, side = np.zeros(2 * size, np.int64), np.zeros(2 * size, np.float32)
        heap = [(n, i) for i, n in enumerate(counts.tolist())]
        heapq.heapify(heap)
        for node in range(size, 2 * size - 1):
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], side[b] = node, 1
            heapq.heappush(heap, (n + m, node))
        ways = []
        for at in range(size):
            way = []
            while at != 2 * size - 2:
                way.append((parent[at] - size, side[at]))
                at = parent[at]
            ways.append(way[::-1])
        self.lengths = np.array([len(w) for w in ways], np.int64)
        self.nodes = np.zeros((self.lengths.max(initial=0), size), np.int64)  # by depth
        self.sides = np.zeros(self.nodes.shape, np.float32)
        for token, way in enumerate(ways):
            if way:
                self.nodes[: len(way), token], self.sides[: len(way), token] = zip(*way)
        self.order = np.empty(size, np.int64)  # of the leaves, in which those below a node are neighbours
        self.order[np.lexsort(self.sides[::-1]) if len(self.sides) else slice(None)] = np.arange(size)
        draw = np.random.default_rng(3)
        # Vectors of left neighbours, of right neighbours (the last of each is the edge's) and of nodes, whose last number is a bias.
        self.weights = draw.normal(0, 0.1, (3, size + 1, HIDDEN)).astype(np.float32)

    def with_weights(self, weights: np.ndarray) -> Network:
        other = copy(self)
        other.weights = weights
        return other

    def inputs(self, places: np.ndarray) -> tuple[np.ndarray, ...]:
        """Left and right neighbours and tokens by their place among all tokens, and the hidden layer."""
        left, right, token = (np.searchsorted(self.tokens, places >> shift & EDGE) for shift in (2 * BITS, BITS, 0))
        inner = np.tanh(self.weights[0][left] + self.weights[1][right])
        inner[:, -1] = 1
        return left, right, token, inner

    def decisions(self, token: np.ndarray, inner: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each depth, the rows whose token lies deeper, their nodes, the sides to take, the nodes' vectors and outputs."""
        rows = np.arange(len(token))
        for depth, (nodes, sides) in enumerate(zip(self.nodes, self.sides)):
            rows = rows[self.lengths[token[rows]] > depth]
            if not len(rows):
                return
            node = nodes[token[rows]]
            vectors = self.weights[2][node]
            yield rows, node, sides[token[rows]], vectors, np.einsum("ij,ij->i", inner[rows], vectors)

    def log_probabilities(self, places: np.ndarray) -> np.ndarray:
        found = np.zeros(len(places))
        for at in range(0, len(places), BATCH):
            *_, token, inner = self.inputs(places[at : at + BATCH])
            for rows, _, side, _, out in self.decisions(token, inner):
                found[at + rows] -= np.logaddexp(0, (1 - 2 * side) * out)
        return found

    def slopes(self, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Of the mean negative log-probability, in the shape of the weights."""
        order = np.argsort(self.order[np.searchsorted(self.tokens, places & EDGE)])
        left, right, token, inner = self.inputs(places[order])
        share = (counts[order] / counts.sum()).astype(np.float32)
        found, back = np.zeros_like(self.weights), np.zeros_like(inner)
        for rows, node, side, vectors, out in self.decisions(token, inner):
            off = ((1 / (1 + np.exp(-out)) - side) * share[rows])[:, None]
            back[rows] += off * vectors
            first = np.flatnonzero(np.diff(node, prepend=-1))
            found[2][node[first]] = np.add.reduceat(off * inner[rows], first)
        back *= 1 - inner**2
        for slope, at in zip(found, (left, right)):
            order = np.argsort(at)
            first = np.flatnonzero(np.diff(at[order], prepend=-1))
            slope[at[order[first]]] = np.add.reduceat(back[order], first)
        return found


class Steps:
    """Adam steps on ``weights``, in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self.weights, self.rate, self.taken = weights, rate, 0
        self.first, self.second = np.zeros_like(weights), np.zeros_like(weights)

    def take(self, slopes: np.ndarray) -> None:
        self.taken += 1
        self.first += 0.1 * (slopes - self.first)
        self.second += 0.01 * (slopes**2 - self.second)
        self.weights -= self.rate * (self.first / (1 - 0.9**self.taken)) / (np.sqrt(self.second / (1 - 0.99**self.taken)) + 1e-8)


def train_network(network: Network, counts: DataFrame, rounds: int = 2, rate: float = 0.03, decay: float = 5) -> Network:
    """Fit the network to all counts: tasks train copies of it on their shares, whose weights are averaged after each round.

    Where there are few rows, several steps are taken on each batch. ``decay`` pulls the weights
    towards 0 as strongly as so many tokens would, so that what occurs once isn't learnt by heart.
    """
    context, n_rows = counts.sparkSession.sparkContext, counts.count()
    if len(network.tokens) < 2:
        return network
    tasks = min(context.defaultParallelism, -(-n_rows // TASK_ROWS))
    repeats = max(1, LEAST_STEPS * BATCH // max(BATCH, n_rows // tasks))
    for turn in range(1, rounds + 1):
        shared = context.broadcast(network)

        def train(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate / turn) -> Iterator[pa.RecordBatch]:
            own, total = shared.value.with_weights(shared.value.weights.copy()), 0
            steps = Steps(own.weights, rate)
            for batch in batches:
                places, n = batch["place"].to_numpy(), batch["n"].to_numpy()
                total += int(n.sum())
                for _ in range(repeats if len(n) else 0):
                    steps.take(own.slopes(places, n) + np.float32(decay / own.total) * own.weights)
            if total:
                parts = [x.tobytes() for x in np.array_split(own.weights.ravel(), BLOCKS)]
                yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([total] * BLOCKS), pa.array(parts, pa.binary())], ["block", "n", "weights"])

        def average(block: pa.Table) -> pa.Table:
            shares = block["n"].to_numpy() / block["n"].to_numpy().sum()
            mean = sum(np.frombuffer(w, np.float32) * share for w, share in zip(block["weights"].to_pylist(), shares))
            return pa.table({"block": block["block"].slice(0, 1), "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

        trained = counts.coalesce(tasks).mapInArrow(train, "block int, n long, weights binary")
        found = trained.groupBy("block").applyInArrow(average, "block int, weights binary").collect()  # the size of the network
        weights = b"".join(bytes(r.weights) for r in sorted(found, key=lambda r: r.block))
        network = network.with_weights(np.frombuffer(weights, np.float32).reshape(network.weights.shape))
    return network


def score_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return doc_id, n_tokens, log_likelihood (the sum over the tokens) and mean_log_likelihood of every document."""
    tokens = stored(tokenized(docs, vocabulary or vocabulary_path("byte_bpe_50k.tiktoken")), "tokens")
    counts = stored(neighbour_counts(tokens), "neighbour-counts")
    single = counts.groupBy(F.col("place").bitwiseAND(EDGE).alias("token")).agg(F.sum("n").alias("n")).orderBy("token").toArrow()  # at most the vocabulary
    network = train_network(Network(single["token"].to_numpy(), single["n"].to_numpy()), counts)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "ids"):
                places, firsts = places_of(part["ids"])
                distinct, at = np.unique(places, return_inverse=True)
                sums = np.concatenate([[0], np.cumsum(shared.value.log_probabilities(distinct)[at])])[firsts]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.diff(firsts)), pa.array(np.diff(sums))], ["doc_id", "n_tokens", "log_likelihood"])

    scored = tokens.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def likelihood_report(spark, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
