"""Group spelling variants: words that differ by one letter, each under the more frequent form that it stands for.

Words that differ by one inserted, deleted or replaced letter have nearly the same letters, in
whatever order. Letters are put into groups, and a word is described by how many it has of each.
The counts, one after the other, lead down a trie. A search goes down it depth first and may once
take one letter more than the word has and once one fewer: an insertion spends the first, a deletion
the second, a replacement both. The words at the leaves that it reaches are then compared letter by
letter.

The trie's top levels, with the word's length before them, are keys in Spark: each word is a host
under its own key and a guest under those that its search may enter, so every task searches one
subtree. Subtrees with many words are cut into blocks.

Words are runs of Latin letters, with A to Z lower-cased. Null and empty texts have none. Rows that
repeat count as often as they occur; other columns than ``text`` don't matter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters are grouped by their code point modulo 16. Groups whose counts differ most among words come first.
LEVELS = (5, 1, 4, 9, 2, 3, 14, 15, 12, 13, 8, 6, 7, 11, 10, 0)
TOP = 4
BLOCK_WORDS = 4096
PLAIN_PAIRS = 4096  # so many or fewer are compared without going further down the trie
#: Multiples of these make a key of the length and the top counts.
LENGTH_KEY, *TOP_KEYS = np.random.default_rng(13).integers(1, 2**63, TOP + 1, dtype=np.int64).tolist()


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Return ``word`` and ``n``, how often it occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                lowered = (text.as_py() or "").encode().lower().decode()  # bytes lower-case A to Z only
                found.update(WORD.findall(lowered))
            words = [w for w in found if len(w) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words, end to end, and the words' lengths."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.array([len(w) for w in words], np.int64)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row per word: how many letters it has of each group, in the order of the trie's levels."""
    data, lengths = letters(words)
    level = np.argsort(LEVELS)[data % 16]
    row = np.repeat(np.arange(len(words)), lengths)
    return np.bincount(row * 16 + level, minlength=16 * len(words)).reshape(-1, 16)


def filed_words(words: DataFrame) -> DataFrame:
    """A row for each word as a host, under its own key, and as a guest, under each key with words that are near it.

    Of two near words the shorter is the guest, or, in words of one length, the one with fewer letters
    of the first group in which they differ.
    """
    pairs = [a - b for i, a in enumerate(TOP_KEYS) for b in TOP_KEYS[i + 1 :]]
    moves = [(0, x) for x in (0, *TOP_KEYS, *pairs)] + [(1, LENGTH_KEY + x) for x in (0, *TOP_KEYS)]
    longer = np.array([0, *(x for x, _ in moves)])
    steps = np.array([0, *((x + 2**63) % 2**64 - 2**63 for _, x in moves)], np.int64)
    guest = np.arange(len(steps)) > 0

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["word"].to_pylist()
            lengths = np.array([len(w) for w in own], np.int64)
            keys = lengths * LENGTH_KEY + letter_counts(own)[:, :TOP] @ np.array(TOP_KEYS)
            take = pa.array(np.repeat(np.arange(len(own)), len(steps)))
            columns = [(lengths[:, None] + longer).ravel(), (keys[:, None] + steps).ravel(), np.tile(guest, len(own))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch["word"].take(take), batch["n"].take(take)], ["length", "key", "guest", "word", "n"])

    return words.mapInArrow(file, "length long, key long, guest boolean, word string, n long")


def trie_candidates(hosts: np.ndarray, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of hosts and guests whose letter counts differ by at most one letter more and one fewer.

    All guests go down the trie of the hosts together. At each child stay those that can afford it.
    """
    order = np.lexsort(hosts.T[::-1])
    hosts = hosts[order]
    open_nodes = [(0, 0, len(hosts), np.arange(len(guests)), np.zeros(len(guests), np.int64), np.zeros(len(guests), np.int64))]
    while open_nodes:
        level, start, end, rows, surplus, deficit = open_nodes.pop()
        if (end - start) * len(rows) <= PLAIN_PAIRS or level == hosts.shape[1]:
            apart = hosts[start:end, None, level:] - guests[rows, level:]
            more, fewer = np.maximum(apart, 0).sum(2) + surplus, np.maximum(-apart, 0).sum(2) + deficit
            host, guest = np.nonzero((more <= 1) & (fewer <= 1))
            yield order[start + host], rows[guest]
            continue
        counts = hosts[start:end, level]
        cuts = [0, *(np.flatnonzero(np.diff(counts)) + 1), end - start]
        for first, last in zip(cuts, cuts[1:]):
            apart = counts[first] - guests[rows, level]
            more, fewer = surplus + np.maximum(apart, 0), deficit + np.maximum(-apart, 0)
            left = np.flatnonzero((more <= 1) & (fewer <= 1))
            if len(left):
                open_nodes.append((level + 1, start + first, start + last, rows[left], more[left], fewer[left]))


def near_words(hosts: list[str], guests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hosts, all of one length, and of the guests, as long or one letter shorter, that differ by one letter."""
    length, own = len(hosts[0]), letters(hosts)[0].reshape(len(hosts), -1)
    host_counts, found = letter_counts(hosts), []
    sizes = np.array([len(g) for g in guests])
    for size in (length, length - 1):
        group = np.flatnonzero(sizes == size)
        if not len(group):
            continue
        chosen = [guests[i] for i in group]
        other, guest_counts = letters(chosen)[0].reshape(len(group), -1), letter_counts(chosen)
        for host, guest in trie_candidates(host_counts, guest_counts):
            one, two = own[host], other[guest]
            if size == length:
                near = (one != two).sum(1) == 1
                same_key = (host_counts[host, :TOP] == guest_counts[guest, :TOP]).all(1)  # both are hosts and guests here
                near &= ~same_key | np.array([chosen[g] < hosts[h] for h, g in zip(host, guest)], bool)
            else:
                before = np.logical_and.accumulate(one[:, :-1] == two, axis=1).sum(1)
                after = np.logical_and.accumulate((one[:, 1:] == two)[:, ::-1], axis=1).sum(1)
                near = before + after >= size
            found.append((host[near], group[guest[near]]))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *(h for h, _ in found)]), np.concatenate([empty, *(g for _, g in found)])


def near_pairs(words: DataFrame) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for all near words, each pair in both directions."""
    filed = stored(filed_words(words), "filed-words")
    key, entry = ["length", "key"], F.struct("word", "n")
    sizes = filed.groupBy(key).agg(F.count_if(~F.col("guest")).alias("hosts"), F.count_if("guest").alias("guests")).where("hosts > 0")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_WORDS)
    dealt = filed.join(sizes, key)
    hosts = dealt.where("not guest").withColumn("block", F.pmod(F.xxhash64("word"), blocks("hosts"))).groupBy(*key, "block").agg(F.collect_list(entry).alias("own"))
    guests = dealt.where("guest").select(*key, "word", "n", F.pmod(F.xxhash64("word"), blocks("guests")).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), blocks("hosts") - 1)).alias("block"))
    guests = guests.groupBy(*key, "block", "part").agg(F.collect_list(entry).alias("others"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, others = (batch[c].slice(i, 1).flatten() for c in ("own", "others"))
                host, guest = near_words(own.field("word").to_pylist(), others.field("word").to_pylist())
                own, others = own.take(pa.array(host)), others.take(pa.array(guest))
                for one, two in ((own, others), (others, own)):
                    yield pa.RecordBatch.from_arrays([one.field("word"), two.field("word"), two.field("n")], ["word", "near", "near_n"])

    return hosts.join(guests, [*key, "block"]).select("own", "others").mapInArrow(search, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """Return word and ``root``, the end of the chain of forms, for every word that has a ``form``.

    A form is at least twice as frequent as its word, so chains are short; each round doubles the
    part of them that is known.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        reached = step.drop("moved")
        if step.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, times: float = 2) -> DataFrame:
    """Return every word with its form, root and counts.

    ``form`` is the most frequent near word, the first in code-point order among equals, if it occurs
    at least ``times`` as often as the word; else null. ``root`` is where forms lead in the end.
    ``n_near`` counts near words, and ``form_n`` is how often the form occurs.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its word, or forms could lead in circles")
    words = stored(word_counts(docs, least_letters, least_count), "words")
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left")
    stands = -F.col("best.less") >= times * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(stands, F.col("best.near")).alias("form"), F.when(stands, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = with_roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
