"""Shards, whitening and spelling variants against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import sharding, spelling_variants, whitening

DOCS = "doc_id long, text string, shard string, size int, row int"


def test_shards_are_whole_and_gapless(spark):
    texts = ["", None, "é" * 3, "x" * 100_000, *(f"text {i}" for i in range(3000))]
    rows = [(i, t, "x", None, 1) for i, t in enumerate(texts)] + [(7, texts[7], None, None, None)] * 500 + [(None, t, "y", 0, 0) for t in ("a", "a", None)]
    docs, tree = spark.createDataFrame(rows, DOCS).repartition(5), sharding.regular_tree(12)
    found = sharding.placed_documents(docs, tree, sharding.with_new_region(tree, 12)).collect()
    want = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 12)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and set(slots) == set(range(12))
    assert all(len({r.shard for r in found if r.doc_id == i}) == 1 for i in (0, 7))
    assert sharding.placed_documents(docs.where("false"), tree, tree).count() == 0
    folder = tempfile.mkdtemp(prefix="runlens-shards-")
    sharding.write_shards(docs.drop("shard"), tree, f"{folder}/out")
    assert spark.read.parquet(f"{folder}/out").count() == len(rows) and len([x for x in os.listdir(f"{folder}/out") if x.startswith("shard=")]) == 12


def test_weights_share_keys_and_confine_their_moves():
    keys = np.random.default_rng(1).integers(0, 2**64, 200_000, dtype=np.uint64)
    tree = {0: {0: {0: 1.0, 1: 3.0}, 1: {2: 2.0}}, 1: {0: {3: 1.0, 4: 0.0}}, 2: {0: {5: 1.0}, 1: {6: 2.0}}}
    before = sharding.descend(keys, tree)
    assert np.allclose(np.bincount(before, minlength=7) / len(keys), np.array([1, 3, 2, 1, 0, 1, 2]) / 10, atol=0.005)
    heavier = {**tree, 0: {**tree[0], 1: {2: 4.0}}}
    after = sharding.descend(keys, heavier)
    moved = before != after
    assert 0.1 < moved.mean() < 0.25 and set(after[moved]) <= {0, 1, 2}  # into the region that weighs more, and nowhere else
    assert set(after[moved & (before < 3)]) == {2}  # within it, into the rack that does
    with pytest.raises(ValueError):
        sharding.shard_of(F.lit(1), {0: {0: {0: 0.0}}})


VECTORS = "vec_id long, embedding array<float>, x string, whitened int, n string"


def test_whitening(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(400, 12)) * [30, 9, 8.9, 3, 1, 1, 1, 0.5, 0.4, 0.3, 0.2, 0.1] @ np.linalg.qr(draw.normal(size=(12, 12)))[0]
    base[50:80] = base[3]
    vectors = [[float(np.float32(v)) for v in row] for row in base]
    odd = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(i, v, "a", 0, None) for i, v in enumerate(vectors)] + [(None, vectors[0], None, None, None)] + [(900 + i, v, None, 1, "b") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, VECTORS).repartition(4)
    white, shares, error, n = whitening.whitened_vectors(df)
    x = np.floor(1024 * np.array([*vectors, vectors[0]])).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert n == 401 and error < 1e-9 and np.allclose(shares, values[::-1][:8] / values.sum(), rtol=1e-10)
    found = {r.vec_id: r for r in white.collect()}
    assert set(found) == {None, *range(400)}
    for i in (0, 3, 60, 399):
        assert found[i].deviation == int(((401 * x[i] - x.sum(0)) ** 2).sum())
        assert np.allclose(np.abs(found[i].whitened), np.abs((x[i] - x.mean(0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])), atol=1e-8)
    for few in (df.where("false"), df.where("vec_id between 50 and 79"), df.where("vec_id = 1"), df.where("vec_id >= 900 and vec_id < 905")):
        assert whitening.whitened_vectors(few)[0].count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0, 0], [1e6, 3, 2.999999, 2, 1, 1e-3, 0], [4, 2, 1, 1, 1, 1, 1], [1] * 7, [8, 4, 2, 1, 0.5, 0.25, 0.125]])
def test_no_eigenvalue_is_missed(values):
    axes = np.linalg.qr(np.random.default_rng(5).normal(size=(7, 7)))[0]
    matrix = axes * values @ axes.T
    matrix = (matrix + matrix.T) / 2
    for most in (1, 3, 4, 8):
        found, vectors = whitening.main_components(matrix, most)
        assert np.allclose(found, [v for v in values if v > 0][:most], rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9) and np.allclose(matrix @ vectors, vectors * found, atol=1e-9 * max(values))


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words,plain_pairs", [(4096, 4096), (7, 0)])
def test_spelling_variants(spark, monkeypatch, block_words, plain_pairs):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(spelling_variants, "PLAIN_PAIRS", plain_pairs)
    draw, n = random.Random(3), Counter({"a" * 3000: 3, "a" * 2999: 9, "été": 9, "écoles": 40, "école": 41, "Écoles": 5, "writes": 80, "write": 20, "wrote": 9})
    for _ in range(60):
        word = "".join(draw.choices("abcdeéuq", k=draw.randint(5, 7)))
        for _ in range(5):
            n[word] = draw.randint(2, 60)
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "ü", "eb"]) + word[at + draw.randint(0, 1) :]
    words = [w.upper() if w.isascii() and draw.random() < 0.3 else w for w in n for _ in range(n[w])]
    draw.shuffle(words)
    rows = [(i, " ".join(words[i::40]) + draw.choice([" 1.", "_", ""]), "x") for i in range(40)] + [(None, None, None), (41, "", "")]
    found = {r.word: r for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, word string")).collect()}
    known = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    assert {w: r.n for w, r in found.items()} == known
    form = {}
    for word, count in known.items():
        near = sorted((-known[o], o) for o in known if abs(len(o) - len(word)) < 2 and one_letter_apart(o, word))
        form[word] = near[0][1] if near and -near[0][0] >= 2 * count else None
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(near), form[word], known.get(form[word]))
    for word in known:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
