"""Which pairs of a bucket are compared letter by letter."""

from __future__ import annotations

import random

import numpy as np

from runlens.operators.near_duplicates import BITS, alike, candidates, shingles, sketches


def test_templates_give_no_candidates(spark):
    """Texts made up from one template share buckets, but only near copies are candidates; none of these is lost."""
    draw, words = random.Random(3), [f"word{i}" for i in range(200)]
    template = [draw.choice(words) for _ in range(80)]
    texts = [" ".join(w if draw.random() < 0.85 else draw.choice(words) for w in template) for _ in range(120)]
    texts += [t[:300] + "x" + t[300:] for t in texts[:20]]
    sets = [shingles(t) for t in texts]
    index = {(i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for j in range(len(texts)) for i in range(j)}
    df = spark.createDataFrame([(i.to_bytes(2, "big"), t) for i, t in enumerate(texts)], "id binary, text string")
    sketched = sketches(df).cache()
    found = {(int.from_bytes(r.a, "big"), int.from_bytes(r.b, "big")) for r in candidates(sketched, 0.8).collect()}
    near = {pair for pair, value in index.items() if value >= 0.8}
    buckets = {r.id: set(r.buckets) for r in sketched.collect()}
    share = sum(bool(buckets[i.to_bytes(2, "big")] & buckets[j.to_bytes(2, "big")]) for i, j in index)
    assert len(near) >= 20 and near <= found
    assert len(found) < share / 4


def test_alike_keeps_every_near_pair():
    rng = np.random.default_rng(1)
    sets = [set(rng.integers(0, 400, rng.integers(1, 300)).tolist()) for _ in range(60)]
    bits = np.zeros((60, BITS), bool)
    for own, s in zip(bits, sets):
        own[[x * 37 % 211 for x in s]] = True
    bucket = np.sort(rng.integers(0, 4, 60))
    found = {(i, j) for a, b in alike(bucket, np.array([len(s) for s in sets]), np.packbits(bits, axis=1).view(np.uint64), 0.3) for i, j in zip(a, b)}
    near = {(i, j) for j in range(60) for i in range(j) if bucket[i] == bucket[j] and len(sets[i] & sets[j]) >= 0.3 * len(sets[i] | sets[j])}
    assert near and near <= found
