"""Document operators against plain versions of what they compute, on small made-up texts.

All texts, passwords and keys here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter, defaultdict
from string import ascii_letters, ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.llm import byte_bpe, matrix_packing, near_duplicates, pseudo_likelihood, repeats, secrets, slack_packing, tokens, toxicity
from runlens.llm.pieces import token_pieces

SCHEMA = "doc_id long, text string, spans string, n_chars long"
WORDS = ["river", "stone", "été", "lamp", "over", "green", "日本", "seven", "cloud", "it's"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 300), prose(2, 120)
    texts = [base, base, base.replace("stone", "wall", 2), prose(3, 40) + passage, passage + prose(4, 30), "a" * 1500, "", None, "  \n\t ", "one two", "one two", prose(5, 6000)]
    found = [(i, t, "x", len(t or "")) for i, t in enumerate(texts)]
    return [*found, found[3], (None, base, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, rows, empty):
    known = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in known}
    for _ in known:
        for a, one in known.items():
            for b, two in known.items():
                if one and two and 100 * len(one & two) >= 85 * len(one | two):
                    component[a] = component[b] = min(component[a], component[b])
    for block_rows in (1, 256):
        found = near_duplicates.near_duplicates(docs, block_rows=block_rows).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r.component_id == component.get(r.doc_id)
            assert r.doc_id is None or r.n_shingles == len(known[r.doc_id])
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, *component.values()}


def test_near_copies_at_80_percent_are_dropped(spark):
    words = [f"word{i}" for i in range(104)]
    edited = [*words[:30], "other", *words[31:70], "other", *words[71:]]  # 90 of 110 shingles are shared
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(df).collect()] == [1]


def test_repeated_rows_leave_one_document(spark):
    one, two, three = prose(11, 80), prose(12, 80), prose(13, 80)
    rows = [(1, one), (1, one), (1, two), (None, one), (None, three), (None, three), (2, None), (2, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, near_duplicates.drop_near_duplicates(df).collect()))
    assert found == Counter([(1, one), (1, two), (None, one), (None, three), (2, None)])
    found = Counter(map(tuple, near_duplicates.drop_near_duplicates(df, across=True).collect()))
    assert found == Counter([(1, one), (1, two), (None, three), (2, None)])


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        yield int(gone.sum()), int((np.diff(np.concatenate([[0], gone])) == 1).sum()), np.frombuffer(d, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("most_segments", [0, 8_000])
def test_repeats(docs, rows, empty, most_segments):
    want = Counter((r[0], *x) for r, x in zip(rows, without_repeats([r[1] for r in rows], 400)))
    found = repeats.cut_repeats(docs, most_segments=most_segments)
    assert Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == want
    assert repeats.cut_repeats(empty).count() == 0
    assert repeats.drop_repeats(docs).columns == docs.columns


def test_repeated_passages_of_51_short_words_are_cut(spark):
    draw = random.Random(8)
    some = lambda n: " ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(n))
    passage, short = some(51), some(50)
    texts = [f"{some(40)}. {passage} .{some(9)}", f"{some(70)}. {passage} .", f"{some(30)}. {short} .{some(30)}", f"{short} .{some(20)}", None, ""]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text for r in repeats.drop_repeats(df).collect()}
    assert found == {i: t and t.replace(passage, "") for i, t in enumerate(texts)}
    folder = tempfile.mkdtemp(prefix="runlens-repeats-")
    df.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_passage_bytes) for r in repeats.repeat_report(spark, folder).collect()}
    assert found == {i: (len(t or ""), 0, len(passage) * (passage in (t or ""))) for i, t in enumerate(texts)}


def test_cleaning_keeps_any_columns(spark):
    """The key is made up for this test."""
    text, names = prose(21, 150), ["text", "kept", "n_removed", "n_spans", "document", "spans"]
    df = spark.createDataFrame([(text + " a", 1, "x", None, 2, "y"), (text + " b AKIA" + "Q7" * 9, 1, "x", None, 2, "y"), (None, None, None, None, None, None)], "text string, kept int, n_removed string, n_spans int, document long, spans string")
    clean = secrets.redact_secrets(repeats.drop_repeats(df))
    assert clean.columns == names
    assert Counter(map(tuple, clean.collect())) == Counter([("a", 1, "x", None, 2, "y"), ("b [secret]", 1, "x", None, 2, "y"), (None,) * 6])


def test_merged_transforms_find_repeats_across_shards():
    draw = np.random.default_rng(0)
    strings = [np.array(x, np.uint16) for x in {tuple(draw.integers(1, 4, draw.integers(5, 12))) for _ in range(40)}]
    count = Counter(tuple(s[i : i + 5]) for s in strings for i in range(len(s) - 4))
    for per_shard in (1, 7, 100):
        for string, found in zip(strings, repeats.repeated_positions(strings, 5, per_shard)):
            inside = found[found <= len(string) - 5]
            assert inside.tolist() == [i for i in range(len(string) - 4) if count[tuple(string[i : i + 5])] > 1]


def test_secrets(spark, empty):
    key, digest = "AKIA" + "Q7" * 9, hashlib.sha1(b"x").hexdigest()
    loose = "xK9qZ2vLw8RtYp3NfHs7Bd"
    text = f"é Password: 'hunter2-x' api_key=abc {key} {digest} then {loose} end 2024-01-02-2024-01-02-03"
    kinds = secrets.find_secrets(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in kinds[0].spans] == [
        ("assign", "Password: 'hunter2-x"), ("access", key), ("hex", digest), ("random", loose)
    ]
    assert kinds[1].spans == [] and secrets.find_secrets(empty).count() == 0
    clean = secrets.redact_secrets(spark.createDataFrame([(1, text, 0)], "doc_id long, text string, n_chars long")).first()
    assert clean.text == "é [secret]' api_key=abc [secret] [secret] then [secret] end 2024-01-02-2024-01-02-03" and clean.n_chars == len(clean.text)


def test_random_letters_are_secrets():
    """All strings are drawn at random or invented for this test."""
    draw, tokens_of = random.Random(6), tokens.encoding(tokens.vocabulary_path("byte_bpe_50k.tiktoken")).encode_ordinary
    for letters in (ascii_lowercase, ascii_uppercase, ascii_letters):
        drawn = ["".join(draw.choices(letters, k=32)) for _ in range(200)]
        assert sum(secrets.secret_spans(x, tokens_of, 2.0) == [(0, 3, 32)] for x in drawn) > 180
        assert secrets.secret_spans(f"settings/of/every/other/service/{drawn[0]}", tokens_of, 2.0)
    beside = [f"{drawn[0]}/{hashlib.md5(b'x').hexdigest()}", f"{hashlib.md5(b'y').hexdigest()}+{drawn[1]}", f"password={drawn[2]} {drawn[3]}"]
    for text, random_part in zip(beside, (drawn[0], drawn[1], drawn[3])):
        assert any(kind == 3 and random_part in text[a:b] for a, kind, b in secrets.secret_spans(text, tokens_of, 2.0))
    for known in ("internationalization", "path/to/some/longer_file-name", "2024-01-02-2024-01-02", "----------x----------", "a-b-c-d-e-f-g-h-i-j-k-l",
                  "01234567-89ab-cdef-0123-456789abcdef", "00112233445566778899"):
        assert not secrets.secret_spans(known, tokens_of, 2.0)


def test_toxicity_on_held_out_texts(spark, empty):
    texts = [(i, prose(i, 60) + (" you idiot and stupid clown" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(400)]
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    chain = toxicity.train_toxicity(df.select("doc_id", "text"), df.where("doc_id < 200").select("doc_id", "toxic"))
    found = {r.doc_id: r.toxic > 0.5 for r in toxicity.score_toxicity(df, chain).where("doc_id >= 200").collect()}
    assert found == {i: bool(t) for i, _, t in texts if i >= 200}
    nothing = toxicity.train_toxicity(df, df.where("false").select("doc_id", "toxic"))
    assert {r.toxic for r in toxicity.score_toxicity(df, nothing).collect()} == {0.0}
    assert toxicity.score_toxicity(empty, chain).count() == 0


def test_toxicity_in_every_language(spark):
    """The languages and their bad words, which share a beginning, are made up for this test."""
    draw, ends = random.Random(5), ["a", "er", "ing", "ost", "ura", "ek"]
    marks = ["bomente", "réeuxl", "achlich"]

    def text(i: int) -> str:
        words = [draw.choice("kptm") + draw.choice("aeou") + draw.choice("lnrs") + draw.choice(ends) + str(i % 3) for _ in range(60)]
        bad = [marks[i % 3] + e for e in draw.sample(ends, 3)] if i % 5 == 0 else [marks[i % 3] + "ost"] * (i % 7 == 0)
        return " ".join(words + bad)

    df = spark.createDataFrame([(i, text(i), int(i % 5 == 0)) for i in range(900)], "doc_id long, text string, toxic int")
    chain = toxicity.train_toxicity(df.select("doc_id", "text"), df.where("doc_id < 450").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df, chain).where("doc_id >= 450").collect()
    for language in range(3):
        own = [(r.toxic >= 0.5, r.doc_id % 5 == 0) for r in found if r.doc_id % 3 == language]
        assert sum(a and b for a, b in own) >= 0.8 * sum(b for _, b in own) and sum(a and not b for a, b in own) <= 0.05 * len(own)


def test_byte_bpe(docs, rows, empty):
    path = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken")
    expected = Counter((r[0], tuple(tokens.encoding(path).encode_ordinary(r[1] or "")), (r[1] or "").encode()) for r in rows)
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.data)) for r in found) == expected
    assert byte_bpe.encode(empty, path).count() == 0


def test_prefixes_follow_appends_and_edits():
    path, draw = tokens.vocabulary_path("byte_bpe_multi_50k.tiktoken"), random.Random(1)
    vocabulary, whole = byte_bpe.loaded(path).vocabulary, tokens.encoding(path)._encode_single_piece
    for _ in range(300):
        data = "".join(draw.choice("abcdeèn the0189あ") for _ in range(60)).encode()
        prefixes = byte_bpe.Prefixes(vocabulary, data[:7])
        prefixes.append(data[7:])
        assert prefixes.ids() == whole(data)
        start = draw.randint(0, 40)
        prefixes.replace(start, start + 3, b"the")
        assert prefixes.ids() == whole(data[:start] + b"the" + data[start + 3 :])


def test_slack_packing_is_whole_and_gapless(docs, rows, empty):
    found = slack_packing.packed_documents(docs).collect()
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= 2048
    assert len(sequences) == -(-sum(r.length for r in found) // 2048)
    assert slack_packing.packed_documents(empty).count() == 0


def test_fullest_fills_as_well_as_any_combination():
    assert slack_packing.fullest(10, {7: 1, 6: 1, 4: 1}) == {6: 1, 4: 1}
    assert slack_packing.fullest(10, {9: 1, 3: 2}) == {9: 1}
    assert slack_packing.fullest(5, {6: 3}) == {}


def test_matrices_give_the_documents_back(docs, rows, empty):
    encode, pieces = tokens.encoding(tokens.vocabulary_path("byte_bpe_50k.tiktoken")).encode_ordinary, Counter()
    for m in matrix_packing.packed_matrices(docs, size=256, shard_rows=4).collect():
        ids, positions, at = np.frombuffer(m.ids, np.uint16), np.frombuffer(m.positions, np.uint16), 0
        assert len(ids) == 256 * m.n_rows == m.segment_ends[-1]
        for end, doc, piece, start in zip(m.segment_ends, m.doc_ids, m.pieces, m.starts):
            assert positions[at:end].tolist() == list(range(end - at)) and at // 256 == (end - 1) // 256
            if piece is not None:
                pieces[doc, start, tuple(ids[at:end].tolist())] += 1
            at = end
    want = Counter()
    for r in token_pieces(docs, 256).collect():
        text = {x[0]: x[1] for x in rows}[r.doc_id]
        want[r.doc_id, r.start, tuple([*encode(text or ""), 0][r.start : r.start + r.length])] += 1
    assert pieces == want and matrix_packing.packed_matrices(empty).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert matrix_packing.best_fit(np.array([6, 7, 3, 4, 10]), 10) == [[4], [1, 2], [0, 3]]


def test_pseudo_likelihood_tells_order_from_noise(spark, docs, rows, empty):
    draw = random.Random(2)
    texts = [(i, " ".join(["red fox runs home"] * 20)) for i in range(50)]
    shuffled = "red fox runs home".split() * 20
    draw.shuffle(shuffled)
    df = spark.createDataFrame([*texts, (99, " ".join(shuffled))], "doc_id long, text string")
    score = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(df).collect()}
    assert score[99] < score[0] - 1
    found = pseudo_likelihood.score_documents(docs).collect()
    assert len(found) == len(rows) and all((r.mean_log_likelihood is None) == (r.n_tokens == 0) for r in found)
    assert pseudo_likelihood.score_documents(empty).count() == 0


def test_random_letters_lower_the_pseudo_likelihood_of_rare_words(spark):
    """The garbled text is made up for this test."""
    draw = random.Random(4)
    words = [a + b for a in "under over out back fore side water fire hand foot sun moon".split() for b in "line way side land fall work light mark stone house ward man".split()]
    texts = [draw.choices(words, k=80) for _ in range(60)]
    garbled = ["".join(draw.choices(ascii_lowercase, k=len(w))) for w in texts[0]]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*texts, garbled])], "doc_id long, text string")
    score = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(df).collect()}
    assert score[60] < 1.5 * score[0] < 0
