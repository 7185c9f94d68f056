"""Answers and groups of questions, against rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from runlens.operators import answers
from runlens.operators.components import smallest_reachable


def test_requests_end_as_their_rounds_say(spark):
    # Requests and replies made up for the test: (finish reasons and texts in order, expected outcome, rounds).
    long = [("tool_calls", None)] * 6
    cases = [
        ([("tool_calls", None), ("stop", "yes"), ("stop", "later")], "answered", 2),
        ([(None, None), ("end_turn", "ja")], "answered", 2),
        ([("stop", None)], "empty", 1),
        ([("length", "half of"), ("stop", "whole")], "cut_short", 1),
        ([*long, ("stop", "too late")], "unfinished", 6),
        ([("tool_calls", "let me see")], "unfinished", 1),
        ([], "no_reply", 0),
    ]
    rounds = [(100 * i + n, i, n, reason, text) for i, (replies, _, _) in enumerate(cases) for n, (reason, text) in enumerate(replies, 1)]
    calls = [(1, "ok"), (1, None), (1, "error"), (3, "error"), (405, "rejected"), (407, "ok"), (None, "ok")]
    log = [(i, [("user", f"question {i}")]) for i in range(len(cases))] + [(99, [("system", "be kind")])]
    found = answers.logged_answers(
        spark.createDataFrame(log + log[:2], "request_id long, messages array<struct<role string, content string>>"),
        spark.createDataFrame(rounds + rounds[:3], "round_id long, request_id long, round int, finish_reason string, content string"),
        spark.createDataFrame(calls, "round_id long, status string"),
    ).collect()
    by_id = {r.request_id: r for r in found}
    assert len(found) == len(cases) + 1 and by_id[99].outcome == "no_question"
    assert [(by_id[i].outcome, by_id[i].rounds) for i in range(len(cases))] == [(outcome, n) for _, outcome, n in cases]
    assert [by_id[i].answer for i in range(4)] == ["yes", "ja", None, None]
    assert {i: (r.tool_calls, r.failed_calls) for i, r in by_id.items() if r.tool_calls} == {0: (3, 2), 4: (1, 1)}


@pytest.mark.parametrize("most_terms", [5, 15])
def test_alike_questions_are_linked_whatever_their_length(spark, most_terms):
    draw, sets = random.Random(7), set()
    while len(sets) < 400:
        base = [f"w{i}" for i in range(draw.choice([1, 3, 4, 5, 9, 10, 14, 15, 16, 20, 24]))]
        kept = [w for w in base if draw.random() > 0.08]
        sets.add(tuple(sorted(kept + [f"x{draw.randrange(40)}" for _ in range(draw.randrange(3))])))
    sets = sorted({tuple(sorted(set(s))) for s in sets if s})
    links = answers.alike_links(spark.createDataFrame(list(enumerate(sets)), "id long, terms array<string>"), most_terms)
    alike = lambda a, b: 5 * len(set(a) & set(b)) >= 4 * len(set(a) | set(b))
    assert all(alike(sets[r.a], sets[r.b]) for r in links.collect())
    want = list(range(len(sets)))
    for _ in sets:
        new = [min(want[j] for j, b in enumerate(sets) if alike(a, b)) for a in sets]
        if new == want:
            break
        want = new
    found = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert [found.get(i, i) for i in range(len(sets))] == want


def test_questions_in_other_words(spark):
    # Questions made up for the test.
    texts = ["Why did load fail last night?", "last NIGHT: why, why did load fail", "Who owns it?", "...", None]
    log = spark.createDataFrame([(i, dt.datetime(2025, 1, 1 + i)) for i in range(5)], "request_id long, timestamp timestamp_ntz")
    asked = spark.createDataFrame([(i, t, "answered" if i else "empty") for i, t in enumerate(texts)], "request_id long, question string, outcome string")
    found = sorted(map(tuple, answers.frequent_questions(log, asked).collect()))
    assert found == [(0, texts[0], 2, 1, dt.datetime(2025, 1, 2)), (2, texts[2], 1, 0, dt.datetime(2025, 1, 3))]
    assert answers.frequent_questions(log, asked.where("false")).count() == 0
