"""Periodic runs of texts against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

from planwatch.llm.periodic_runs import find_periodic_runs
from planwatch.llm.queries import summarize_runs


def runs_by_trying(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Random words of small vocabularies, with loops of several lengths put in."""
    draw = random.Random(4)
    texts = []
    for _ in range(400):
        words = [f"w{draw.randrange(draw.choice((1, 2, 3, 30)) or 1)}" for _ in range(draw.randrange(80))]
        for _ in range(draw.randrange(3)):
            if len(words) > 10:
                start, period = draw.randrange(len(words) - 9), draw.randrange(1, 9)
                for i in range(start + period, min(len(words), start + draw.randrange(60))):
                    words[i] = words[i - period]
        texts.append(" ".join(words))
    return texts


def test_runs_and_collapsed_texts_equal_trying_every_period(documents):
    texts = [None, "", " \n", "a", "A a " * 4, "no no no no no no", "é é " * 7, "x y z " * 3000 + "end",
             "\n".join(["a b c d e"] * 9), *made_up_texts()]
    rows = find_periodic_runs(documents(texts, runs="x", period=3)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (row.text or "").encode().split()          # splits at ASCII white space only
        runs = runs_by_trying(words) if len(words) < 1000 else [(0, 9000, 3)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs, row.text
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.period == 3


def test_summary_names_the_run_with_most_periods(documents):
    texts = ["a b a b a b a b a", "z z z z z z end a b a b a b a b", "nothing here", None]
    rows = {r.doc_id: r for r in summarize_runs(documents(texts)).collect()}
    assert tuple(rows[0])[1:6] == (1, 0, 9, 2, 4500)
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert rows[1].runs_sha256 == hashlib.sha256(b"0,6,1\n7,8,2\n").hexdigest()
    assert rows[1].collapsed_sha256 == hashlib.sha256(b"z end a b").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[3])[1:] == (0, None, None, None, None, empty, empty)


def test_empty_table(documents):
    assert summarize_runs(documents(["a"]).limit(0)).count() == 0
