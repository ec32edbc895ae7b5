"""Near-duplicate groups against comparing all pairs of texts."""

from __future__ import annotations

import random
import re

from planwatch.llm import near_duplicates
from planwatch.llm.near_duplicates import near_duplicate_groups


def groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    above = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if above[i] != above[j] and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    above[i] = above[j] = min(above[i], above[j])
                    changed = True
    return sets, above


def edited(words, draw, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(10**9)}"
    return " ".join(words)


def test_groups_equal_comparing_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    draw = random.Random(3)
    texts = [None, "", "  \n", "one two", "One  TWO", "one two three", "é ê", "é ê"]
    for size in (6, 40, 200):
        base = [f"word{draw.randrange(1000)}" for _ in range(size)]
        texts += [edited(base, draw, draw.randrange(0, max(2, size // 12))) for _ in range(60)]
    draw.shuffle(texts)
    rows = near_duplicate_groups(documents(texts, component_id="x", kept=1, band=7)).collect()
    sets, above = groups(texts)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(s), a, i == a) for i, (s, a) in enumerate(zip(sets, above, strict=True))]


def test_texts_that_only_share_a_template_are_not_compared(documents, monkeypatch):
    draw = random.Random(4)
    template = [f"word{draw.randrange(1000)}" for _ in range(80)]
    filled = lambda: template + [f"own{draw.randrange(10**9)}" for _ in range(40)]
    compared = []
    choose = near_duplicates._covered_elsewhere
    monkeypatch.setattr(near_duplicates, "_covered_elsewhere", lambda *a: compared.append(choose(*a)) or compared[-1])
    for size in (60, 120):
        texts = [" ".join(filled()) for _ in range(size)]
        rows = near_duplicate_groups(documents(texts)).collect()
        assert {r.component_id for r in rows} == set(range(size)) and compared.pop().count() == 0
    # Some have near copies, which stay linked.
    texts += [edited(t.split(), draw, k % 6) for k, t in enumerate(texts[::4])]
    draw.shuffle(texts)
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(documents(texts)).collect()} == dict(enumerate(groups(texts)[1]))


def test_repeated_rows_rows_without_id_and_empty_tables(documents):
    docs = documents(["a b c d e f g", "a b c d e f g"])
    rows = near_duplicate_groups(docs.union(docs).union(docs.selectExpr("NULL", "text", "lang", "source", "n_chars"))).collect()
    assert len(rows) == 6 and {r.component_id for r in rows} == {0}
    assert near_duplicate_groups(docs.limit(0)).count() == 0
