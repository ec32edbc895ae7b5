"""Text measures of the quality rules against a plain count, and thresholds that adapt."""

from __future__ import annotations

import random
import re

from planwatch.llm.quality_rules import apply_quality_rules


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_a_plain_count(documents):
    draw = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b c d e", "a b c d e a b c d e", "x x x x x x x", " a\n a\n\na\n a", "é🎉 #é <🎉> b\x0bc\x1cd",
             "a b c d e f\na b c d e f\r\na b c d e f"]
    texts += [draw.choice(["", "\n"]) + "".join(draw.choice(["a", "b", "ab", "#"]) + draw.choice([" ", " ", "\n", "  "]) for _ in range(draw.randrange(60)))
              for _ in range(150)]
    rows = apply_quality_rules(documents(texts, n_words="x", words_=3)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: measures(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_texts_unlike_the_others_of_their_source_are_dropped(documents):
    draw = random.Random(1)
    prose = [" ".join(f"w{draw.randrange(10**4)}" for _ in range(50)) for _ in range(600)]
    marked = [" ".join(f"w{draw.randrange(10**4)}%%%" for _ in range(50)) for _ in range(5)]
    kept = {r.doc_id for r in apply_quality_rules(documents(prose + marked)).collect() if r.kept}
    assert kept == set(range(600))
    assert apply_quality_rules(documents(prose).limit(0)).count() == 0


def test_each_measure_can_drop_a_text_that_passes_the_fixed_rules(documents):
    draw = random.Random(2)
    new = lambda n, letters=5: [f"w{draw.randrange(10**letters)}" for _ in range(n)]
    lines = lambda: [" ".join(new(6)) for _ in range(6)]
    prose = ["\n".join(lines()) for _ in range(300)]
    phrase = new(5)
    short = new(8) * 3
    draw.shuffle(short)
    odd = {"word_length": " ".join(new(40, 40)), "symbols_per_word": " ".join(w + "%" for w in new(40)),
           "duplicate_lines": "\n".join(short + lines()), "repeated_words": " ".join([*new(21), *phrase, *new(21), *phrase])}
    rows = {r.doc_id: r for r in apply_quality_rules(documents([*prose, *odd.values()])).collect()}
    assert all(rows[i].kept for i in range(300))
    assert {m: (rows[i].base_failed, rows[i].kept) for i, m in enumerate(odd, 300)} == dict.fromkeys(odd, (False, False))


def test_small_groups_follow_their_own_range_if_asked(documents):
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randrange(10**4)}{'%' * (i % 2)}" for _ in range(50)) for i in range(90)]
    texts += [" ".join(f"w{draw.randrange(10**4)}" for _ in range(50)) for _ in range(400)]
    table = documents(texts).selectExpr("doc_id", "text", "'en' lang", "IF(doc_id < 90 AND doc_id % 2 = 1, 'marked', 'plain') source")
    dropped = lambda **kw: {r.doc_id for r in apply_quality_rules(table, **kw).where("NOT kept").collect()}
    assert dropped() == set(range(1, 90, 2)) and dropped(least_texts=10) == set()
