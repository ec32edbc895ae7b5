"""Removal of lines that several documents share, against a plain dictionary of lines."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from planwatch.llm import repeated_lines
from planwatch.llm.repeated_lines import remove_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def kept_lines(texts):
    first = {}
    for number, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), number)
    return [[line for line in (text or "").split("\n") if len(key(line)) < 10 or first[key(line)] == number]
            for number, text in enumerate(texts)]


def made_up_texts(count):
    draw = random.Random(9)
    common = [f"a line that many share {i}" for i in range(20)] + ["short", "ÄÖÜ äöü ß", "ÄÖÜ äöü ßß", "  wide spaces"]
    texts = [None, "", "\n", "menu of the site", " MENU of the site\t", " menu of the site", "menu of the site\n\nmenu of the site"]
    for i in range(count):
        lines = [draw.choice(common) if draw.random() < 0.4 else f"line {draw.random()} of text {i}" for _ in range(draw.randrange(1, 12))]
        texts.append("\n".join(draw.choice((line, line.upper(), f"  {line}\r")) for line in lines))
    return texts


def test_equals_a_dictionary_of_all_lines(documents):
    texts = made_up_texts(300)
    rows = remove_repeated_lines(documents(texts, n_dropped="x", line=1, document="y").repartition(5)).collect()
    expected = kept_lines(texts)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == {
        i: ("\n".join(kept), (t or "").count("\n") + 1, (t or "").count("\n") + 1 - len(kept))
        for i, (t, kept) in enumerate(zip(texts, expected, strict=True))}
    assert {(r.line, r.document) for r in rows} == {(1, "y")}


def test_full_filters_only_cost_more_shuffling(documents, monkeypatch):
    monkeypatch.setattr(repeated_lines, "LEAST_CELLS", repeated_lines.PART)
    monkeypatch.setattr(repeated_lines, "MOST_CELLS", repeated_lines.PART)
    monkeypatch.setattr(repeated_lines, "GATHERED", 50)
    texts = made_up_texts(100) + [f"{i} and some more words\n" * 2 for i in range(20_000)]
    rows = remove_repeated_lines(documents(texts)).where("doc_id < 107").collect()
    assert {r.doc_id: r.text for r in rows} == {i: "\n".join(k) for i, k in enumerate(kept_lines(texts)[:107])}


def test_filters_part_single_lines_from_repeated_ones(documents):
    docs = documents([f"line number {i}\nthe line of every text" for i in range(2000)]).withColumn("version", F.lit(0).cast("long"))
    cells = 1 << 20
    suspects = repeated_lines._suspects(docs, repeated_lines._twice_seen(docs, cells))
    assert 2000 <= suspects.count() < 2020


def test_repeated_rows_rows_without_id_and_empty_tables(documents):
    docs = documents(["first of all lines\nown line of one", "first of all lines\nonly in text two"])
    nameless = documents(["first of all lines\nnameless line", "nameless line"]).withColumn("doc_id", F.lit(None).cast("long"))
    changed = documents(["another text of id 0\nonly in text two"])
    rows = remove_repeated_lines(docs.union(docs).union(nameless).union(changed)).select("doc_id", "text").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        *[(0, "first of all lines\nown line of one")] * 2, (0, "another text of id 0\nonly in text two"),
        *[(1, "")] * 2, (None, "nameless line"), (None, "nameless line")], key=str)
    assert remove_repeated_lines(docs.limit(0)).count() == 0
