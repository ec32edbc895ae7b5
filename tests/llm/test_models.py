"""The language model and both classifiers: probabilities, held-out accuracy, odd and missing rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from planwatch.llm import language_model
from planwatch.llm.language_model import ContextTrie, context_codes, longest_codes, score_texts, word_bytes
from planwatch.llm.quality import describe_texts, score_quality, train_quality
from planwatch.llm.toxicity import score_toxicity, train_toxicity


def prose(draw, words=60):
    return " ".join(draw.choice(["the", "river", "stone", "walks", "under", "green"]) + draw.choice(["", "s", "ing"]) for _ in range(words)) + "."


def test_chances_of_all_next_bytes_sum_to_one():
    data, first, place = word_bytes(pa.array(["the", "then", "that", "a", ""]))
    codes = [np.unique(context_codes(data, place, k)[1], return_counts=True) for k in range(5)]
    trie = ContextTrie.build(*(np.concatenate(c) for c in zip(*codes, strict=True)))
    for before in (b"", b"th", b"tha", b"q"):
        rows = np.array([[10, *before, c] for c in range(256)], dtype=np.uint64)
        codes = longest_codes(rows.ravel(), np.tile(np.arange(rows.shape[1]), 256))
        chances = 10 ** trie.score(codes).reshape(256, -1)[:, -1]
        assert abs(chances.sum() - 1) < 1e-9


def test_language_model_counts_and_prefers_known_text(documents):
    draw = random.Random(1)
    texts = [prose(draw) for _ in range(60)] + [None, "", "The RIVER", "zqxj wvkq"]
    docs = documents(texts, score="x").withColumn("trains", F.col("doc_id") < 50)
    rows = {r.doc_id: r for r in score_texts(docs, keep=["doc_id"]).collect()}
    tokens = lambda t: [*(t or "").lower().encode().split(), b""]
    counts = Counter(w for t in texts[:50] for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, t in enumerate(texts):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens(t))
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
    assert rows[60].score == rows[61].score > rows[62].score > rows[63].score


def test_the_order_of_words_counts(documents):
    draw = random.Random(3)
    fluent = [" ".join(["the river runs under green stone"] * draw.randint(3, 9)) for _ in range(40)]
    docs = documents([*fluent, "the river runs  under\ngreen stone", "stone the green runs river under"]).withColumn("trains", F.col("doc_id") < 40)
    scores = {r.doc_id: r.score for r in score_texts(docs, keep=["doc_id"]).collect()}
    assert scores[40] > scores[41] + 3


def test_scores_are_the_same_without_broadcast_rows(documents, monkeypatch):
    draw = random.Random(2)
    docs = documents([prose(draw, 5 + i) for i in range(30)] + [None, "", "zq" * 500]).withColumn("trains", F.col("doc_id") % 3 > 0)
    scores = lambda: [r.score for r in score_texts(docs, keep=["doc_id"]).orderBy("doc_id").collect()]
    usual = scores()
    monkeypatch.setattr(language_model, "FREQUENT_CODES", 9)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 0)
    assert np.allclose(scores(), usual, rtol=1e-12)
    assert score_texts(docs.limit(0)).count() == 0


def test_labels_of_absent_documents_take_no_place_in_training(spark, documents):
    draw = random.Random(5)
    docs = documents([prose(draw) + (" you nasty troll" if i % 2 else "") for i in range(400)]).where("doc_id >= 300")     # made up for this test
    labels = spark.range(400).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    model = train_toxicity(docs, labels, most=100)
    assert model.any() and np.array_equal(model, train_toxicity(docs, labels.where("doc_id >= 300"), most=100))


def test_classifiers_on_held_out_texts(spark, documents):
    draw = random.Random(4)
    toxic = [i % 4 == 0 for i in range(600)]
    poor = [i % 5 == 0 for i in range(600)]
    texts = []
    for bad, junk in zip(toxic, poor, strict=True):
        text = prose(draw) + (" you nasty troll" if bad else "")          # the insult is made up for this test
        texts.append(text.upper().replace(" ", "!! ") if junk else text)
    docs = documents([*texts, None, ""], predicted="x", statistics=1)
    labels = spark.createDataFrame([(i, int(not p), int(t)) for i, (t, p) in enumerate(zip(toxic, poor, strict=True)) if i < 400] + [(None, 1, 1), (1, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels), keep=["doc_id"]).collect()}
    assert np.mean([found[i].predicted == toxic[i] for i in range(400, 600)]) > 0.97
    described = describe_texts(docs, ["doc_id"])
    good = {r.doc_id: r for r in score_quality(described, train_quality(described, labels)).collect()}
    assert np.mean([good[i].predicted != poor[i] for i in range(400, 600)]) > 0.97
    assert all(0 <= r[i].score <= 1 for r in (found, good) for i in (600, 601))
    none = labels.limit(0)
    assert {r.score for r in score_toxicity(docs, train_toxicity(docs, none)).collect()} == {0.5}
    assert {r.score for r in score_quality(described, train_quality(described, none)).collect()} == {0.5}
