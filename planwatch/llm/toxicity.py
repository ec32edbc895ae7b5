"""Toxicity of documents: logistic regression over hashed word n-grams and skip-grams.

Training is FTRL-proximal: every coordinate has its own learning rate, and an L1 penalty keeps
weights at exactly zero until a feature has proved itself, so the model is small enough to
broadcast. The features are made where the documents are; one task then takes those of a bounded
number of labelled documents, since each step of the training needs the one before.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import annotate
from planwatch.llm.words import IS_MARK, mix64, word_hashes, word_spans

HASH_BITS = 20
# Labelled documents that training takes at most, those with the lowest hash of their id.
TRAINING_DOCUMENTS = 16_000
PASSES = 6
ALPHA, BETA, L2 = 3.0, 1.0, 0.1

_SALTS = np.array([0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], dtype=np.uint64)


def feature_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of words, word pairs, and pairs with one word between; the text of each."""
    starts, ends, bounds = word_spans(data, offsets, IS_MARK)
    words = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    shift = np.uint64(64 - HASH_BITS)
    slots, texts = [words >> shift], [text]
    for gap, salt in ((1, _SALTS[0]), (2, _SALTS[1])):
        if len(words) > gap:
            same = text[gap:] == text[:-gap]
            pairs = mix64(words[:-gap] * salt + words[gap:] * _SALTS[2])
            slots.append(pairs[same] >> shift)
            texts.append(text[gap:][same])
    return np.concatenate(slots).astype(np.uint32), np.concatenate(texts)


def train_ftrl(examples: list[tuple[np.ndarray, float]]) -> np.ndarray:
    """Weights (with the bias last) after ``PASSES`` over examples of distinct slots and a label.

    The penalty grows slowly with the number of examples, as chance features gather evidence too.
    """
    penalty = max(1.5, 2 * (len(examples) / 1500) ** 0.3)
    z, n = np.zeros(2 ** HASH_BITS + 1), np.zeros(2 ** HASH_BITS + 1)

    def weights(at) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) <= penalty, 0.0, -(zi - np.sign(zi) * penalty) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for slots, label in examples:
            w = weights(slots)
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(w.sum())))))
            g = p - label
            before = n[slots]
            z[slots] += g - (np.sqrt(before + g * g) - np.sqrt(before)) / ALPHA * w
            n[slots] = before + g * g
    return weights(slice(None))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn from the ``text`` of labelled ``docs``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``most`` labelled documents are used. Rows without an id or a label teach nothing; with
    no usable row every weight is zero, and every score one half.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
             .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
             .join(docs.select("doc_id"), "doc_id", "left_semi")        # labels of other documents don't count
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    # The limit above bounds this side to ``most`` rows of two numbers.
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def setup():
        def compute(data, offsets):
            slots, text = feature_slots(data, offsets)
            distinct = np.unique(text.astype(np.uint64) << np.uint64(32) | slots)
            cuts = np.searchsorted(distinct, np.arange(1, len(offsets) - 1, dtype=np.uint64) << np.uint64(32))
            return [[part.tobytes() for part in np.split(distinct.astype(np.uint32), cuts)]]
        return compute

    examples = annotate(chosen, setup, "slots binary", ["doc_id", "toxic"])

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("slots", "ascending")])
        bias = np.array([2 ** HASH_BITS], dtype=np.uint32)
        found = train_ftrl([(np.concatenate((np.frombuffer(s, dtype=np.uint32), bias)), float(y)) for s, y in
                            zip(rows.column("slots").to_pylist(), rows.column("toxic").to_pylist(), strict=True)])
        at = np.flatnonzero(found)
        return pa.table({"slot": pa.array(at, pa.int64()), "weight": found[at]})

    # One group of at most ``most`` documents; at most 2**20 + 1 weights come back, nearly all zero.
    learnt = examples.withColumn("training", F.lit(0)).groupBy("training").applyInArrow(train, "slot bigint, weight double").toArrow()
    model = np.zeros(2 ** HASH_BITS + 1, dtype=np.float32)
    model[learnt.column("slot").to_numpy()] = learnt.column("weight").to_numpy()
    return model


def score_toxicity(docs: DataFrame, model: np.ndarray, threshold: float = 0.7,
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for each whole ``text``.

    A feature counts once a text, however often it occurs. An empty or null text has no feature but
    the bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)       # 4 MB

    def setup():
        weights = shared.value

        def compute(data, offsets):
            slots, text = feature_slots(data, offsets)
            used = np.flatnonzero(weights[slots])
            distinct = np.unique(text[used].astype(np.uint64) << np.uint64(32) | slots[used])
            sums = np.bincount((distinct >> np.uint64(32)).astype(np.int64),
                               weights=weights[distinct & np.uint64(0xFFFFFFFF)], minlength=len(offsets) - 1)
            scores = 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))
            return [scores, (scores >= threshold).astype(np.int32)]
        return compute

    return annotate(docs, setup, "score double, predicted int", keep)
