"""Exact top-k search against sorting all scores."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from planwatch.llm import top_k
from planwatch.llm.top_k import exact_top_k, quantize

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def best(rows, k):
    usable = {}
    for number, vector, _ in rows:
        if number is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[number] = [math.floor(64 * x) for x in vector]
    out = []
    for q in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
        out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("count", [0, 1, 7, 400])
def test_equals_sorting_with_ties_and_unusable_vectors(spark, monkeypatch, count):
    monkeypatch.setattr(top_k, "CANDIDATES", 64)
    draw = random.Random(count)
    rows = [(i, [draw.choice([-0.75, 0.25, 0.5, 1.5]) for _ in range(4)], "x") for i in range(count)]
    rows = [(i, [0.5] * 4 if i % 3 == 0 else v, s) for i, v, s in rows]                 # many equal vectors
    rows += [(1000, None, "x"), (1005, [0.5, None, 1.0, 1.0], "x"), (1010, [0.5, math.nan, 1.0, 1.0], "x"),
             (1015, [math.inf] * 4, "x"), (None, [1.0] * 4, "x")] if count else []
    found = exact_top_k(quantize(spark.createDataFrame(rows, SCHEMA)), F.col("vec_id") % 5 == 0, k=6)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best(rows, 6)
