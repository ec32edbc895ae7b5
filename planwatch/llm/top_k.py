"""Exact top-k search by inner product, in three phases around one uniform threshold per query.

Vectors are scored in blocks. First every block reports a few of its best scores for each query;
the k-th best of these is a safe cutoff, since so many candidates reach it. Then every block
returns its entries from the cutoff on. They hold the answer, and a last ranking resolves it
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planwatch.llm.frames import materialize

CANDIDATES, QUERIES = 4096, 1024        # rows of a block


def quantize(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``components`` (floor of ``scale`` times each, as long) of usable vectors.

    Left out: null ids and vectors, and vectors with a null or non-finite component. Of rows that
    share an id the smallest vector counts.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(number, lambda x: F.floor(x * F.lit(float(scale)))).alias("components"))
            .groupBy("vec_id").agg(F.min("components").alias("components")))


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors of one width side by side: ``width``, ``{prefix}_ids`` and ``{prefix}_values``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[int, list[int]] = {}
        values: dict[int, list[list[int]]] = {}

        def block(width: int) -> pa.RecordBatch:
            packed = np.array(values.pop(width), dtype=np.int64).tobytes()
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([np.array(ids.pop(width), dtype=np.int64).tobytes()]), pa.array([packed])],
                names=["width", "ids", "values"])

        for batch in batches:
            for number, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.setdefault(len(vector), []).append(number)
                values.setdefault(len(vector), []).append(vector)
                if len(ids[len(vector)]) == rows:
                    yield block(len(vector))
        for width in list(ids):
            yield block(width)

    return vectors.mapInArrow(pack, "width int, ids binary, values binary").toDF("width", f"{prefix}_ids", f"{prefix}_values")


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates, and their integer scores (64-bit arithmetic)."""
    queries, candidates = (np.frombuffer(row[k], dtype=np.int64) for k in ("query_ids", "candidate_ids"))
    q, c = (np.frombuffer(row[k], dtype=np.int64).reshape(-1, row["width"]) for k in ("query_values", "candidate_values"))
    most = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * row["width"]
    exact = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return queries, candidates, (q.astype(exact) @ c.astype(exact).T).astype(np.int64)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``components``; candidates are all rows of the same width but the
    query's own. Equal scores go to the smaller ``vec_id``. With fewer candidates, all are returned.
    """
    stored = materialize(vectors, "vectors")
    size = stored.count()
    tasks = max(1, -(-size // CANDIDATES))
    candidates = materialize(_blocks(stored.repartition(tasks, "vec_id"), CANDIDATES, "candidate"), "candidates")
    queries = materialize(_blocks(stored.where(is_query).coalesce(max(1, tasks // 20)), QUERIES, "query")
                          .withColumn("query_block", F.monotonically_increasing_id()), "queries")
    # Each query block meets each candidate block: the stated queries against all rows.
    lanes = queries.select("width", "query_block")
    pairs = candidates.join(lanes, "width").repartition("query_block", F.xxhash64("candidate_ids")).join(queries.drop("width"), "query_block")
    few = max(2, -(-2 * k // tasks))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, others, scores = _scores(row)
                scores[ids[:, None] == others] = np.iinfo(np.int64).min
                best = np.partition(scores, -few, axis=1)[:, -few:] if scores.shape[1] > few else scores
                queries, best = np.repeat(ids, best.shape[1]), best.ravel()
                real = best > np.iinfo(np.int64).min
                yield pa.RecordBatch.from_arrays([pa.array(queries[real]), pa.array(best[real])], names=["query_id", "score"])

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    cutoffs = (pairs.mapInArrow(gather, "query_id bigint, score bigint").withColumn("place", place).where(F.col("place") == k)
               .select("query_id", F.col("score").alias("cutoff")))
    # A list per query block, of at most QUERIES cutoffs.
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(ids, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(ids)], names=["query_block", "query_id"])

    known = (queries.select("query_block", "query_ids").mapInArrow(members, "query_block bigint, query_id bigint")
             .join(cutoffs, "query_id").groupBy("query_block")
             .agg(F.collect_list(F.struct("query_id", "cutoff")).alias("cutoffs")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, others, scores = _scores(row)
                cutoff = {c["query_id"]: c["cutoff"] for c in row["cutoffs"] or []}
                least = np.array([cutoff.get(i, np.iinfo(np.int64).min) for i in ids.tolist()])
                q, c = np.nonzero((scores >= least[:, None]) & (ids[:, None] != others))
                found = scores[q, c]
                order = np.lexsort((others[c], -found, q))
                q, c, found = q[order], c[order], found[order]
                # Many equal scores may reach the cutoff; of one block no more than k can be in the answer.
                first = np.searchsorted(q, q)
                top = np.arange(len(q)) - first < k
                yield pa.RecordBatch.from_arrays([pa.array(ids[q[top]]), pa.array(others[c[top]]), pa.array(found[top])],
                                                 names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.join(materialize(known, "cutoffs"), "query_block", "left").mapInArrow(collect, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
