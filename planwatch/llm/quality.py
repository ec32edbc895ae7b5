"""Quality of documents: a regularised quadratic discriminant over statistics of their texts.

Each class (good, poor) is a normal distribution over transformed statistics such as word length,
share of capitals and share of repeated passages. Class covariances are shrunk towards the pooled
one and its diagonal, so that few labels suffice. A score compares the log-densities of both
classes, from Mahalanobis distances with Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import annotate
from planwatch.llm.words import shingle_sets, word_hashes, word_spans

STATISTICS = ("words", "word_length", "word_length_spread", "capitals", "digits", "symbols", "calls", "stops",
              "words_per_line", "distinct_words", "distinct_passages", "beyond_ascii")
SHRINK_TO_POOLED, SHRINK_TO_DIAGONAL = 0.1, 0.05
LEAST_VARIANCE = 1e-3


def _marks(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_CAPITALS, _DIGITS = _marks(bytes(range(65, 91))), _marks(bytes(range(48, 58)))
_SYMBOLS, _CALLS, _STOPS, _LINES = _marks(b"#*$%&|<>^~{}[]\\=+_@"), _marks(b"!?"), _marks(b".,;:"), _marks(b"\n")
_BEYOND = np.arange(256) >= 128


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text, on scales where they are roughly normal."""
    starts, ends, bounds = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    size, words = np.diff(offsets), np.diff(bounds)
    per_word = np.maximum(words, 1)

    def per_text(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
        return sums[cuts[1:]] - sums[cuts[:-1]]

    lengths = ends - starts
    mean = per_text(lengths, bounds) / per_word
    spread = np.sqrt(np.maximum(per_text(lengths.astype(np.float64) ** 2, bounds) / per_word - mean ** 2, 0))
    share = lambda table: np.sqrt(per_text(table[data], offsets) / np.maximum(size, 1))
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    passages = np.array([len(s) for s in shingle_sets(hashes, bounds)])
    return np.column_stack([
        np.log1p(words), np.log1p(mean), np.log1p(spread), share(_CAPITALS), share(_DIGITS), share(_SYMBOLS),
        share(_CALLS), share(_STOPS), np.log1p(words / (1 + per_text(_LINES[data], offsets))),
        # Distinct words grow about with the power 0.8 of a text's length.
        np.log1p(distinct / per_word ** 0.8), np.sqrt(np.maximum(words - 4 - passages, 0) / (per_word + 20)),
        share(_BEYOND)])


@dataclass
class Discriminant:
    """Means and inverse Cholesky factors of the classes 0 and 1, and their log-weights."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [o - 0.5 * np.sum(((rows - m) @ f.T) ** 2, axis=1)
                   for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
    """From each class's row count, sum of rows and sum of outer products.

    A class without rows takes the mean and covariance of the other; without any rows all scores
    are one half.
    """
    width, total = sums.shape[1], max(counts.sum(), 1)
    n = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / n, sums.sum(axis=0) / total)
    spreads = products - n[..., None] * means[:, :, None] * means[:, None, :] * (counts > 0)[:, None, None]
    pooled = spreads.sum(axis=0) / total + LEAST_VARIANCE * np.eye(width)
    factors, offsets = [], []
    for c in range(2):
        own = spreads[c] / n[c] if counts[c] > 0 else pooled
        few = width / (width + counts[c])                  # fewer rows, more shrinkage
        a = SHRINK_TO_POOLED + (1 - SHRINK_TO_POOLED) * few
        mixed = (1 - a) * own + a * pooled
        mixed = (1 - SHRINK_TO_DIAGONAL) * mixed + SHRINK_TO_DIAGONAL * np.diag(np.diag(mixed))
        root = np.linalg.cholesky(mixed + LEAST_VARIANCE * np.eye(width))
        factors.append(np.linalg.inv(root))
        offsets.append(np.log((counts[c] + 1) / (counts.sum() + 2)) - np.log(np.diag(root)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets))


def describe_texts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``statistics`` (array of double, in the order of ``STATISTICS``) of each whole ``text``."""
    def setup():
        return lambda data, offsets: [list(text_statistics(data, offsets))]
    return annotate(docs, setup, "statistics array<double>", keep)


def train_quality(described: DataFrame, labels: DataFrame) -> Discriminant:
    """Learn from all labelled rows; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor).

    Tasks send sums over their rows, never rows. Null ids and labels are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"]))
    rows = described.select("doc_id", "statistics").join(known, "doc_id").select("quality", "statistics")
    width = len(STATISTICS)
    cells = 1 + width + width * width

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, cells))
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(-1, width)
                y = batch.column(0).to_numpy()
                for c in range(2):
                    own = x[y == c]
                    total[c] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(2 * cells, dtype=np.int32), "value": total.ravel()})

    found = (rows.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
             .toArrow())                                   # two rows of sums
    total = np.zeros(2 * cells)
    total[found.column("cell").to_numpy()] = found.column("value").to_numpy()
    total = total.reshape(2, cells)
    return fit_discriminant(total[:, 0], total[:, 1:1 + width], total[:, 1 + width:].reshape(2, width, width))


def score_quality(described: DataFrame, model: Discriminant, threshold: float = 0.3) -> DataFrame:
    """Replace ``statistics`` by ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on)."""
    kept = [c for c in described.columns if c.lower() not in ("statistics", "score", "predicted")]
    out = described.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column(batch.schema.get_field_index("statistics")).flatten().to_numpy()
                scores = model.score(rows.reshape(-1, len(STATISTICS)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(batch.schema.get_field_index(c)) for c in kept), pa.array(scores),
                     pa.array((scores >= threshold).astype(np.int32))], names=out.names)

    return described.select(*kept, "statistics").mapInArrow(run, out)
