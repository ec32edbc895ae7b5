"""Removal of lines that many documents share: all but the first document lose them.

Most lines occur once, so they should not be shuffled to learn that. Two Bloom filters hold the hashes
of lines seen once and seen twice. Tasks add their lines to them and send only the cells that they set;
merging adds a cell that two tasks saw once to the second filter. A line whose cells aren't all in the
second filter occurs in one document. The others are suspects: they are shuffled and confirmed exactly.

The filters grow with the number of lines up to ``MOST_CELLS``, so the broadcast is bounded. Fuller
filters let more unique lines through to the exact step; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import materialize
from planwatch.llm.words import text_slices

# Shorter keys (stripped, lower-cased lines) are never removed.
LEAST_CHARACTERS = 10

CELLS_PER_LINE = 16
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 29
# Cells are sent and merged in parts of this many, so that a place in a part fits in 16 bits.
PART = 1 << 16
# Cells that a task gathers before it sends them.
GATHERED = 1 << 22

# A line that holds at least this share of all suspects is joined by broadcast; there are at most as many.
FREQUENT = 1000


def line_key(line: bytes) -> bytes:
    """What two lines must share to count as the same: ASCII white space at the ends and case don't matter."""
    return line.strip().lower()


def _keys(text: bytes) -> dict[bytes, bytes]:
    """Digest of every distinct key of a text that is long enough."""
    keys = {line_key(line) for line in text.split(b"\n")}
    return {k: xxhash.xxh3_128_digest(k) for k in keys
            if len(k) >= LEAST_CHARACTERS and (k.isascii() or len(k.decode("utf-8", "replace")) >= LEAST_CHARACTERS)}


def _cells(digests: list[bytes], cells: int) -> np.ndarray:
    """Two filter cells for each digest."""
    return (np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2) & np.uint64(cells - 1)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for rows, data, offsets in text_slices(batch):
        yield rows, [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]


def _set_cells(docs: DataFrame, cells: int) -> DataFrame:
    """Per task and part of the filters, the cells it saw (``once``) and those that it saw again (``twice``)."""
    def split(found: list[np.ndarray]) -> pa.RecordBatch:
        held, counts = np.unique(np.concatenate(found), return_counts=True)
        parts, first = np.unique(held // PART, return_index=True)
        place, again = (held % PART).astype(np.uint16), counts > 1
        once = np.split(place, first[1:])
        twice = [p[a] for p, a in zip(once, np.split(again, first[1:]), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([p.tobytes() for p in once]),
                                           pa.array([p.tobytes() for p in twice])], names=["part", "once", "twice"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for _, texts in _texts(batch):
                # The two cells of one line may coincide; they count once.
                pairs = _cells([d for t in texts for d in _keys(t).values()], cells)
                found.append(np.concatenate((pairs[:, 0], pairs[pairs[:, 0] != pairs[:, 1], 1])))
                size += len(found[-1])
                if size > GATHERED:
                    yield split(found)
                    found, size = [], 0
        if size:
            yield split(found)
    return docs.select("text").mapInArrow(run, "part int, once binary, twice binary")


def _twice_seen(docs: DataFrame, cells: int) -> np.ndarray:
    """The filter of lines seen twice, one bit per cell."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = {}, {}
        for batch in batches:
            for part, seen, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen, again = np.frombuffer(seen, dtype=np.uint16), np.frombuffer(again, dtype=np.uint16)
                if part not in once:
                    once[part], twice[part] = np.zeros((2, PART), dtype=bool)
                twice[part][seen] |= once[part][seen]
                twice[part][again] = True
                once[part][seen] = True
        if twice:
            yield pa.RecordBatch.from_arrays([pa.array(list(twice), pa.int32()), pa.array(
                [np.packbits(t, bitorder="little").tobytes() for t in twice.values()])], names=["part", "bits"])

    bits = np.zeros((cells // PART, PART // 8), dtype=np.uint8)
    for row in _set_cells(docs, cells).repartition("part").mapInArrow(merge, "part int, bits binary").collect():      # a bit per cell
        bits[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits.reshape(-1)


def _suspects(docs: DataFrame, filter_bits: np.ndarray) -> DataFrame:
    """``doc_id``, ``version`` and ``line`` (digest) of the lines that the filter holds, once per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for rows, texts in _texts(batch):
                digests = [list(_keys(t).values()) for t in texts]
                row = np.repeat(np.arange(len(texts)), list(map(len, digests)))
                digests = [d for found in digests for d in found]
                cells = _cells(digests, len(bits) * 8)
                held = np.flatnonzero((bits[cells >> 3] >> (cells & 7) & 1).all(axis=1))
                source = pa.array(row[held])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(source), rows.column(1).take(source), pa.array([digests[i] for i in held.tolist()], pa.binary())],
                    names=["doc_id", "version", "line"])
    return docs.select("doc_id", "version", "text").mapInArrow(run, "doc_id bigint, version bigint, line binary")


def _removed_lines(suspects: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``lines``: what each document loses because an earlier one holds it."""
    firsts = materialize(suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.count("*").alias("holders"))
                         .where("first IS NOT NULL AND holders > 1"), "first-holders")
    frequent = firsts.where(F.col("holders") >= suspects.count() / FREQUENT).select("line", "first")
    others = firsts.join(F.broadcast(frequent.select("line")), "line", "left_anti").select("line", "first")
    found = suspects.join(F.broadcast(frequent), "line").unionByName(
        suspects.join(F.broadcast(frequent.select("line")), "line", "left_anti").join(others, "line"))
    return (found.where(~F.col("doc_id").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` also holds.

    Texts are split at line feeds. Lines are the same if they agree without ASCII white space at both
    ends and with A-Z in lower case; keys under ten characters stay everywhere. ``text`` holds the lines
    that stay, ``n_lines`` the lines before and ``n_dropped`` those removed; input columns of these two
    names are replaced. A null or empty text is one empty line. A line that a document repeats stays or
    goes as a whole. Rows with one id count as one document; rows without an id come after all others
    and lose nothing to each other.
    """
    # An id that several texts share must not give one of them the lines of another.
    docs = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped"))).alias("document"),
                       "doc_id", F.xxhash64("text").alias("version"), "text")
    lines = docs.agg(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)).first()[0] or 0
    cells = min(max(1 << (CELLS_PER_LINE * lines).bit_length(), LEAST_CELLS), MOST_CELLS)
    suspects = materialize(_suspects(docs, _twice_seen(docs, cells)), "suspects")
    removed = _removed_lines(suspects).toDF("holder", "holder_version", "lines")
    joined = docs.join(removed, F.col("doc_id").eqNullSafe(F.col("holder")) & F.col("version").eqNullSafe(F.col("holder_version")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in _texts(batch):
                kept, counts = [], []
                for text, lost in zip(texts, rows.column(2).to_pylist(), strict=True):
                    lines = text.split(b"\n")
                    total = len(lines)
                    if lost:
                        lost = set(lost)
                        gone = {k for k, digest in _keys(text).items() if digest in lost}
                        lines = [line for line in lines if line_key(line) not in gone]
                    kept.append(b"\n".join(lines).decode("utf-8", "replace"))
                    counts.append((total, total - len(lines)))
                n = np.array(counts, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(kept, pa.string()), pa.array(n[:, 0]), pa.array(n[:, 1])],
                                                 names=["document", "text", "n_lines", "n_dropped"])

    source = joined.select("document", "text", "lines")
    schema = source.select("document", "text", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema
    return source.mapInArrow(run, schema).select("document.*", "text", "n_lines", "n_dropped")
