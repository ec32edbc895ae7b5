"""Near duplicates among whole texts: HyperMinHash sketches, bands, and exact confirmation.

Each text is its set of distinct five-word shingles. Texts with the same set are one from the
start. A sketch has one register for each of 128 hash functions. It holds the least hash in
compressed form: how many leading zeros, and the first ten bits after them. Four registers make a
band; texts that share a band may be similar.

Pairs within a band would grow with the square of a group of copies. So, first, each text is only
compared with the smallest id of each of its bands. The registers estimate the similarity,
corrected for registers that are equal by chance; what may reach the threshold is confirmed on the
full sets. These links settle nearly all groups. What remains are bands whose members still lie in
different components. Texts there of which too little occurs in other components, such as those that
share no more than a template, have no partner left. Among the others every pair across components is
compared, in blocks of members, and only links that join components leave a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.components import connected_components
from planwatch.llm.frames import annotate, materialize
from planwatch.llm.words import mix64, shingle_sets, word_hashes, word_spans

REGISTERS, BAND = 128, 4
MANTISSA_BITS = 10
SHINGLE_WORDS = 5
# Similarity in hundredths from which two texts are linked.
SIMILAR = 75
# Standard deviations of the estimate that a pair may lie below the threshold and still be confirmed.
MARGIN = 4.5
# Rows are sent once per pair of blocks, so larger blocks send less; a task holds two of them.
BLOCK_MEMBERS = 1024
# Texts whose shingles become rows at once.
OPENED_TEXTS = 256

_FACTORS = mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers (leading zeros, then mantissa) per set that isn't empty."""
    found = np.empty((len(sets), REGISTERS), dtype=np.uint16)
    if sets:
        shingles = np.concatenate(sets)
        first = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
        for k, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(shingles * factor, first) | np.uint64(1)
            zeros = 64 - np.frexp(least.astype(np.float64))[1]
            zeros = np.clip(zeros, 0, 63).astype(np.uint64)
            after = (least << zeros) << np.uint64(1)
            found[:, k] = zeros << np.uint64(MANTISSA_BITS) | after >> np.uint64(64 - MANTISSA_BITS)
    return found


def estimated_similarity(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers of sets with ``n`` and ``m`` members.

    Least hashes x of unrelated sets fall into the same register cell by chance. A cell is about
    x * 2**-MANTISSA_BITS * 0.72 wide, which gives this chance over the distribution of both.
    """
    chance = 0.7213 * 2.0 ** -MANTISSA_BITS * n * m / (n + m) ** 2.0
    return (equal - chance) / (1 - chance)


LEAST_ESTIMATE = SIMILAR / 100 - MARGIN * (SIMILAR / 100 * (1 - SIMILAR / 100) / REGISTERS) ** 0.5


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold, exactly."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR * (len(a) + len(b) - common)


def _sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, ends, bounds = word_spans(data, offsets)
    return list(shingle_sets(word_hashes(data, starts, ends), bounds, SHINGLE_WORDS))


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (digest of the set) and ``bands`` of each whole text."""
    def setup():
        def compute(data, offsets):
            sets = _sets(data, offsets)
            full = np.array([len(s) > 0 for s in sets])
            bands = np.zeros((len(sets), REGISTERS // BAND), dtype=np.int64)
            bands[full] = registers_of([s for s in sets if len(s)]).view(np.int64)
            return [list(map(len, sets)), [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    [b if f else [] for b, f in zip(bands.tolist(), full, strict=True)]]
        return compute
    return annotate(docs, setup, "n_shingles bigint, set_id binary, bands array<bigint>", ["doc_id"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, first, second = (batch.column(k) for k in range(4))
        keep = [similar(np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64))
                for x, y in zip(first.to_pylist(), second.to_pylist(), strict=True)]
        keep = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([a.filter(keep), b.filter(keep)], names=["a", "b"])


def _join_components(rows: pa.Table) -> pa.Table:
    """Links that join components among the members of one block, or between those of two."""
    rows = rows.combine_chunks().sort_by("doc_id")
    ids, side = rows.column("doc_id").to_pylist(), rows.column("side").to_numpy()
    bands = np.array(rows.column("bands").to_pylist(), dtype=np.int64)
    registers = bands.view(np.uint16).reshape(len(ids), REGISTERS)
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
    size = np.array([len(s) for s in sets], dtype=np.float64)
    band, alone = rows.column("band")[0].as_py(), side.min() == side.max()
    above = {c: c for c in rows.column("component").to_pylist()}
    component = rows.column("component").to_numpy()

    def top(c: int) -> int:
        while above[c] != c:
            above[c] = c = above[above[c]]
        return c

    links = []
    for i in range(len(ids)):
        others = np.flatnonzero((component != component[i]) & ((np.arange(len(ids)) > i) if alone else (side > side[i])))
        if not len(others):
            continue
        # A pair that also shares an earlier band is compared there.
        others = others[~(bands[others, :band] == bands[i, :band]).any(axis=1)]
        equal = (registers[others] == registers[i]).mean(axis=1)
        likely = others[estimated_similarity(equal, size[others], size[i]) >= LEAST_ESTIMATE]
        for j in likely.tolist():
            x, y = top(int(component[i])), top(int(component[j]))
            if x != y and similar(sets[i], sets[j]):
                above[x] = y
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of similar texts reach; that row is
    ``kept``. Texts without words are linked with nothing. Rows with the same ``doc_id`` count as
    one document; a row without an id takes the group of its text, and is kept if it has none.
    """
    texts = materialize(sketch_texts(docs), "sketches")
    # Copies meet in partial aggregates, so a text with very many copies is no burden to one task.
    firsts = materialize(
        texts.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "firsts")

    member = firsts.select("doc_id", F.posexplode("bands").alias("band", "value"))
    heads = member.groupBy("band", "value").agg(F.min("doc_id").alias("head"), F.count("*").alias("members")).where("members > 1")
    crowded = materialize(member.join(heads, ["band", "value"]), "crowded")
    pairs = crowded.where("doc_id <> head").select("doc_id", "head").distinct()
    sketch = firsts.select("doc_id", "n_shingles", "bands")
    other = sketch.toDF("head", "head_shingles", "head_bands")

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(k).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for k in (4, 5))
            n, m = (batch.column(k).to_numpy().astype(np.float64) for k in (2, 3))
            keep = pa.array(estimated_similarity((x == y).mean(axis=1), n, m) >= LEAST_ESTIMATE)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    pairs = materialize(
        pairs.join(sketch, "doc_id").join(other, "head").select("doc_id", "head", "n_shingles", "head_shingles", "bands", "head_bands")
        .mapInArrow(likely, "a bigint, b bigint"), "pairs")

    # Full sets, of texts in crowded bands only. Spark prunes the documents by a Bloom filter or a
    # broadcast where the wanted ids are few enough, and else joins them as rows.
    wanted = crowded.select("doc_id").distinct()

    def setup():
        return lambda data, offsets: [[s.tobytes() for s in _sets(data, offsets)]]
    sets = materialize(
        annotate(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), setup, "shingles binary", ["doc_id"])
        .withColumn("set_size", F.length("shingles")).dropDuplicates(["doc_id", "set_size"]).drop("set_size"), "sets")

    left, right = sets.toDF("a", "a_set"), sets.toDF("b", "b_set")
    links = materialize(pairs.join(left, "a").join(right, "b").select("a", "b", "a_set", "b_set")
                        .mapInArrow(_confirm, "a bigint, b bigint"), "confirmed")
    groups = connected_components(links)
    links = links.unionByName(_links_across(crowded, groups, sketch, sets))
    groups = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = materialize(firsts.select("set_id", "doc_id").join(groups, "doc_id", "left")
                         .select("set_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    component = F.coalesce("component", "doc_id")
    return texts.select("doc_id", "n_shingles", "set_id").join(placed, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def _across_components(members: DataFrame) -> DataFrame:
    """Members of the bands that hold more than one component, with the number of ``members`` left in each band."""
    bands = members.groupBy("band", "value").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
    return members.drop("members").join(bands.where("low < high").drop("low", "high"), ["band", "value"])


def _covered_elsewhere(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The ids of ``texts`` that may be similar to a text of another component.

    A similar text holds at least ``SIMILAR`` hundredths of a text's shingles, so texts with fewer in all other
    components together have no partner there. This leaves out texts that merely share a template, in time that
    grows with their length and not with the pairs among them.
    """
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, OPENED_TEXTS):
                ids, components, shingles = (c.to_pylist() for c in batch.slice(at, OPENED_TEXTS).columns)
                sizes = [len(s) // 8 for s in shingles]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(ids), sizes)), pa.array(np.repeat(np.array(components), sizes)),
                     pa.array(np.frombuffer(b"".join(shingles), dtype=np.int64))], names=["doc_id", "component", "shingle"])

    held = sets.join(texts, "doc_id").select("doc_id", "component", "shingles")
    rows = held.mapInArrow(opened, "doc_id bigint, component bigint, shingle bigint")
    shared = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    covered = rows.join(shared, "shingle", "left_semi").groupBy("doc_id").agg(F.count("*").alias("covered"))
    return covered.join(held.select("doc_id", (F.length("shingles") / 8).alias("size")), "doc_id").where(
        100 * F.col("covered") >= SIMILAR * F.col("size")).select("doc_id").distinct()


def _links_across(crowded: DataFrame, groups: DataFrame, sketch: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between members of a band that lie in different components, all pairs considered."""
    placed = crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "value", "doc_id", "head", "members", F.coalesce("component", "doc_id").alias("component"))
    # With two members, the only pair has been compared; with one component, nothing is left to join.
    unsettled = materialize(_across_components(placed.where("members > 2")).select("band", "value", "doc_id", "component"), "unsettled")
    near = _covered_elsewhere(unsettled.select("doc_id", "component").distinct(), sets)
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    spread = (_across_components(unsettled.join(near, "doc_id", "left_semi")).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("band", "value", "doc_id", "component", F.least("own", "other").alias("low_block"),
                      F.greatest("own", "other").alias("high_block"), F.col("own").alias("side")))
    return (spread.join(sketch.select("doc_id", "bands"), "doc_id").join(sets, "doc_id")
            .groupBy("band", "value", "low_block", "high_block").applyInArrow(_join_components, "a bigint, b bigint"))
