"""Repair of damaged conversations: the cheapest edits that make turns alternate again.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Blank turns and repeats of an earlier turn must go; other turns may stay, change their role or go,
and empty turns may be inserted. Dynamic programming over the role of the last turn finds the cheapest
edits; among equally cheap ones, those come first whose initials are least in ASCII order.

A conversation may hold a large share of all turns, so it is cut into chunks that are worked on side by
side. Each chunk is first judged as if the conversation ended well after it, which gives the costs from
its start on for every role before it. Chunks whose successor turns out to start with other costs are
judged again, until the costs differ from those assumed by a constant at most, which changes no choice.
The edits of a chunk are then traced from each role that may precede it, and the chain of chunks says
which one did.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planwatch.llm.frames import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for a turn that breaks off and isn't deleted.
TRUNCATED_COST = 3

# Turns with 2**CHUNK_BITS consecutive numbers make a chunk, less where it begins or ends another conversation.
CHUNK_BITS = 12

# The role of the last turn so far, and the one that an inserted or changed turn takes after it.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = (None, "system", "user", "assistant")

# A turn is its role's place here plus four times its fault.
SPEAKERS = "sua"
TRUNCATED, DUPLICATE, BLANK = 1, 2, 3

Costs = tuple[int, ...]

# Costs at the end of a conversation: what is missing there is inserted.
END: Costs = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)

_SPACE = r"[\x20\x09-\x0D]"


def _keeps(kind: int, last: int) -> int | None:
    """The last role after a turn that stays as it is, or None if it can't stay."""
    speaker = kind % 4 + 1
    allowed = {SYSTEM: last == START, USER: last != USER, ASSISTANT: last == USER}
    return speaker if allowed.get(speaker) else None


def _moves(kind: int, last: int, after: Costs) -> dict[str, tuple[int, int]]:
    """For each edit of a turn its cost with all that follows, and the last role after it."""
    moves = {DELETE: (COSTS[DELETE] + after[last], last)}
    if kind // 4 <= TRUNCATED:
        extra = TRUNCATED_COST * (kind // 4)
        kept = _keeps(kind, last)
        if kept is not None:
            moves[KEEP] = COSTS[KEEP] + extra + after[kept], kept
        moves[REROLE] = COSTS[REROLE] + extra + after[NEXT[last]], NEXT[last]
    return moves


@lru_cache(maxsize=None)
def _before(kind: int, after: Costs) -> Costs:
    """Costs from a turn on for each last role before it, given those after it."""
    costs = [min(_moves(kind, last, after).values())[0] for last in range(4)]
    for _ in range(2):                                  # turns may be inserted before it
        costs = [min(c, COSTS[INSERT] + costs[NEXT[last]]) for last, c in enumerate(costs)]
    return tuple(costs)


def _level(costs: Costs) -> Costs:
    """The same choices follow from costs that differ by a constant; the least becomes 0."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def _edits(kind: int, after: Costs, last: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The best edits at a turn, each with the role that the turn then has, and the last role after them."""
    before, edits = _before(kind, after), []
    while True:
        moves = _moves(kind, last, after) | {INSERT: (COSTS[INSERT] + before[NEXT[last]], NEXT[last])}
        edit, following = min((e, role) for e, (cost, role) in moves.items() if cost == before[last])
        edits.append((edit, following))
        last = following
        if edit != INSERT:
            return tuple(edits), last


def costs_before(kinds: list[int], after: Costs) -> Costs:
    """Levelled costs at the start of a chunk, from those at its end."""
    for kind in reversed(kinds):
        after = _level(_before(kind, after))
    return after


def trace(kinds: list[int], after: Costs, last: int) -> tuple[list[tuple[tuple[str, int], ...]], int]:
    """The edits at every turn of a chunk that follows a turn of role ``last``, and the last role at its end."""
    ahead = []
    for kind in reversed(kinds):
        ahead.append(after)
        after = _level(_before(kind, after))
    edits = []
    for kind, costs in zip(kinds, reversed(ahead), strict=True):
        found, last = _edits(kind, costs, last)
        edits.append(found)
    return edits, last


def _per_chunk(chunks: DataFrame, make: Callable[[dict], Iterator[dict]], fields: str) -> DataFrame:
    """Rows that ``make`` gives for every row of ``chunks``."""
    schema = chunks.sparkSession.createDataFrame([], fields).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = [found for chunk in batch.slice(start, 64).to_pylist() for found in make(chunk)]
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)
    return chunks.mapInArrow(run, schema)


def _numbered(turns: DataFrame) -> DataFrame:
    """The turns with ``seq``, which counts up within every conversation."""
    order = ["conv_id", "turn", "role", F.xxhash64("text"), "row"]
    return materialize(
        turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("seq")), "turns")


def _chunks(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk`` (number of its first turn), ``kinds`` of its turns, and whether any of them may stay."""
    filled = F.coalesce(F.col("text").rlike(_SPACE.replace("[", "[^")), F.lit(False))
    firsts = (turns.where(filled).groupBy("conv_id", "role", F.md5("text")).agg(F.min("seq").alias("seq"))
              .select("seq", F.lit(True).alias("is_first")))
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = (F.when(~F.col("filled"), BLANK).when(F.col("is_first").isNull(), DUPLICATE)
             .when(F.col("whole"), 0).otherwise(TRUNCATED))
    kinds = (turns.select("conv_id", "seq", speaker.alias("speaker"), filled.alias("filled"),
                          F.col("text").rlike(r"[.!?]" + _SPACE + r"*\z").alias("whole"))
             .join(firsts, "seq", "left").select("conv_id", "seq", (F.col("speaker") + 4 * fault).alias("kind")))
    grouped = kinds.groupBy("conv_id", F.shiftright("seq", CHUNK_BITS)).agg(
        F.min("seq").alias("chunk"), F.array_sort(F.collect_list(F.struct("seq", "kind")))["kind"].alias("kinds"))
    return materialize(grouped.select("conv_id", "chunk", "kinds", F.exists("kinds", lambda k: k < 4 * DUPLICATE).alias("open")), "chunks")


def _settle(chunks: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk`` and ``after``, the costs at the end of every chunk in which turns may stay."""
    def judge(rows: DataFrame) -> DataFrame:
        return _per_chunk(rows, lambda c: [{"conv_id": c["conv_id"], "chunk": c["chunk"], "after": c["after"],
                                            "before": costs_before(c["kinds"], tuple(c["after"]))}],
                          "conv_id bigint, chunk bigint, after array<int>, before array<int>")

    end = F.array(*map(F.lit, END))
    judged = materialize(judge(chunks.where("open").select("conv_id", "chunk", "kinds", end.alias("after"))), "costs")
    while True:
        following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("chunk"))
        judged = judged.withColumn("actual", F.coalesce(following, end))
        stale = judged.where("after <> actual")
        if stale.isEmpty():
            return judged.select("conv_id", "chunk", "after")
        again = judge(stale.select("chunk", F.col("actual").alias("after")).join(chunks.select("conv_id", "chunk", "kinds"), "chunk"))
        judged = materialize(judged.where("after = actual").drop("actual").unionByName(again), "costs")


def _chain(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``chunk`` and ``last``, the role before each chunk; and the last role of each conversation."""
    ends = _per_chunk(chunks, lambda c: [{"conv_id": c["conv_id"], "chunk": c["chunk"],
                                          "ends": [trace(c["kinds"], tuple(c["after"]), last)[1] for last in range(4)]}],
                      "conv_id bigint, chunk bigint, ends array<int>")
    # Some bytes for each chunk of a conversation.
    follow = F.aggregate(
        F.array_sort(F.collect_list(F.struct("chunk", "ends"))),
        F.array(F.struct(F.lit(0).cast("long").alias("chunk"), F.lit(START).alias("last"))),
        lambda done, c: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(
            F.struct(c["chunk"].alias("chunk"), F.element_at(done, -1)["last"].alias("last")),
            F.struct(F.lit(0).cast("long").alias("chunk"), F.element_at(c["ends"], F.element_at(done, -1)["last"] + 1).alias("last")))))
    chained = materialize(ends.groupBy("conv_id").agg(follow.alias("chain")), "chain")
    return (chained.select(F.explode(F.slice("chain", 1, F.size("chain") - 1)).alias("c")).select("c.*"),
            chained.select("conv_id", F.element_at("chain", -1)["last"].alias("last")))


def _edit_rows(chunk: dict) -> Iterator[dict]:
    if chunk["open"]:
        edits, _ = trace(chunk["kinds"], tuple(chunk["after"]), chunk["last"])
    else:
        edits = [((DELETE, START),)] * len(chunk["kinds"])
    for seq, (kind, found) in enumerate(zip(chunk["kinds"], edits, strict=True), chunk["chunk"]):
        for n, (edit, role) in enumerate(found):
            cost = COSTS[edit] + TRUNCATED_COST * (kind // 4 == TRUNCATED and edit in (KEEP, REROLE))
            yield {"conv_id": chunk["conv_id"], "chunk": chunk["chunk"], "place": 4 * seq + n, "edit": edit, "cost": cost,
                   "new_role": ROLES[role] if edit in (REROLE, INSERT) else None, "seq": None if edit == INSERT else seq}


def _edit_list(turns: DataFrame, chunks: DataFrame) -> DataFrame:
    judged = materialize(chunks.join(_settle(chunks).select("chunk", "after"), "chunk", "left"), "judged")
    before, ends = _chain(judged.where("open"))
    edits = _per_chunk(judged.join(before, "chunk", "left"), _edit_rows,
                       "conv_id bigint, chunk bigint, place bigint, edit string, cost int, new_role string, seq bigint")
    # What is missing at the end comes after all turns of the conversation.
    missing = F.when(F.col("last") == USER, F.array(F.lit("assistant"))).when(
        F.col("last") == SYSTEM, F.array(F.lit("user"), F.lit("assistant")))
    last_chunks = chunks.groupBy("conv_id").agg(F.max(F.struct("chunk", (4 * (F.col("chunk") + F.size("kinds"))).alias("place"))).alias("c"))
    added = (ends.select("conv_id", F.posexplode(missing).alias("n", "new_role"))
             .join(last_chunks.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
             .select("conv_id", "c.chunk", (F.col("c.place") + F.col("n")).alias("place"), F.lit(INSERT).alias("edit"),
                     F.lit(COSTS[INSERT]).alias("cost"), "new_role", F.lit(None).cast("long").alias("seq")))
    return edits.unionByName(added).join(turns.drop("conv_id"), "seq", "left").select(
        "conv_id", "chunk", "place", "edit", "cost", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == INSERT, "").otherwise(F.col("text")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per edit, in the order of ``place`` within ``conv_id``: ``edit`` (K keep, R change the role, D
    delete, I insert), its ``cost``, and ``turn``, ``role`` and ``text`` after it. Without the deleted rows
    these are the repaired conversations. Turns count in the order of ``turn``, nulls first; those that share
    a number follow each other in a fixed order. A null text is blank, a null or unknown role can't stay,
    and turns without ``conv_id`` are one conversation. Other columns of ``turns`` are left out.
    """
    numbered = _numbered(turns)
    return _edit_list(numbered, _chunks(numbered)).drop("chunk")


def _faults(chunk: dict) -> Iterator[dict]:
    kinds = chunk["kinds"]
    speakers = "".join("sua?"[k % 4] for k in kinds)
    faults = [k // 4 for k in kinds]
    yield {"conv_id": chunk["conv_id"], "chunk": chunk["chunk"], "first": speakers[0], "final": speakers[-1],
           "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
           "illegal": sum(speakers[i:i + 2] not in ("su", "ua", "au") for i in range(len(speakers) - 1))}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation, whose pieces come in order; only its state is held."""
    names = ["conv_id", "repaired_sha256"]
    current, digest, empty = None, None, True
    for batch in batches:
        done = []
        for conv, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, empty = conv, hashlib.sha256(), True
            if piece is not None:
                digest.update((piece if empty else "\n" + piece).encode())
                empty = False
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], names=names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and the cheapest repair with a digest of the result.

    ``gaps`` (numbers missing between the least and greatest ``turn``), ``blank``, ``duplicate`` and
    ``truncated`` turns (the first fault of each counts), ``illegal`` (neighbouring roles that can't follow
    each other), ``cost``, ``audit`` (the edits' initials in order) and ``repaired_sha256`` (``role:text`` of
    the repaired turns, joined by line feeds). See :func:`repair_conversations` for odd rows.
    """
    numbered = _numbered(turns)
    chunks = _chunks(numbered)
    counts = ["blank", "duplicate", "truncated", "illegal"]
    found = _per_chunk(chunks, _faults, "conv_id bigint, chunk bigint, first string, final string, "
                       + ", ".join(f"{c} bigint" for c in counts))
    # Neighbours at the edges of chunks.
    edges = F.array_sort(F.collect_list(F.struct("chunk", "first", "final")))
    met = F.zip_with(F.slice("edges", 1, F.size("edges") - 1), F.slice("edges", 2, F.size("edges")),
                     lambda a, b: F.concat(a["final"], b["first"]))
    faults = found.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in counts], edges.alias("edges")).withColumn(
        "illegal", F.col("illegal") + F.size(F.filter(met, lambda pair: ~pair.isin("su", "ua", "au"))))
    gaps = numbered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    line = F.when(F.col("edit") != DELETE, F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))))
    listed = F.array_sort(F.collect_list(F.struct("place", "edit", line.alias("line"))))
    joined = F.when(F.exists("listed", lambda e: e["line"].isNotNull()),
                    F.array_join(F.filter(F.col("listed")["line"], lambda text: text.isNotNull()), "\n"))
    pieces = materialize(_edit_list(numbered, chunks).groupBy("conv_id", "chunk").agg(listed.alias("listed"), F.sum("cost").alias("cost"))
                         .select("conv_id", "chunk", "cost", F.array_join(F.col("listed")["edit"], "").alias("audit"), joined.alias("piece")), "pieces")
    edits = pieces.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.array_sort(F.collect_list(F.struct("chunk", "audit")))["audit"], "").alias("audit"))
    digests = (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").select("conv_id", "piece")
               .mapInArrow(_digests, "conv_id bigint, repaired_sha256 string"))
    out = gaps
    for part in (faults.drop("edges"), edits, digests):
        part = part.withColumnRenamed("conv_id", "id")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    return out.select("conv_id", "gaps", *counts, "cost", "audit", "repaired_sha256")
