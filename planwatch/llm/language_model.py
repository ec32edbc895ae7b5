"""Scores of texts under a byte-level model: prediction by partial matching over whole texts.

The model is a trie of the bytes that precede a byte in its text, with counts from the corpus. A
byte unseen after its longest known context escapes to the next shorter one, where the bytes of the
longer context are excluded. How likely an escape is follows from how many different bytes have come
after a context (PPM method C). Texts are lower-case words and one end; each word ends with a mark,
and the end is a word without bytes. Contexts run over the marks into the words before.

The trie grows with the corpus, so it is never in one place: tasks hold its branches by the last two
bytes of a context, which is where a context and the shorter ones within it meet. Every byte is
scored once per distinct context, and the scores reach the texts by a join, as the frequencies of
words do. The most frequent contexts and words are broadcast instead, in bounded number, which keeps
them out of those joins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import annotate, materialize
from planwatch.llm.words import text_slices, word_hashes, word_spans

LONGEST_CONTEXT = 4
# Groups of branches that the trie is dealt into.
BRANCHES = 256
# Rows that are broadcast at most; a join finds all others.
FREQUENT_CODES = 2 ** 20
FREQUENT_WORDS = 2 ** 18
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 400_000
# Distinct contexts, likewise.
COUNTED_CODES = 2 ** 21

_BEGIN, _END = 0x0A, 0x20
# The lowest code with two bytes of context. There are no more than 2**17 codes below it.
_TWO_BYTES = 3 << 24


def count_words(docs: DataFrame, trains: str = "trains") -> DataFrame:
    """``word`` and ``times``: every distinct lower-case word and its occurrences in training texts.

    ``trains`` names a boolean column. Words of other texts only have 0 ``times``; the end of a
    text is the empty word.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(counts.keys()), pa.binary()).cast(pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "times"])
            counts.clear()
            return out

        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                whole = data.tobytes()
                for a, b, learn in zip(offsets[:-1], offsets[1:], rows.column(0).to_pylist(), strict=True):
                    words = whole[a:b].lower().split()
                    if learn:
                        counts.update(words)
                        counts[b""] += 1
                    else:
                        for word in {*words, b""}:
                            counts.setdefault(word, 0)
                if len(counts) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col(trains), "text").mapInArrow(run, "word string, times bigint")
            .groupBy("word").agg(F.sum("times").alias("times")))


def text_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case texts with one mark after each word, as ``word_bytes`` gives them."""
    whole = data.tobytes()
    texts = [b" ".join([*whole[a:b].lower().split(), b""]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    return word_bytes(pa.array(texts, pa.large_binary()))


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words or texts between begin and end marks; where each begins, and each byte's place in it."""
    texts = words.cast(pa.large_binary())
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    sizes = np.diff(ends)
    first = np.concatenate(([0], np.cumsum(sizes + 2)))
    place = np.arange(first[-1]) - np.repeat(first[:-1], sizes + 2)
    out = np.full(first[-1], _BEGIN, dtype=np.uint64)
    last = first[1:] - 1
    out[last] = _END
    inner = place > 0
    inner[last] = False
    out[inner] = data[ends[0]:ends[-1]]
    return out, first[:-1], place


def context_codes(data: np.ndarray, place: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a byte has ``order`` bytes before it in its text, and the code of both together."""
    at = np.flatnonzero(place >= max(order, 1))
    code = np.full(len(at), order + 1, dtype=np.uint64)
    for back in range(order, -1, -1):
        code = code << np.uint64(8) | data[at - back]
    return at, code


def longest_codes(data: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The code of every byte but the begin marks, with the longest context that it has."""
    code = data.astype(np.uint64)
    for back in range(1, LONGEST_CONTEXT + 1):
        code[back:] |= np.where(place[back:] >= back, data[:-back].astype(np.uint64) << np.uint64(8 * back), np.uint64(0))
    size = np.minimum(place, LONGEST_CONTEXT).astype(np.uint64) + np.uint64(1)
    return (code | size << np.uint64(8) * size)[place > 0]


def count_contexts(docs: DataFrame, trains: str = "trains") -> DataFrame:
    """``code`` (order, context and byte), ``times`` in training texts and ``uses`` in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            codes, times, uses = sum_by_code(*map(np.concatenate, zip(*parts, strict=True)))
            parts.clear()
            orders = _orders(codes)
            for order in range(LONGEST_CONTEXT + 1):
                at = orders >= order
                size = np.uint64(8 * (order + 1))
                shorter = np.uint64(order + 1) << size | codes[at] & ((np.uint64(1) << size) - np.uint64(1))
                counted = sum_by_code(shorter, times[at], uses[at])
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in counted], names=["code", "times", "uses"])

        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                inner, first, place = text_bytes(data, offsets)
                codes = longest_codes(inner, place)
                learn = np.repeat(np.array(rows.column(0).to_pylist(), dtype=bool), np.diff(np.append(first, len(inner))) - 1)
                for some, weight in ((codes[learn], 1), (codes[~learn], 0)):
                    distinct, uses = np.unique(some, return_counts=True)
                    parts.append((distinct, uses * weight, uses))
                if sum(len(codes) for codes, _, _ in parts) > COUNTED_CODES:
                    parts[:] = [sum_by_code(*map(np.concatenate, zip(*parts, strict=True)))]
                    if len(parts[0][0]) > COUNTED_CODES // 2:
                        yield from flush()
        if parts:
            yield from flush()

    return (docs.select(F.col(trains), "text").mapInArrow(run, "code bigint, times bigint, uses bigint")
            .groupBy("code").agg(F.sum("times").alias("times"), F.sum("uses").alias("uses")))


def sum_by_code(codes: np.ndarray, times: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct codes with the sums of their counts."""
    distinct, where = np.unique(codes, return_inverse=True)
    return distinct, *(np.bincount(where, weights=c, minlength=len(distinct)).astype(np.int64) for c in (times, uses))


@dataclass
class ContextTrie:
    """Sorted codes with their counts, and for each context its total, distinct and excluded counts."""

    codes: np.ndarray
    times: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    excluded: np.ndarray
    longest: int

    @classmethod
    def build(cls, codes: np.ndarray, times: np.ndarray) -> ContextTrie:
        order = np.argsort(codes)
        codes, times = codes[order].astype(np.uint64), times[order].astype(np.float64)
        contexts, group = np.unique(codes >> np.uint64(8), return_inverse=True)
        orders = _orders(codes)
        # In the next shorter context, the counts of the bytes that a context has seen.
        drop = np.uint64(8) * orders
        shorter = orders << drop | codes & ((np.uint64(1) << drop) - np.uint64(1))
        above = np.where(orders > 0, times[np.minimum(np.searchsorted(codes, shorter), len(codes) - 1)], 0) if len(codes) else times
        sums = [np.bincount(group, weights=w, minlength=len(contexts)) for w in (times, None, above)]
        return cls(codes, times, contexts, *sums, int(orders.max()) if len(codes) else -1)

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each code after the bytes before it."""
        total = np.zeros(len(codes))
        todo = np.ones(len(codes), dtype=bool)
        above = np.full(len(codes), -1)                      # the longer context that was escaped from
        orders = _orders(codes)
        for order in range(self.longest, -1, -1):
            at = np.flatnonzero(todo & (orders >= order))
            size = np.uint64(8 * (order + 1))
            code = np.uint64(order + 1) << size | codes[at] & ((np.uint64(1) << size) - np.uint64(1))
            context, seen = find(self.contexts, code >> np.uint64(8))
            at, code, context = at[seen], code[seen], context[seen]
            longer = above[at]
            counts = self.totals[context] - np.where(longer >= 0, self.excluded[longer], 0)
            kinds = self.distinct[context] - np.where(longer >= 0, self.distinct[longer], 0)
            entry, found = find(self.codes, code)
            some = np.maximum(counts + kinds, 1)
            chance = np.where(kinds > 0, kinds, some) / some
            chance[found] = self.times[entry[found]] / some[found]
            total[at] += np.log10(chance)
            todo[at[found]] = False
            above[at] = context
        rest = np.flatnonzero(todo)
        known = np.where(above[rest] >= 0, self.distinct[above[rest]], 0) if len(self.contexts) else 0
        total[rest] -= np.log10(np.maximum(256 - known, 1))
        return total


def find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in the sorted ``known`` ones, and whether it is there."""
    at = np.searchsorted(known, wanted)
    there = at < len(known)
    there[there] = known[at[there]] == wanted[there]
    return at, there


def _orders(codes: np.ndarray) -> np.ndarray:
    """The number of context bytes of each code."""
    orders = np.zeros(len(codes), dtype=np.uint64)
    for order in range(LONGEST_CONTEXT + 1):
        orders[codes >> np.uint64(8 * (order + 1)) == order + 1] = order
    return orders


def score_contexts(contexts: DataFrame) -> DataFrame:
    """``code``, ``uses`` and ``model``: the log10 probability of each byte after its longest context.

    A group holds whole branches of the trie: all contexts that end in the same two bytes. Its size
    depends on how many different contexts there are, not on how frequent they are.
    """
    low = contexts.where((F.col("code") < _TWO_BYTES) & (F.col("times") > 0)).select("code", "times").toArrow()
    low_codes, low_times = low.column("code").to_numpy(), low.column("times").to_numpy()

    def score(rows: pa.Table) -> pa.Table:
        codes, times = rows.column("code").to_numpy(), rows.column("times").to_numpy()
        trained = (codes >= _TWO_BYTES) & (times > 0)
        trie = ContextTrie.build(np.concatenate((low_codes, codes[trained])), np.concatenate((low_times, times[trained])))
        wanted = codes.astype(np.uint64)
        orders = _orders(wanted)
        # No context is longer than one of full length or one that reaches back to the begin mark.
        begins = (wanted >> np.uint64(8) * orders & np.uint64(0xFF) == _BEGIN) & (orders > 0)
        longest = np.flatnonzero(begins | (orders == LONGEST_CONTEXT))
        return pa.table({"code": codes[longest], "uses": rows.column("uses").to_numpy()[longest], "model": trie.score(wanted[longest])})

    branch = F.pmod(F.hash(F.shiftright("code", 8).bitwiseAND(0xFFFF)), F.lit(BRANCHES))
    return contexts.withColumn("branch", branch).groupBy("branch").applyInArrow(score, "code bigint, uses bigint, model double")


def most_frequent(rows: DataFrame, times: str, most: int) -> DataFrame:
    """At most ``most`` rows: those whose ``times`` reach the lowest power of two that so few reach."""
    power = F.floor(F.log2(F.col(times) + F.lit(1.0)))
    lowest = 64
    for found in sorted(rows.groupBy(power.alias("power")).count().collect(), reverse=True):     # 64 rows at most
        most -= found["count"]
        if most < 0:
            break
        lowest = found["power"]
    return rows.where(power >= lowest)


def hash_words(counted: DataFrame) -> DataFrame:
    """The counted words by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "word"):
                hashes = word_hashes(data, offsets[:-1], offsets[1:])
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), rows.column(1)], names=["word", "times"])

    return counted.select("word", "times").mapInArrow(run, "word bigint, times bigint")


def score_texts(docs: DataFrame, trains: str = "trains", keep: list[str] | None = None) -> DataFrame:
    """Score every whole ``text`` under a model of those where the boolean column ``trains`` is true.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one word frequencies) and ``score`` (under the byte
    model). An empty or null text is its end alone.
    """
    counted = materialize(count_words(docs, trains), "counts")
    corpus = counted.agg(F.sum("times"), F.count_if(F.col("times") > 0)).first()
    tokens, distinct = corpus[0] or 0, corpus[1]
    whole = math.log10(tokens + distinct + 1)

    words = materialize(hash_words(counted), "words")
    top = most_frequent(words, "times", FREQUENT_WORDS).toArrow().sort_by("word")
    codes = materialize(score_contexts(materialize(count_contexts(docs, trains), "contexts")), "codes")
    top_codes = most_frequent(codes, "uses", FREQUENT_CODES).toArrow().sort_by("code")
    frequent = docs.sparkSession.sparkContext.broadcast(
        [top.column("word").to_numpy(), np.log10(top.column("times").to_numpy() + 1.0) - whole, top.column("times").to_numpy() > 0,
         top_codes.column("code").to_numpy(), top_codes.column("model").to_numpy()])       # 2**18 and 2**20 rows at most

    def setup():
        known, base, seen, known_codes, model = frequent.value
        end = word_hashes(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64), np.zeros(1, dtype=np.int64))
        number = TaskContext.get().partitionId() << 40

        def compute(data, offsets):
            nonlocal number
            starts, ends, bounds = word_spans(data, offsets)
            hashes = word_hashes(data, starts, ends)
            inner, first, place = text_bytes(data, offsets)
            codes = longest_codes(inner, place).astype(np.int64)
            codes_before = np.append(first, len(inner)) - np.arange(len(first) + 1)         # begin marks have no code

            def look_up(values, table, name):
                """Where the frequent ones stand, how often each occurs, and the others."""
                distinct, times = np.unique(values, return_counts=True)
                at, hit = find(table, distinct)
                return at[hit], times[hit], [{name: v, "n": n} for v, n in zip(distinct[~hit].tolist(), times[~hit].tolist(), strict=True)]

            out = [[] for _ in range(7)]
            for a, b, c, d in zip(bounds[:-1], bounds[1:], codes_before[:-1], codes_before[1:], strict=True):
                at, times, rare = look_up(np.concatenate((hashes[a:b], end)).view(np.int64), known, "word")
                code_at, code_times, rare_codes = look_up(codes[c:d], known_codes, "code")
                for column, value in zip(out, (number, b - a + 1, times[seen[at]].sum(), times @ base[at], code_times @ model[code_at],
                                               rare, rare_codes), strict=True):
                    column.append(value)
                number += 1
            return out
        return compute

    kept = [c for c in (docs.columns if keep is None else keep)
            if c not in ("n_tokens", "n_known", "train_tokens", "base_score", "score")]
    fields = ("text_number bigint, n_tokens bigint, frequent_known bigint, frequent_base double, frequent_model double, "
              "rare array<struct<word:bigint,n:bigint>>, rare_codes array<struct<code:bigint,n:bigint>>")
    texts = materialize(annotate(docs, setup, fields, kept), "texts")
    rare_words = texts.select("text_number", F.inline("rare")).join(words, "word").select(
        "text_number", F.when(F.col("times") > 0, F.col("n")).otherwise(0).alias("known"),
        (F.col("n") * (F.log10(F.col("times") + F.lit(1.0)) - F.lit(whole))).alias("base"), F.lit(0.0).alias("model"))
    rare_codes = texts.select("text_number", F.inline("rare_codes")).join(codes, "code").select(
        "text_number", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("base"), (F.col("n") * F.col("model")).alias("model"))
    rare = rare_words.unionByName(rare_codes).groupBy("text_number").agg(*(F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "model")))
    both = lambda name: F.col(f"frequent_{name}") + F.coalesce(F.col(f"rare_{name}"), F.lit(0))
    return texts.drop("rare", "rare_codes").join(rare, "text_number", "left").select(
        *kept, "n_tokens", both("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("model").alias("score"))
