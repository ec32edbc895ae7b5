"""Word sequences that repeat over and over in a text, found through a grammar of the text.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are identical) that holds at
least four periods and six words, and that no neighbouring word continues. Menus, broken generators
and copy errors leave such stretches.

Re-Pair turns each text into a grammar: a pair of neighbouring symbols that occurs again becomes a new
symbol, the more frequent pair first where two overlap. A run lies across the boundary within some
symbol, or between two symbols that are left at the end, so only these boundaries are searched, each
symbol's once however often it occurs. What is found there holds at every place of the symbol.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from planwatch.llm.frames import annotate
from planwatch.llm.words import mix64

LEAST_PERIODS, LEAST_WORDS = 4, 6

# Periods up to this are looked for word by word, longer ones by sequences of GRAM equal words.
SHORT = 3
GRAM = SHORT + 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

Run = tuple[int, int, int]          # first word, end, period


def re_pair(words: np.ndarray, bounds: np.ndarray) -> tuple[list[tuple[np.ndarray, int, int]], np.ndarray, np.ndarray]:
    """Grammar of texts that lie end to end; no word number may occur in two texts.

    Returns the new symbols (first word of every place, words before the boundary, words in all), the
    boundaries between the symbols left at the end, and the text of each.
    """
    symbol, start = words.copy(), np.arange(len(words))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = np.append(text[1:] == text[:-1], False)[:len(words)]       # this and the next symbol may occur again
    free = int(words.max(initial=0)) + 1
    symbols = []
    while True:
        at = np.flatnonzero(again)
        names, which, counts = np.unique(symbol[at] * free + symbol[np.minimum(at + 1, len(symbol) - 1)],
                                         return_inverse=True, return_counts=True)
        repeated = counts[which] > 1
        again[at[~repeated]] = False
        at, which = at[repeated], which[repeated]
        if not len(at):
            break
        # Among equally frequent pairs the order is arbitrary but the same at every place.
        order = np.empty(len(names), dtype=np.int64)
        order[np.lexsort((mix64(names.astype(np.uint64)), counts))] = np.arange(1, len(names) + 1)
        rank = np.zeros(len(symbol) + 2, dtype=np.int64)
        rank[at + 1] = order[which]
        own, before, after = rank[at + 1], rank[at], rank[at + 2]
        first = np.maximum.accumulate(np.where(own != before, at, 0))   # of pairs such as a-a in a-a-a-a, every other
        chosen = (own >= before) & (own >= after) & ((at - first) % 2 == 0)
        at, which = at[chosen], which[chosen]

        ends = np.append(start[1:], len(words))
        by_name = np.argsort(which, kind="stable")
        for places in np.split(at[by_name], np.flatnonzero(np.diff(which[by_name])) + 1):
            one = places[0]
            if ends[one + 1] - start[one] >= LEAST_WORDS:
                symbols.append((start[places], int(start[one + 1] - start[one]), int(ends[one + 1] - start[one])))
        symbol[at] = free + which
        free += len(names)
        again[at] = True
        again[at[at > 0] - 1] = True
        left = np.ones(len(symbol), dtype=bool)
        left[at + 1] = False
        symbol, start, text, again = symbol[left], start[left], text[left], again[left]
        again &= np.append(text[1:] == text[:-1], False)
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    return symbols, start[inner], text[inner]


class _Repeats:
    """Finds the runs across a boundary in texts that lie end to end."""

    def __init__(self, words: np.ndarray):
        self.words = words
        n = len(words)
        power, inverse = (np.full(n + 1, base, dtype=np.uint64) for base in (_BASE, _INVERSE))
        power[0] = inverse[0] = 1
        power, self.inverse = np.multiply.accumulate(power), np.multiply.accumulate(inverse)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix64(words.astype(np.uint64) + np.uint64(1)) * power[:n], out=self.sums[1:])

        grams = self._hash(np.arange(max(n - GRAM + 1, 0)), GRAM)
        self.order = np.argsort(grams, kind="stable")
        ranked = grams[self.order]
        edges = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, dtype=np.int64)
        sizes = np.diff(np.append(edges, len(ranked)))
        self.rank = np.empty(len(grams), dtype=np.int64)
        self.rank[self.order] = np.arange(len(grams))
        self.first, self.size = np.zeros((2, n + 1), dtype=np.int64)
        self.first[self.order], self.size[self.order] = np.repeat(edges, sizes), np.repeat(sizes, sizes)

        # Where a period begins that the next words repeat. Its words occur three times in a run of four periods.
        self.repeats = self.size >= LEAST_PERIODS - 1
        self.ends = np.zeros(n + 1, dtype=bool)
        self.ends[GRAM:] = self.repeats[:len(self.ends[GRAM:])]
        for q in range(1, SHORT + 1):
            length = max(2 * q, LEAST_WORDS // 2)
            same = np.append(0, np.cumsum(words[q:] == words[:n - q])) if n > q else np.zeros(1, dtype=np.int64)
            begins = np.flatnonzero(same[length - q:] - same[:max(len(same) - length + q, 0)] == length - q)
            self.repeats[begins] = True
            self.ends[begins + length] = True

    def _hash(self, start, length):
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def _agree(self, i: int, j: int, limit: int, step: int) -> int:
        """How many words from ``i`` and ``j`` on (``step`` -1: before them) are equal, at most ``limit``."""
        done, width = 0, 64
        while done < limit:
            width = min(width, limit - done)
            a, b = (self.words[k + done:k + done + width] if step > 0 else self.words[k - done - width:k - done][::-1] for k in (i, j))
            differ = a != b
            if differ.any():
                return done + int(differ.argmax())
            done, width = done + width, width * 8
        return limit

    def across(self, cut: int, low: int, high: int) -> set[Run]:
        """The runs of ``low`` to ``high`` that hold two periods before or after ``cut``, next to it."""
        found = set()
        for forward in (True, False):
            gram = cut if forward else cut - GRAM
            periods = np.arange(1, SHORT + 1)
            if low <= gram <= high - GRAM and self.size[gram] >= LEAST_PERIODS - 1:
                first, own = self.first[gram], self.rank[gram]
                others = self.order[own + 1:first + self.size[gram]] - gram if forward else gram - self.order[first:own][::-1]
                periods = np.append(periods, others[others > SHORT])
            periods = periods[2 * periods <= (high - cut if forward else cut - low)]
            begin = np.full(len(periods), cut) if forward else cut - 2 * periods
            periods = periods[self._hash(begin, periods) == self._hash(begin + periods, periods)]
            while len(periods):
                q = int(periods[0])
                a = cut if forward else cut - q
                after = self._agree(a, a + q, high - a - q, 1)
                before = self._agree(a, a + q, a - low, -1)
                if before + q + after >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.add((a - before, a + q + after, q))
                # Within the reach of this period, longer ones are its multiples.
                periods = periods[periods > max(q, after if forward else before)]
        return found


def runs_of(words: np.ndarray, bounds: np.ndarray) -> list[list[Run]]:
    """The runs of each text, by first word and period, counted from the text's first word."""
    symbols, cuts, texts = re_pair(words, bounds)
    repeats = _Repeats(words)
    found: set[Run] = set()
    for places, cut, length in symbols:
        one = int(places[0])
        if repeats.repeats[one + cut] or repeats.ends[one + cut]:
            for start, end, q in repeats.across(one + cut, one, one + length):
                found.update((p + start - one, p + end - one, q) for p in places.tolist())
    likely = repeats.repeats[cuts] | repeats.ends[cuts]
    for cut, text in zip(cuts[likely].tolist(), texts[likely].tolist(), strict=True):
        found |= repeats.across(cut, int(bounds[text]), int(bounds[text + 1]))

    out: list[list[Run]] = [[] for _ in bounds[1:]]
    held = set()
    for start, end, q in sorted(found, key=lambda r: (r[0], r[2])):
        text = int(np.searchsorted(bounds, start, side="right")) - 1
        # A symbol may hold only a part of a run, which the boundary that the whole run crosses gives.
        whole = ((start == bounds[text] or words[start - 1] != words[start - 1 + q])
                 and (end == bounds[text + 1] or words[end] != words[end - q]))
        if whole and (start, end) not in held:          # the same stretch also has the multiples of its period
            held.add((start, end))
            out[text].append((start - int(bounds[text]), end - int(bounds[text]), q))
    return out


def find_periodic_runs(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``runs`` (``start``, ``length``, ``period`` in words) and ``collapsed`` to every row.

    ``collapsed`` is the text without the words that a run repeats, single spaces between the others.
    Words are parted by ASCII white space and compared as they are. A null, empty or blank text has no
    runs and an empty ``collapsed``. Every row is judged alone, so repeated rows get equal results. An
    input column named like a new one is replaced.
    """
    def setup():
        def compute(data, offsets):
            texts = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            numbers, used = [], 0
            for words in texts:
                index = dict.fromkeys(words)
                index = dict(zip(index, range(used, used + len(index)), strict=True))
                numbers.extend(map(index.__getitem__, words))
                used += len(index)
            bounds = np.cumsum([0, *map(len, texts)])
            found = runs_of(np.array(numbers, dtype=np.int64), bounds)
            collapsed = []
            for words, runs in zip(texts, found, strict=True):
                if runs:
                    kept = np.ones(len(words), dtype=bool)
                    for start, end, q in runs:
                        kept[start + q:end] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                collapsed.append(b" ".join(words).decode("utf-8", "replace"))
            return [[[{"start": s, "length": e - s, "period": q} for s, e, q in runs] for runs in found], collapsed]
        return compute
    return annotate(docs, setup, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", keep)
