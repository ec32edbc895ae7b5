"""Secrets in texts: known forms by pattern, others by a battery of randomness tests.

Known forms are assignments to password-like names, access keys and long hexadecimal runs. Beyond
them, every long run of key characters is tested; a name and the key assigned to it are runs of
their own. Each encoding's alphabet is tried on the parts of a run, so that words before a key don't
hide it. A random key uses the alphabet evenly (chi-squared) and says nothing about the next character
(serial correlation); a part that fails either isn't random. For the rest, the usual letter pairs and
changes between kinds of characters give the chance that written language looks like this; a
Benjamini-Hochberg cut over the runs of a text keeps the false ones among those reported rare.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planwatch.llm.frames import annotate
from planwatch.llm.words import run_spans

ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
# The "=" after an encoded key, which no further key character follows; base32 has up to six.
PADDING = re.compile(rb"=*(?![A-Za-z0-9+/_=-])")
MOST_PADDING = 6
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX, LEAST_RANDOM = 6, 20, 24, 20
KINDS = ("assign", "access", "hex", "random")

FALSE_DISCOVERIES = 1e-4        # share of reported random runs that may be language
NOT_RANDOM = 4.5                # standard deviations that refute randomness

_LOWER, _UPPER, _DIGITS, _MARKS = b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"+/-_"
ENCODINGS = {
    "hex": _DIGITS + _LOWER[:6], "upper hex": _DIGITS + _UPPER[:6], "base32": _UPPER + b"234567", "lower base32": _LOWER + b"234567",
    "base36": _LOWER + _DIGITS, "upper base36": _UPPER + _DIGITS, "base62": _UPPER + _LOWER + _DIGITS,
    "base64": _UPPER + _LOWER + _DIGITS + b"+/", "URL-safe base64": _UPPER + _LOWER + _DIGITS + b"-_",
}
_KEY = np.isin(np.arange(256), list(_UPPER + _LOWER + _DIGITS + _MARKS))
_HEX = np.isin(np.arange(256), list(ENCODINGS["hex"]))

# How names and words go on, rounded from program code and texts in seven European languages: the
# share of each kind (small letter, capital, digit, mark) after each, and how surprising (negative
# natural logarithm) the letters a to z are after a letter, one row for each letter before.
_NEXT_KIND = ((0.85, 0.04, 0.02, 0.09), (0.30, 0.58, 0.04, 0.08), (0.06, 0.04, 0.75, 0.15), (0.78, 0.12, 0.06, 0.04))
_NEXT_LETTER = """
    43336535454232546232445655 25562666247256269244286846 27462771383467268353488969 26641656267566269445366757
    44334445365332545223445455 25642356177466258343387757 25651744286453359334276866 27761786287455268453376968
    34233437645332345323647574 15641566364564249647255965 25551643284454248433364857 25631555276256257643357647
    13661767297535229645376767 26322425365564257632446855 54334446465331436233344666 25552555385366238243367856
    37665778488577575555074887 25431546275534256333355845 36362554275455336622355847 26561563286566259243365745
    34442447365332537222655565 17671778299666269457567879 16652653275463269346475657 34352465286547428651576435
    25553657365423328422365766 15561754267556365655375754""".split()


def _surprises() -> np.ndarray:
    """How surprising each key character is in language after each other one."""
    out = np.zeros((256, 256))
    letters = np.array([[int(c) for c in row] for row in _NEXT_LETTER], dtype=float)
    kinds = (_LOWER, _UPPER, _DIGITS, _MARKS)
    for shares, before in zip(_NEXT_KIND, kinds, strict=True):
        for share, after in zip(shares, kinds, strict=True):
            both = len(before) == len(after) == 26
            out[np.ix_(list(before), list(after))] = (letters if both else math.log(len(after))) - math.log(share)
    out[:, ord("+")] += 3.0         # names hardly ever have a plus
    # People also write rows of one character, and alphabets.
    for c in np.flatnonzero(_KEY):
        out[c, c:c + 2] = np.minimum(out[c, c:c + 2], 1.5)
    return out


_SURPRISE = _surprises()


def language_chance(run: bytes) -> float:
    """The chance that language has a part as long as a key that looks as random as this run's; 1 if none does."""
    codes, n = np.frombuffer(run, dtype=np.uint8), len(run)
    if not n:
        return 1.0
    least = min(n, LEAST_RANDOM)
    surprise, best = np.concatenate(([0.0], _SURPRISE[codes[:-1], codes[1:]])), 0.0
    for alphabet in ENCODINGS.values():
        size = len(alphabet)
        position = np.full(256, -1)
        position[list(alphabet)] = np.arange(size)
        x = position[codes]
        # How much likelier a random key goes on like this than language does, as a logarithm.
        gain = np.where(x >= 0, surprise - math.log(size), -1e6)
        gain[0] = min(gain[0], 0.0)
        sums = np.concatenate(([0.0], np.cumsum(gain)))
        rises = sums[least:] - np.minimum.accumulate(sums[:n + 1 - least])
        end = int(rises.argmax())
        if rises[end] > best and _may_be_random(x[int(sums[:end + 1].argmin()):end + least], size):
            best = float(rises[end])
    # From each start, language gives a part that is e**best times likelier in keys with a chance of e**-best at most.
    return min(1.0, (n + 1 - least) * len(ENCODINGS) * math.exp(-best))


def _may_be_random(x: np.ndarray, size: int) -> bool:
    """Whether positions in an alphabet are even and independent enough for a random key."""
    n = len(x)
    uneven = ((np.bincount(x, minlength=size) - n / size) ** 2).sum() * size / n
    x = x - x.mean()
    serial = (x[1:] * x[:-1]).sum() / max((x * x).sum(), 1e-9) * math.sqrt(n)
    return (uneven - size + 1) / math.sqrt(2 * size - 2) <= NOT_RANDOM and abs(serial) <= NOT_RANDOM


def random_runs(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of a text's runs that are random, by the Benjamini-Hochberg cut."""
    chances = sorted((language_chance(text[a:b].rstrip(b"=")), a, b) for a, b in runs)
    passed = max((k for k, (p, _, _) in enumerate(chances, 1) if p <= FALSE_DISCOVERIES * k / len(chances)), default=0)
    return [(a, b) for _, a, b in chances[:passed]]


def secret_spans(data: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Kind, first byte and end of every secret of each text, by position and then kind."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in offsets[1:]]
    whole = data.tobytes()

    def runs(mask: np.ndarray, least: int) -> list[tuple[int, int, int]]:
        starts, ends, _ = run_spans(mask, offsets)
        long = ends - starts >= least
        text = np.searchsorted(offsets, starts[long], side="right") - 1
        return list(zip(text.tolist(), (starts[long] - offsets[text]).tolist(), (ends[long] - offsets[text]).tolist(), strict=True))

    for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if whole.find(b"=", a, b) >= 0 or whole.find(b":", a, b) >= 0:
            found[k] += [(0, m.start(), m.end()) for m in ASSIGNED.finditer(whole[a:b]) if len(m[2]) >= LEAST_ASSIGNED]
        if whole.find(b"AKIA", a, b) >= 0:
            found[k] += [(1, m.start(), m.end()) for m in ACCESS_KEY.finditer(whole[a:b]) if m.end() - m.start() >= LEAST_ACCESS]
    for k, a, b in runs(_HEX[data], LEAST_HEX):
        found[k].append((2, a, b))
    others: dict[int, list[tuple[int, int]]] = {}
    for k, a, b in runs(_KEY[data], LEAST_RANDOM - MOST_PADDING):
        padding = PADDING.match(whole, int(offsets[k]) + b, int(offsets[k + 1]))
        b += len(padding[0]) if padding else 0
        if b - a >= LEAST_RANDOM and all(b <= x or y <= a for _, x, y in found[k]):
            others.setdefault(k, []).append((a, b))
    for k, spans in others.items():
        found[k] += [(3, a, b) for a, b in random_runs(whole[offsets[k]:offsets[k + 1]], spans)]
    return [sorted(spans, key=lambda s: (s[1], s[0])) for spans in found]


def find_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) in each whole ``text``.

    Sorted by start, then kind in the order of ``KINDS``. Known forms are found without overlap
    within a kind; random runs overlap none of them. A null or empty text has none.
    """
    def setup():
        def compute(data, offsets):
            out = []
            for k, spans in enumerate(secret_spans(data, offsets)):
                if spans:
                    before = np.concatenate(([0], np.cumsum((data[offsets[k]:offsets[k + 1]] & 0xC0) != 0x80)))
                    spans = [{"kind": KINDS[c], "start": int(before[a]), "end": int(before[b])} for c, a, b in spans]
                out.append(spans)
            return [out]
        return compute
    return annotate(docs, setup, "secrets array<struct<kind:string,start:bigint,end:bigint>>", keep)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; all rows and columns stay.

    ``n_chars``, where present, follows the new text. A null text stays null.
    """
    counted = "n_chars" in docs.columns

    def setup():
        def compute(data, offsets):
            texts = []
            for k, spans in enumerate(secret_spans(data, offsets)):
                text, at, parts = data[offsets[k]:offsets[k + 1]].tobytes(), 0, []
                for _, a, b in sorted(spans, key=lambda s: s[1]):
                    if b > at:
                        parts += [text[at:a], mask.encode()] if a >= at else []
                        at = b
                texts.append(b"".join([*parts, text[at:]]).decode())
            return [texts, *([list(map(len, texts))] if counted else [])]
        return compute

    columns = [c for c in docs.columns if c != "text" and not (counted and c == "n_chars")]
    had_text = max(docs.columns, key=len) + "_"             # longer than any column's name, so none has it
    masked = annotate(docs.withColumn(had_text, F.col("text").isNotNull()), setup,
                      "text string" + ", n_chars bigint" * counted, [*columns, had_text])
    return masked.withColumn("text", F.when(F.col(had_text), F.col("text"))).select(*(f"`{c}`" for c in docs.columns))
