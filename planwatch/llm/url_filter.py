"""Allowing and blocking URLs by a sorted array of digests.

Rules and blocked sites are strings of a host and the start of a path. Their 64-bit xxhash keys lie
sorted in one file, which every task maps into memory, so that all tasks of a machine share it.
For each URL its host, the host's parent domains and the starts of its path are looked up by
vectorised binary search; a hit counts only if the stored string is the same.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planwatch.llm.frames import annotate
from planwatch.session import new_run_dir

ALLOW, BLOCK, SITE = 1, 2, 4
_HEADER = struct.Struct("<QQQ")


class DigestArray:
    """Strings with a flag each, found by their digests; reads the bytes that ``pack`` gives."""

    def __init__(self, data: np.ndarray):
        entries, lengths, texts = _HEADER.unpack(data[:_HEADER.size].tobytes())
        cuts = np.cumsum([_HEADER.size, 8 * entries, 8 * (entries + 1), 8 * lengths, entries, texts])
        part = lambda k: data[cuts[k]:cuts[k + 1]]
        self.keys, self.ends = part(0).view(np.uint64), part(1).view(np.int64)
        self.path_lengths, self.flags, self.texts = part(2).view(np.int64), part(3), part(4)

    @staticmethod
    def pack(entries: dict[bytes, int]) -> bytes:
        rows = sorted((xxhash.xxh64_intdigest(text), text, flag) for text, flag in entries.items())
        lengths = sorted({len(text) - text.find(b"/") if b"/" in text else 0 for text in entries})
        ends = np.cumsum([0, *(len(text) for _, text, _ in rows)])
        return b"".join([_HEADER.pack(len(rows), len(lengths), int(ends[-1])),
                         np.array([k for k, _, _ in rows], dtype=np.uint64).tobytes(), ends.astype(np.int64).tobytes(),
                         np.array(lengths, dtype=np.int64).tobytes(), bytes(flag for _, _, flag in rows),
                         *(text for _, text, _ in rows)])

    def find(self, wanted: list[bytes]) -> list[int]:
        """The flag of each string, 0 if it isn't stored."""
        keys = np.array([xxhash.xxh64_intdigest(w) for w in wanted], dtype=np.uint64)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        flags = [0] * len(wanted)
        for i in np.flatnonzero(low < high).tolist():
            for at in range(low[i], high[i]):                  # several only where digests collide
                if self.texts[self.ends[at]:self.ends[at + 1]].tobytes() == wanted[i]:
                    flags[i] = int(self.flags[at])
        return flags


def share_digests(spark: SparkSession, entries: dict[bytes, int]) -> str:
    """Write the packed entries under the shared checkpoint folder and send them to every executor once."""
    name = f"digests-{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(DigestArray.pack(entries)))
    stream.close()
    spark.sparkContext.addFile(path)
    return name


def host_and_path(url: str) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path; both empty without ``://``."""
    _, scheme, rest = url.partition("://")
    if not scheme:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], blocked_sites: Iterable[str] = (),
               keep: list[str] | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for each ``url``.

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest decides. Without a rule (null), URLs of
    ``blocked_sites`` and their subdomains are blocked, and all others allowed, also null ones and
    those without a host. The lists are arguments, so they fit the memory of Spark's driver.
    """
    entries: dict[bytes, int] = {}
    for verdict, text in rules:
        entries[text.encode()] = entries.get(text.encode(), 0) & SITE | (ALLOW if verdict == "allow" else BLOCK)
    for site in blocked_sites:
        entries[site.encode()] = entries.get(site.encode(), 0) | SITE
    name = share_digests(pages.sparkSession, entries)

    def setup():
        stored = DigestArray(np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r"))
        lengths = stored.path_lengths.tolist()

        def compute(data, offsets):
            wanted: dict[bytes, int] = {}
            parts, tried = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                host, path = host_and_path(data[a:b].tobytes().decode())
                labels, start = host.split(".") if host else [], path.encode()
                domains = [".".join(labels[k:]).encode() for k in range(len(labels))]
                own = [d + start[:n] for d in domains for n in lengths if n <= len(start)]
                parts.append((host, path))
                tried.append([wanted.setdefault(w, len(wanted)) for w in own])
            texts, flags = list(wanted), stored.find(list(wanted))
            rules, verdicts = [], []
            for own in tried:
                hits = [texts[k] for k in own if flags[k] & (ALLOW | BLOCK)]
                rule = max(hits, key=len, default=None)
                blocked = flags[wanted[rule]] & BLOCK if rule is not None else any(flags[k] & SITE for k in own)
                rules.append(rule.decode() if rule is not None else None)
                verdicts.append("block" if blocked else "allow")
            return [[h for h, _ in parts], [p for _, p in parts], rules, verdicts]
        return compute

    kept = [c for c in (pages.columns if keep is None else keep) if c not in ("host", "path", "rule", "verdict", "text")]
    return annotate(pages.select(*kept, F.col("url").alias("text")), setup,
                    "host string, path string, rule string, verdict string", kept)
