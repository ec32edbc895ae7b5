"""Packing of tokenized documents into training sequences of fixed length.

Bounded-space online best fit: a fixed number of sequences is open at a time, kept in a bitset
keyed by free space. Each piece goes to the open sequence that it leaves the least room in; when
one more would be open than allowed, the fullest closes for good.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from planwatch.llm.bpe import BYTE_CHARACTERS
from planwatch.llm.frames import annotate, materialize

# Encoded words that a Python process remembers; beyond that number it starts anew.
REMEMBERED_WORDS = 500_000
OPEN_SEQUENCES = 65_536
# Pieces that one packing task takes, about. Each task leaves its last open sequences part-filled.
TASK_PIECES = 100_000

# The split of byte-level BPE vocabularies, for the library and as it reads in plain texts, whose
# characters need no Unicode classes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_SPLIT = re.compile(SPLIT.replace(r"^\s\p{L}\p{N}", r"^\sA-Za-zÀ-ÖØ-öø-ÿ0-9")
                         .replace(r"\p{L}", "[A-Za-zÀ-ÖØ-öø-ÿ]").replace(r"\p{N}", "[0-9]"))
PLAIN_TEXT = re.compile("[\t-\r -~À-ÖØ-öø-ÿ]*")


class WordTokenizer:
    """Ids of a byte-level BPE ``tokenizer.json``, each distinct word encoded once."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_padding()
        self.library.no_truncation()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        letters = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
        ranks = {bytes(letters.get(c, ord(c)) for c in token): number
                 for token, number in json.loads(definition)["model"]["vocab"].items()}
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not PLAIN_TEXT.fullmatch(text) or any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        parts, words = PLAIN_SPLIT.findall(text), self.words
        found = list(map(words.get, parts))
        if None in found:
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    ids = words.get(part)
                    if ids is None:
                        ids = array("I", self.merge(part)).tobytes()
                        if len(part) < 256:
                            words[part] = ids
                    found[i] = ids
        return b"".join(found)


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int = 0,
                     keep: list[str] | None = None) -> DataFrame:
    """Tokenize every whole ``text``, end it with ``end_id``, and cut only what exceeds ``length``.

    One row per piece: the columns of ``keep``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, and ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers.
    All pieces of a long document but the first are full. A null or empty text is one piece with
    ``end_id`` alone.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    def setup():
        if definition.value not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[definition.value] = WordTokenizer(definition.value)
        tokenizer = _tokenizers[definition.value]

        def compute(data, offsets):
            out = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                ids = tokenizer.encode(data[a:b].tobytes().decode()) + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % length + 1, total + 1, length)]
                out.append([{"piece": k, "start": s, "length": e - s, "ids_crc32": zlib.crc32(ids[4 * s:4 * e])}
                            for k, (s, e) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])
            return [out]
        return compute

    fields = "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"
    found = annotate(docs, setup, fields, [c for c in (docs.columns if keep is None else keep) if c != "text"])
    return found.select(*[c for c in found.columns if c not in ("pieces", "piece", "start", "length", "ids_crc32")],
                        F.inline("pieces"))


class OpenSequences:
    """At most ``limit`` open sequences of ``size`` tokens, found by their free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.count, self.made = size, limit, 0, 0
        self.spaces = 0                                  # bit f is set if a sequence has f tokens free
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the offset there."""
        fitting = self.spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.count == self.limit:                 # the fullest closes first
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        sequence = self.by_space[free].pop()
        self.count -= 1
        if not self.by_space[free]:
            self.spaces ^= 1 << free
        return sequence


def pack(pieces: DataFrame, size: int, order: list[str], open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens (column ``length``).

    Pieces of one sequence lie in it without gaps from 0. Long pieces come first within each task,
    so that short ones fill what they leave. ``order`` names columns that identify a piece; they
    make a repeated task pack alike. Sequences never span tasks, whose number grows with the input.
    """
    stored = materialize(pieces, "pieces")
    tasks = max(1, round(stored.count() / TASK_PIECES))
    kept = [c for c in stored.columns if c not in ("sequence_id", "offset")]
    schema = stored.select(*kept, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenSequences(size, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index("length")).to_pylist()
            placed = np.array([bins.place(n) for n in lengths], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    spread = stored.select(*kept).repartition(tasks, *order).sortWithinPartitions(F.desc("length"), *order)
    return spread.mapInArrow(run, schema)
