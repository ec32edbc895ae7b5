"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A word is encoded by dynamic programming over its prefixes. An automaton over the vocabulary
(with suffix links) lists every token that ends at each position. Exactly one of them is the last
token of that prefix: the one whose pair with the last token of what stands before it survives the
merges. Following these tokens back from the end of the word gives the exact ids, without
replaying a single merge.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array

import ahocorasick
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from planwatch.llm.frames import annotate

# A character that ends a word is shifted by this much, so that it is a symbol of its own.
WORD_END = 0x1000

# Encoded words that a Python process remembers; beyond that number it starts anew.
REMEMBERED_WORDS = 500_000

# Letters here are all of \\p{L} among these characters, and none of them changes under NFC.
PLAIN_TEXT = re.compile("[\t-\r -~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\t-\r 0-9a-zß-öø-ÿ]+")
OTHER_WORDS = re.compile("[^\t-\r ]+")

# Byte-level vocabularies write each byte as one visible character: itself, or the next free one from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class PrefixEncoder:
    """Exact ids of a BPE vocabulary with word ends, from the text of its ``tokenizer.json``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, library = spec["model"], Tokenizer.from_str(definition)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = max([*self.vocabulary.values(), *self.special.values()]) + 1
        self.strings = [b""] * size
        for token, number in [*self.vocabulary.items(), *self.special.items()]:
            self.strings[number] = token.encode()
        self._read_merges(model["merges"], size)
        self.plain_words: dict[str, bytes] = {}
        self.other_words: dict[str, bytes] = {}

    def _read_merges(self, merges: list, size: int) -> None:
        self.rank, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.pair_fits: dict[tuple[int, int], bool] = {}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        merged = {a + b for a, b in pairs}
        symbols = {}
        for token in self.vocabulary:
            if token not in merged:
                ends = bool(self.suffix) and len(token) > 1
                symbols[token] = chr(ord(token[0]) + WORD_END * ends)
        for rank, (a, b) in enumerate(pairs):
            first, second, whole = (self.vocabulary[t] for t in (a, b, a + b))
            symbols[a + b] = symbols[a] + symbols[b]
            self.rank[whole], self.left[whole], self.right[whole] = rank, first, second
            self.pair_rank[first, second] = rank
        self.automaton, self.size = ahocorasick.Automaton(), [1] * size
        for token, written in symbols.items():
            self.size[self.vocabulary[token]] = len(written)
            self.automaton.add_word(written, (len(written), self.vocabulary[token]))
        self.automaton.make_automaton()

    def fits(self, first: int, second: int) -> bool:
        """Whether two adjacent tokens stay as they are when merges run over both.

        Goes back in time from the finished pair. At each moment a part of ``first`` touches a
        part of ``second``; if these two have a merge that comes before the ones that used them
        up, the pair can't have come about.
        """
        x, y, x_used, y_used = first, second, len(self.pair_rank), len(self.pair_rank)
        while True:
            rank = self.pair_rank.get((x, y))
            if rank is not None and rank < x_used and rank <= y_used:
                return False
            if self.rank[x] < 0 and self.rank[y] < 0:
                return True
            if self.rank[x] > self.rank[y]:
                x_used, x = self.rank[x], self.right[x]
            else:
                y_used, y = self.rank[y], self.left[y]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one pre-token, written in the vocabulary's byte characters."""
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + WORD_END)
        known = self.pair_fits
        last = [-1] * (len(word) + 1)
        for end, (size, token) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                if before := end - size:
                    pair = last[before], token
                    fit = known.get(pair)
                    if fit is None:
                        if len(known) > REMEMBERED_WORDS:
                            known.clear()
                        fit = known[pair] = self.fits(*pair)
                    if not fit:
                        continue
                last[end] = token
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= self.size[last[at]]
        return ids[::-1]

    def encode_any(self, text: str) -> bytes:
        """Ids of any text, normalised and split by the library; special tokens are recognised."""
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.split(self.normalize(part)):
                    ids += self.encode_word(word)
        return array("I", ids).tobytes()

    def encode_plain(self, word: str) -> bytes:
        """Ids of one lower-case pre-token of plain characters."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", self.encode_word(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers.

        Texts of plain characters, which need no normalising but lower case, are split here; in
        others each run between ASCII white space, which always parts words and leaves no token,
        goes through the library. Either way a word is encoded once for all its occurrences.
        """
        if PLAIN_TEXT.fullmatch(text) and "<|" not in text:
            parts, encode, words = PLAIN_WORDS.findall(text.lower()), self.encode_plain, self.plain_words
        else:
            parts, encode, words = OTHER_WORDS.findall(text), self.encode_any, self.other_words
        found = list(map(words.get, parts))
        if None in found:
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    part = parts[i]
                    ids = words.get(part)
                    if ids is None:
                        ids = encode(part)
                        if len(part) < 256:
                            words[part] = ids
                    found[i] = ids
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' strings, parted by spaces, as UTF-8 (these vocabularies name no decoder)."""
        numbers, strings = array("I", ids), self.strings
        return b" ".join([strings[i] for i in numbers])


_encoders: dict[bytes, PrefixEncoder] = {}


def encoder_of(definition: str) -> PrefixEncoder:
    """The encoder of a definition, built once in each Python process."""
    key = hashlib.sha256(definition.encode()).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PrefixEncoder(definition)
    return _encoders[key]


def encode_texts(docs: DataFrame, tokenizer_json: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (binary: little-endian unsigned 32-bit) of each whole ``text``.

    ``tokenizer_json`` is the path of a ``tokenizer.json`` that Spark's driver can read: a BPE model
    with word ends, in which white space leaves no token. Its text (a few MB) goes to the tasks as
    a broadcast. A null or empty text has no ids.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        encoder = encoder_of(definition.value)

        def compute(data, offsets):
            return [[encoder.encode(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]]
        return compute

    return annotate(docs, setup, "ids binary", keep)


def encode_digests(docs: DataFrame, tokenizer_json: str, keep: list[str] | None = None) -> DataFrame:
    """Encode each whole ``text`` and decode it again; add the number of ids and both digests.

    ``n_tokens``; ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` of the decoded text in UTF-8. Ids stay in the task that made them.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        encoder = encoder_of(definition.value)

        def compute(data, offsets):
            counts, encoded, decoded = [], [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                ids = encoder.encode(data[a:b].tobytes().decode())
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            return [counts, encoded, decoded]
        return compute

    return annotate(docs, setup, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", keep)
