"""Byte-level BPE encoding and decoding of whole documents.

Each distinct pre-token is merged with a segment tree over its adjacent pairs: a leaf
holds the merge rank of the pair that starts there, an inner node the smaller of its
children (the left one on ties), so the root names the leftmost pair of lowest rank.
A merge changes three leaves, each repaired on its path to the root, until the root
holds no mergeable pair. Numpy does this for many pre-tokens at once, one tree per row.
Words repeat, so a worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pre-token pattern of the byte-level vocabularies.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.V0)
# A single space between two visible characters always starts a new pre-token, whatever
# surrounds it, so the parts between such spaces can be encoded (and kept) one by one.
SAFE_SPACE = re.compile(r"(?<=\S)(?= \S)")
MIXED_SPACE = re.compile(r"\s |  | \s")
NO_PAIR = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file; safe to keep for a worker's lifetime."""

    def __init__(self, path: str, max_kept: int = 300_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.first = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.first[byte] = vocab[letter]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.size = 1 + max([*vocab.values(), *self.special.values()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs] or [-1], np.int64)
        self.rank = np.argsort(keys, kind="stable")
        self.pairs = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs] or [0], np.int64)
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.max_kept = max_kept
        self.words: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of adjacent tokens, NO_PAIR where they never merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.rank[at], NO_PAIR)

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each pre-token; pre-tokens of like length share one array of trees."""
        out: list[bytes] = [b""] * len(parts)
        by_size: dict[int, list[int]] = {}
        for i, part in enumerate(parts):
            by_size.setdefault(max(1, 1 << (len(part) - 1).bit_length()), []).append(i)
        for size, members in by_size.items():
            step = max(1, 60_000 // size)  # arrays that fit a core's cache
            for start in range(0, len(members), step):
                chunk = members[start: start + step]
                for i, ids in zip(chunk, self._merge_alike([parts[i] for i in chunk], size), strict=True):
                    out[i] = ids
        return out

    def _merge_alike(self, parts: list[bytes], size: int) -> list[bytes]:
        """Merge pre-tokens of at most ``size`` bytes, one tree per row, one merge per row and turn."""
        n = len(parts)
        lengths = np.fromiter(map(len, parts), np.int64, n)
        # A last column of -1 stands for "no neighbour" on either side.
        symbol = np.full((n, size + 1), -1, np.int64)
        inside = np.arange(size) < lengths[:, None]
        symbol[:, :size][inside] = self.first[np.frombuffer(b"".join(parts), np.uint8)]
        after = np.tile(np.append(np.arange(1, size + 1), size), (n, 1))
        before = np.tile(np.append(np.append(size, np.arange(size - 1)), size), (n, 1))
        place = np.arange(size)
        tree = np.full((n, 2 * size), NO_PAIR, np.int64)
        ranks = self._ranks(symbol[:, :size], symbol[:, 1:])
        tree[:, size:] = np.where(ranks < NO_PAIR, ranks * size + place, NO_PAIR)
        level = size
        while level > 1:
            tree[:, level // 2: level] = np.minimum(tree[:, level: 2 * level: 2], tree[:, level + 1: 2 * level: 2])
            level //= 2

        def put(row, leaf, value):
            k = leaf + size
            tree[row, k] = value
            while size > 1 and k[0] > 1:
                k = k >> 1
                tree[row, k] = np.minimum(tree[row, 2 * k], tree[row, 2 * k + 1])

        def refresh(row, left, right):
            """Put the rank of the pair that starts at ``left``; rows without such a token stay as they are."""
            there = left < size
            if there.any():
                row, left, right = row[there], left[there], right[there]
                found = self._ranks(symbol[row, left], symbol[row, right])
                put(row, left, np.where(found < NO_PAIR, found * size + left, NO_PAIR))

        row = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(row):
            best = tree[row, 1]
            at = best % size
            gone = after[row, at]
            nxt = after[row, gone]
            symbol[row, at] = self.merged[best // size]
            symbol[row, gone] = -1
            after[row, at] = nxt
            before[row, nxt] = at
            put(row, gone, np.full(len(row), NO_PAIR))
            refresh(row, at, nxt)
            refresh(row, before[row, at], at)
            row = row[tree[row, 1] < NO_PAIR]
        kept = symbol >= 0
        ends = np.cumsum(kept.sum(1)) * 4
        flat = symbol[kept].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _learn(self, words: set[str]) -> None:
        """Encode the parts between safe spaces that ``words`` names and keep their ids."""
        # A word of letters alone, as most are, is one pre-token.
        split = {w: [w] if w.lstrip(" ").isalpha() and w[1:2] != " " else PRE_TOKEN.findall(w) for w in words}
        parts = list({p for found in split.values() for p in found})
        ids = dict(zip(parts, self.merge([p.encode() for p in parts]), strict=True))
        for w, found in split.items():
            self.words[w] = ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            pieces = self.special_split.split(text) if self.special_split else [text]
            split.append([p if p in self.special else self._words(p) for p in pieces])
        used = set().union(*[p for pieces in split for p in pieces if isinstance(p, list)])
        new = used.difference(self.words)
        if len(self.words) + len(new) > self.max_kept:  # frequent words are among those just used
            self.words = {w: self.words[w] for w in used.difference(new)}
        self._learn(new)
        get = self.words.__getitem__
        return [b"".join([b"".join(map(get, p)) if isinstance(p, list) else self.special[p].to_bytes(4, "little")
                          for p in pieces]) for pieces in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        """Cut a text before each safe space; the parts join to the text."""
        if MIXED_SPACE.search(text):
            return SAFE_SPACE.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(
            "utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The vocabulary at ``path``, read once per worker process."""
    return ByteBpe(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, rows: int = 1000) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of Arrow batches with the values of one text column; NULL becomes the empty text."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every document: ``id_col``, ``ids`` (array of long) and ``decoded`` text.

    One output row per input row, repeated rows included; a NULL text counts as empty
    and has no ids. Strings of special tokens become their ids. Columns other than the
    two named ones are ignored. ``tokenizer`` is a vocabulary file all workers can read.
    """
    def run(batches):
        bpe = load(tokenizer)
        for part, texts in text_slices(batches, "text"):
            ids = bpe.encode(texts)
            flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype("i8"))
            ends = np.cumsum([0] + [len(i) // 4 for i in ids]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), flat),
                 pa.array([bpe.decode(i) for i in ids], pa.string())], ["id", "ids", "decoded"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids array<bigint>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of every document.

    The same encoding as :func:`encode_documents`, digested where it is made so that
    the ids themselves need not travel.
    """
    def run(batches):
        bpe = load(tokenizer)
        for part, texts in text_slices(batches, "text"):
            ids = bpe.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
                 pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids])],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
                             ).withColumnRenamed("id", id_col)
