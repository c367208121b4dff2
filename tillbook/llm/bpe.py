"""Byte-level BPE encoding and decoding.

A text is cut by the vocabulary's split pattern; within each word the adjacent
pair of byte strings with the lowest rank is merged until no pair is in the
vocabulary.  Merging runs once per distinct word: each task keeps the ids of
recent words, which cover nearly all of a text.  Decoding concatenates the byte
strings of the ids.  Every document is encoded whole where it lies, so there is
no shuffle.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.common import map_rows, read_corpus

RANK_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The same pattern for Python's faster ``re``, and the texts on which both agree: those
#: without numerals other than digits and without rare white space.
PLAIN_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
PLAIN_TEXT = "[\x00-\x1b\x20-\x7e\u00c0-\u024f]*"

NO_PAIR = 1 << 40

#: Words whose ids a task remembers (about 100 MB; twice that with their texts and bytes).
REMEMBERED_WORDS = 400_000


class ByteBpe:
    """A vocabulary of byte strings, numbered by the order in which they were learned."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self._find, self._find_plain = regex.compile(SPLIT).findall, re.compile(PLAIN_SPLIT).findall
        self._is_plain = re.compile(PLAIN_TEXT).fullmatch
        self.known_ids = lru_cache(REMEMBERED_WORDS)(self.encode_word)
        self.known_word = lru_cache(REMEMBERED_WORDS)(self.describe_word)

    def __reduce__(self):
        return ByteBpe, (self.ranks,)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        data, ranks = word.encode("utf-8", "replace"), self.ranks
        if data in ranks:
            return (ranks[data],)
        if len(data) > 200:
            return self._encode_long(data)
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i:i + 2], NO_PAIR) for i in range(len(data) - 1)]
        while (lowest := min(pairs)) < NO_PAIR:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if not pairs:
                break
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_PAIR)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_PAIR)
        return tuple([ranks[p] for p in parts])

    def _encode_long(self, data: bytes) -> tuple[int, ...]:
        """The same merges from a queue, so that a run of many thousand letters takes no square time."""
        n, ranks = len(data), self.ranks
        end = list(range(1, n + 1))           # part that starts at i ends at end[i]; 0: merged away
        before = list(range(-1, n - 1))       # start of the part before
        queue = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, stop = heapq.heappop(queue)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(data[i:end[stop]])) is not None:
                    heapq.heappush(queue, (r, i, end[stop]))
            if i and (r := ranks.get(data[before[i]:stop])) is not None:
                heapq.heappush(queue, (r, before[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[data[i:end[i]]])
            i = end[i]
        return tuple(ids)

    def describe_word(self, word: str) -> tuple[tuple[int, ...], str, bytes]:
        """A word's ids, the ids as text, and the bytes decoded from them."""
        ids = self.encode_word(word)
        return ids, " ".join(map(str, ids)), self.decode(ids)

    def words(self, text: str) -> list[str]:
        """The matches of the split pattern; together they are the whole text."""
        return self._find_plain(text) if self._is_plain(text) else self._find(text)

    def encode(self, text: str) -> list[int]:
        return [i for ids in map(self.known_ids, self.words(text)) for i in ids]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def read_vocabulary(path: str | None = None) -> ByteBpe:
    """Vocabulary from a rank file (lines of a base64 byte string and its rank).

    The default is the 50k file in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        return ByteBpe({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def encode_texts(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row, in any order.

    A null text is encoded as an empty one and has no ids.  Other columns are
    ignored; repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        encode = shared.value.encode
        return lambda doc_id, text: [(doc_id, encode(text or ""))]

    return map_rows(docs.select("doc_id", "text"), prepare, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """``doc_id`` and ``data`` (the UTF-8 bytes) of rows with ``doc_id`` and ``ids``; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        decode = shared.value.decode
        return lambda doc_id, ids: [(doc_id, decode(ids or []))]

    return map_rows(encoded.select("doc_id", "ids"), prepare, "doc_id long, data binary")


def encoding_digests(docs: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the text decoded from them, per row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        bpe = shared.value

        def digest(doc_id, text):
            words = [bpe.known_word(w) for w in bpe.words(text or "")]
            return [(doc_id, sum([len(ids) for ids, _, _ in words]),
                     hashlib.sha256(" ".join([listed for _, listed, _ in words]).encode()).hexdigest(),
                     hashlib.sha256(b"".join([data for _, _, data in words])).hexdigest())]
        return digest

    return map_rows(docs.select("doc_id", "text"), prepare,
                    "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every document of the corpus, decode it again, and return the digests of both."""
    return encoding_digests(read_corpus(spark, data_dir), read_vocabulary(rank_file))
