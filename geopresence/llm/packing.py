"""Packing documents into training sequences of even attention cost.

A sequence of n tokens costs n + n**2 / (2 * length) to train on, roughly: the
linear layers see every token once, attention sees the tokens of one document
pairwise.  Documents are taken in descending length and each goes to the
sequence of the lowest cost so far that still has room for all of it.  What
fits nowhere whole is cut and fills the room that is left, so at most the last
``length - 1`` places of a window stay empty.

Every task tokenises and packs the documents it reads in windows of a bounded
number of tokens: nothing is shuffled, memory does not grow with the input, and
a lost task is simply run again.  Words repeat, so a worker process tokenises each once.

Null and empty texts are one closing token.  Rows that repeat a ``doc_id`` are
packed as documents of their own; other columns are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopresence.llm.words import blocks, split_words, text_bytes
from geopresence.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Closes every document.
END_TOKEN = 1
#: Documents are packed together in windows of about so many tokens.
WINDOW_TOKENS = 2 << 20
#: A worker process forgets the words it has tokenised beyond so many.
KNOWN_WORDS = 2_000_000
#: The vocabulary's tokens end between a letter of A-Z and one of these signs.
SIGNS = np.frombuffer(b".,;:!?", np.uint8)
_is_sign, _is_letter = np.zeros(256, bool), np.zeros(256, bool)
_is_sign[SIGNS] = True
_is_letter[[*range(65, 91), *range(97, 123)]] = True

#: Tokens that close a word end so.
WORD_END = "</w>"
JOINED_WORDS = 500
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")

PIECES = ("doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long")


class WordTokens:
    """Token ids of texts, word by word: this vocabulary's tokens never cross white space."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Tokenise words whose hashes, in ascending order, are not known yet."""
        plain = np.array([_LETTERS.fullmatch(t) is not None for t in texts], bool)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        texts = [texts[k] for k in order]
        letters, others = texts[:plain.sum()], texts[plain.sum():]
        # A word of letters is one run of tokens up to one that closes it, so many go through the tokenizer as one text.
        joined = self._run([" ".join(letters[k:k + JOINED_WORDS]) for k in range(0, len(letters), JOINED_WORDS)])
        ids = np.concatenate([np.zeros(0, np.uint32), *joined])
        ends = np.flatnonzero(self.closing[ids]) + 1
        if len(ends) != len(letters):
            raise ValueError("the vocabulary does not close every word with a token of its own")
        apart = self._run(others)
        sizes = np.empty(len(texts), np.int64)
        sizes[order] = np.concatenate([np.diff(ends, prepend=0), np.array([len(x) for x in apart], np.int64)])
        begins = np.empty(len(texts), np.int64)
        begins[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, ids, *apart])
        place = np.searchsorted(self.known, hashes)
        self.known, self.begins, self.sizes = (
            np.insert(*x) for x in ((self.known, place, hashes), (self.begins, place, begins), (self.sizes, place, sizes)))

    def _run(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = text_bytes(texts)
        for at, to in blocks(offsets):
            own = data[offsets[at]:offsets[to]]
            # So "word," needs no tokens of its own beside those of "word" and ",".
            cuts = np.flatnonzero(_is_letter[own[:-1]] & _is_sign[own[1:]]) + 1
            words = split_words(own, offsets[at:to + 1] - offsets[at], lower=False, cuts=cuts)
            unique, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            place = np.searchsorted(self.known, unique)
            new = np.ones(len(unique), bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != unique[inside]
            if new.any():
                raw = words.data.tobytes()
                self.learn(unique[new], [raw[words.begins[k]:words.ends[k]].decode() for k in first[new]])
                place = np.searchsorted(self.known, unique)
            sizes, begins = self.sizes[place][which], self.begins[place][which]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            ids = self.ids[np.arange(total) + np.repeat(begins - ends + sizes, sizes)]
            edges = np.concatenate([[0], ends])[words.first]
            closed = np.insert(ids, edges[1:], END_TOKEN)
            edges += np.arange(len(edges))
            for b, e in zip(edges[:-1], edges[1:]):
                yield closed[b:e]


@cache
def shared_tokens(vocabulary: str) -> WordTokens:
    """One for each worker process, whose tasks share what it has tokenised."""
    return WordTokens(vocabulary)


def assign(sizes: np.ndarray, length: int) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given sizes: (document, start, tokens, sequence, offset) of every piece."""
    pieces, used = [], []
    rest = []
    for doc, size in enumerate(sizes.tolist()):
        full = size // length
        for k in range(full):
            pieces.append((doc, k * length, length, len(used), 0))
            used.append(length)
        if size % length:
            rest.append((size % length, doc, full * length))
    first = len(used)
    total = sum(r[0] for r in rest)
    count = -(-total // length)
    used += [0] * count
    # Open sequences by the room they have: each room's sequences are a heap by cost.
    heaps: list[list[tuple[float, int]]] = [[] for _ in range(length + 1)]
    heaps[length] = [(0.0, first + k) for k in range(count)]
    lowest = np.full(length + 1, np.inf)
    if count:
        lowest[length] = 0.0

    def put(room: int, size: int, doc: int, start: int) -> None:
        so_far, sequence = heapq.heappop(heaps[room])
        lowest[room] = heaps[room][0][0] if heaps[room] else np.inf
        pieces.append((doc, start, size, sequence, used[sequence]))
        used[sequence] += size
        left = length - used[sequence]
        if left:
            heapq.heappush(heaps[left], (so_far + size + size * size / (2 * length), sequence))
            lowest[left] = heaps[left][0][0]

    uncut = []
    for size, doc, start in sorted(rest, reverse=True):
        room = size + int(np.argmin(lowest[size:]))
        if np.isfinite(lowest[room]):
            put(room, size, doc, start)
        else:
            uncut.append((size, doc, start))
    for size, doc, start in uncut:
        while size:
            room = int(np.flatnonzero(np.isfinite(lowest))[-1])
            part = min(size, room)
            put(room, part, doc, start)
            size, start = size - part, start + part
    return pieces


def _pack(vocabulary: str, length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = shared_tokens(vocabulary), TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        docs: list[int | None] = []
        waiting = 0

        def window() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting
            sizes = np.array([len(x) for x in ids], np.int64)
            pieces = assign(sizes, length)
            for k in range(0, len(pieces), 4096):
                part = pieces[k:k + 4096]
                doc, start, size, where, offset = (np.array(x, np.int64) for x in zip(*part))
                yield pa.RecordBatch.from_arrays([
                    pa.array([docs[d] for d in doc], pa.int64()), pa.array(start), pa.array(size),
                    pa.array([ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, size)], pa.binary()),
                    pa.array(sizes[doc]), pa.array(sequence + where), pa.array(offset)],
                    ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            sequence += 1 + max(p[3] for p in pieces)
            ids.clear()
            docs.clear()
            waiting = 0

        for batch in batches:
            for doc, found in zip(batch.column("doc_id").to_pylist(), tokens.encode(batch.column("text"))):
                docs.append(doc)
                ids.append(found)
                waiting += len(found)
                if waiting >= WINDOW_TOKENS:
                    yield from window()
        if ids:
            yield from window()
    return pack


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all documents with their place in a sequence; ``tokens`` are little-endian 32-bit ids."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_pack(vocabulary, length), PIECES)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document went, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
