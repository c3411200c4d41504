"""Byte-pair encoding and decoding with the vocabulary of a public byte-level tokenizer.

A text is cut at single spaces that precede a word, which never changes its
tokens, and each distinct word of a block of texts is encoded once. The parts of
a word and the ranks of its adjacent parts lie in two contiguous arrays: find
the lowest rank, join those two parts, refresh the ranks beside them, repeat.
Words with equally many parts take these steps together as rows of a matrix,
which loses one column at each step. Very long words use a heap over the same
ranks, which gives the same tokens without rescanning.

Defined cases: a null text counts as empty; an empty text has no tokens. Special
tokens that occur in a text are encoded as such. Decoding the ids of a text
returns the text.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words, numbers and other runs, each with the space before it; English contractions; white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces that can be encoded on their own: each starts at a space before a word, or at the start.
PIECE = regex.compile(r"(?: (?=\S))?(?:[^ ]| (?!\S))*+")
SPACED_OUT = regex.compile(r" (?:\s|$)")
#: Words with more bytes than this are joined with a heap.
SHORT = 128
#: Words whose parts lie in one matrix.
MATRIX_WORDS = 16_384
#: Characters of text that are encoded together.
BLOCK = 1_000_000
#: Bytes of words and pieces that a task remembers, with so many bytes for each besides its text; beyond it the memory starts anew.
REMEMBERED, ENTRY = 32_000_000, 200
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The printable letter that the vocabulary file writes for each byte, mapped back to the byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """An encoder and decoder that remembers the ids of words and of pieces."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        letters, vocab = byte_letters(), file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.of_byte = np.array([vocab[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.rank = np.argsort(keys)
        self.pairs = keys[self.rank]
        self.joined = np.array([vocab[a + b] for a, b in pairs])
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        """The ranks again, for single lookups."""
        return dict(zip(self.pairs.tolist(), self.rank.tolist()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of joining each pair of parts; NEVER where they do not join."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.rank[at], NEVER)

    def join_short(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of words of at most SHORT bytes."""
        return [ids for k in range(0, len(words), MATRIX_WORDS) for ids in self.join_matrix(words[k:k + MATRIX_WORDS])]

    def join_matrix(self, words: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        ids = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        counts = np.zeros(len(words), np.int64)
        out = np.zeros(len(ids), "<u4")
        who, parts, ranks = np.zeros(0, np.int64), None, None
        for length in range(int(lengths.max(initial=0)), 0, -1):
            new = np.flatnonzero(lengths == length)
            fresh = ids[starts[new, None] + np.arange(length)]
            fresh_ranks = self.ranks(fresh[:, :-1], fresh[:, 1:])
            who = np.concatenate([who, new])
            parts = fresh if parts is None else np.concatenate([parts, fresh])
            ranks = fresh_ranks if ranks is None else np.concatenate([ranks, fresh_ranks])
            row = np.arange(len(who))
            at = ranks.argmin(1) if length > 1 else np.zeros(len(who), np.int64)
            least = ranks[row, at] if length > 1 else np.full(len(who), NEVER)
            done = least == NEVER
            counts[who[done]] = length
            out[starts[who[done], None] + np.arange(length)] = parts[done]
            who, parts, ranks, at, least = (x[~done] for x in (who, parts, ranks, at, least))
            if length == 1:
                break
            row = np.arange(len(who))
            parts[row, at] = self.joined[least]
            parts = parts[np.arange(length) != at[:, None] + 1].reshape(len(who), length - 1)
            ranks = ranks[np.arange(length - 1) != at[:, None]].reshape(len(who), length - 2)
            for side in (-1, 0):
                r = row[(at + side >= 0) & (at + side < length - 2)]
                k = at[r] + side
                ranks[r, k] = self.ranks(parts[r, k], parts[r, k + 1])
        packed = out.tobytes()
        return [packed[4 * s:4 * (s + n)] for s, n in zip(starts.tolist(), counts.tolist())]

    def join_long(self, word: bytes) -> bytes:
        """The same joins for one long word: a heap of (rank, place) and links between the parts that remain."""
        parts = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        rank_of = lambda i, j: self.rank_of_pair.get(parts[i] << 32 | parts[j], NEVER)
        heap = [(r, i) for i in range(n - 1) if (r := rank_of(i, i + 1)) < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank_of(i, j) != rank:
                continue
            parts[i], parts[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
                if (r := rank_of(i, after[i])) < NEVER:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := rank_of(before[i], i)) < NEVER:
                heapq.heappush(heap, (r, before[i]))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet; each is a piece of text without the space before it."""
        new = [p for p in pieces if p not in self.pieces]
        self.held += sum(map(len, new)) + ENTRY * len(new)
        plain = [p for p in new if p.isalpha() and len(p) < SHORT // 4]
        self.pieces.update(zip(plain, self.join_short([b" " + p.encode() for p in plain])))
        mixed = [p for p in new if p not in self.pieces]
        words = [tuple(SPLIT.findall(" " + p)) for p in mixed]
        self.learn_words(set(chain.from_iterable(words)))
        self.pieces.update((p, b"".join(map(self.words.__getitem__, w))) for p, w in zip(mixed, words))

    def learn_words(self, words: set[str]) -> None:
        new = [(w, w.encode()) for w in words if w not in self.words]
        self.held += sum(len(data) for _, data in new) + ENTRY * len(new)
        short = [x for x in new if len(x[1]) <= SHORT]
        self.words.update(zip([w for w, _ in short], self.join_short([data for _, data in short])))
        self.words.update((w, self.join_long(data)) for w, data in new if len(data) > SHORT)

    def cut(self, text: str) -> tuple[str, list[str]]:
        """The start of a plain text and its further pieces, without the single space before each."""
        if not SPACED_OUT.search(text):
            first, *rest = text.split(" ")
            return first, rest
        pieces = [p for p in PIECE.findall(text) if p]
        alone = len(pieces[0]) < 2 or pieces[0][0] != " " or pieces[0][1].isspace()
        return pieces[0] if alone else "", [p[1:] for p in pieces[alone:]]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of whole texts, each as little-endian unsigned 32-bit integers."""
        if self.held > REMEMBERED:
            self.pieces.clear()
            self.words.clear()
            self.held = 0
        cuts = []
        for text in texts:
            plain = self.at_special.split(text) if self.at_special else [text]
            cuts.append([(p, None) if p in self.special else self.cut(p) for p in plain if p])
        self.learn(set().union(*[rest for text in cuts for _, rest in text if rest]))
        starts = {first: SPLIT.findall(first) for text in cuts for first, rest in text if rest is not None}
        self.learn_words({w for words in starts.values() for w in words})
        return [b"".join([self.special[first].to_bytes(4, "little") if rest is None else
                          b"".join([*map(self.words.__getitem__, starts[first]), *map(self.pieces.__getitem__, rest)])
                          for first, rest in text]) for text in cuts]

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids, special tokens included."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in blocks of about BLOCK characters; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def encode(text: Column, vocabulary: str) -> Column:
    """The token ids of every text, as binary of little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a byte-level vocabulary file; it is sent to the
    executors, which need not see the file.
    """

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(vocabulary)
        for batch in batches:
            yield pa.array([ids for block in blocks(batch) for ids in pairs.encode_all(block)], pa.binary())

    return encoded(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of packed token ids; null counts as no tokens."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(vocabulary)
        for batch in batches:
            yield pa.array([pairs.decode(i.as_py() or b"") for i in batch], pa.string())

    return decoded(ids)


def round_trip(text: Column, vocabulary: str) -> Column:
    """Encode and decode every text: token count and digests of the ids and of the decoded text."""
    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_sha256", pa.string()), pa.field("decoded_sha256", pa.string())]

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(vocabulary)
        for batch in batches:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest())
                    for block in blocks(batch) for ids in pairs.encode_all(block)]
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(fields)],
                                             fields=fields)

    return digests(text)
