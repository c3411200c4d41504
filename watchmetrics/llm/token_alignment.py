"""Align the tokens that two tokenizers make of the same text.

A byte-level tokenizer (A) and a sentencepiece model (B) cut a text at different
bytes. Tokens that overlap belong together, and so do all tokens that a chain of
overlaps connects: such a group ends at the first byte where a token of both ends.
Groups are found by pointer jumping. Every token points to the overlapping token of
the other side that reaches farthest right, or to itself where both end together.
Replacing each pointer by its target's pointer doubles the distance until every
token points to the last token of its group.

Two ids are linked where they lie in one group. How many documents link a pair of
ids says how well the pair translates; the pairs of a document are judged by these
counts over the whole corpus.

Both tokenizers start anew at a space between two words, so a block of texts is cut
there and each distinct piece is encoded and aligned once.

Defined cases: a text that is null or empty, or whose tokens do not spell a space
and the text (a text with U+2581), has no tokens: counts are 0 and the digest is ''.
Strings of special tokens are plain text. Repeated rows are documents of their own.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.llm.tables import stored

#: How the byte-level tokenizer cuts a text before it joins bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two words, where no token of either side continues.
BETWEEN_WORDS = re.compile(r"(?<=[^ ]) (?=\S)")
#: Characters of text that are aligned together; a task's memory grows with them.
BLOCK = 1_000_000
#: Pairs of ids whose counts every task holds: the most frequent ones. The others are joined.
COMMON_PAIRS = 1_000_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = "struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string,pairs:array<long>,times:array<long>>"
_FIELDS = [*[pa.field(c, pa.int64()) for c in COUNTS], pa.field("groups_sha256", pa.string()),
           pa.field("pairs", pa.list_(pa.int64())), pa.field("times", pa.list_(pa.int64()))]


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of all ranges, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def counted(a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (a, b) in order, and the summed times of each. All values of a block's columns fit in one number."""
    if not len(a):
        return a, b, times
    width = int(b.max()) + 1
    assert (int(a.max()) + 1) * width < 2**63
    both = a * width + b
    order = np.argsort(both)
    both = both[order]
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
    return both[first] // width, both[first] % width, np.add.reduceat(times[order], first)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token, those of A before those of B, the token that ends its group.

    ``ends_a`` and ``ends_b`` are the byte offsets where the tokens end, rising to the same last one.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    own = len(ends_a) + np.arange(len(ends_b))
    to = np.r_[len(ends_a) + over_a, np.where(ends_a[over_b] == ends_b, own, over_b)]
    while not np.array_equal(farther := to[to], to):
        to = farther
    return to


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        of_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = Encoding("bytes", pat_str=PATTERN, mergeable_ranks=of_bytes, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=model)
        self.size_a, self.size_b = max(of_bytes.values()) + 1, self.b.vocab_size()
        names = [self.b.id_to_piece(i) for i in range(self.size_b)]
        self.cuts_words = not any("▁" in name.lstrip("▁") for name in names)
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.length_a, self.length_b = np.zeros(self.size_a, np.int64), np.array([len(x) for x in self.bytes_b])
        for token, rank in of_bytes.items():
            self.length_a[rank] = len(token)
        # A token as it is written in the list of groups, with each sign that may follow it.
        self.written = [f"{i}{sign}" for size in (self.size_a, self.size_b) for i in range(size) for sign in ",|;"]
        self.written_length = np.array([len(x) for x in self.written])

    def words(self, text: str) -> list[str]:
        """The pieces of a text, each without the space before it."""
        if not text or not self.cuts_words:
            return [text] if text else []
        first, *others = BETWEEN_WORDS.split(" " + text)
        return [first[1:], *others]

    def encoded(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each word with a space before it; none where B's tokens do not spell it."""
        a, b = [self.a.encode_ordinary(" " + w) for w in words], self.b.encode(words, num_threads=1)
        spelled = lambda ids: b"".join(map(self.bytes_b.__getitem__, ids))
        if spelled(chain.from_iterable(b)) != "".join([" " + w for w in words]).encode():
            for k, w in enumerate(words):
                if spelled(b[k]) != (" " + w).encode():
                    a[k], b[k] = [], []
        return a, b

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``_FIELDS`` for a block of texts."""
        known = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        cuts = [[*map(known.__getitem__, self.words(text))] for text in texts]
        return self.of_documents(cuts, *self.of_words([*known]))

    def of_words(self, words: list[str]):
        """Of each word: whether it has tokens, its counts, its groups as text, and its links (word, pair, times)."""
        lists = self.encoded(words)
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(words)) for ids in lists)
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(lists, (n_a, n_b)))
        last = last_of_group(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        ends = np.unique(last)
        group = np.searchsorted(ends, last)
        group_a, group_b = group[:len(a)], group[len(a):]
        word = np.repeat(np.arange(len(words)), n_b)[ends - len(a)]
        # Written groups: ids of A, then of B; a comma within a side, | between them and ; after a group.
        side = np.r_[np.zeros(len(a), np.int64), np.ones(len(b), np.int64)]
        order = np.lexsort([side, group])
        ids, side, group = np.r_[a, b][order], side[order], group[order]
        follows = np.r_[(group[1:] == group[:-1]) & (side[1:] == side[:-1]), np.zeros(min(len(ids), 1), bool)]
        signs = 3 * (ids + side * self.size_a) + np.where(follows, 0, 1 + side)
        text = "".join(map(self.written.__getitem__, signs))
        until = np.cumsum(np.bincount(word[group], self.written_length[signs], len(words)).astype(np.int64)).tolist()
        written = [text[i:j] for i, j in zip([0, *until], until)]
        # Links: every distinct id of A in a group with every distinct id of B.
        (of_a, a, times_a), (of_b, b, times_b) = (counted(g, x, times=np.ones(len(x), np.int64)) for g, x in ((group_a, a), (group_b, b)))
        many_b = np.bincount(of_b, minlength=len(ends))
        at_a = np.repeat(np.arange(len(a)), many_b[of_a])
        at_b = ragged((np.cumsum(many_b) - many_b)[of_a], many_b[of_a])
        links = counted(word[of_a[at_a]], a[at_a] * self.size_b + b[at_b], times=times_a[at_a] * times_b[at_b])
        n_links = np.zeros(len(words), np.int64)
        np.add.at(n_links, links[0], links[2])
        return n_b > 0, [n_a, n_b, np.bincount(word, minlength=len(words)), n_links], written, links

    def of_documents(self, cuts: list[list[int]], sound: np.ndarray, counts: list[np.ndarray], written: list[str], links):
        """Add up what is known of words for documents, given as lists of words."""
        for k, cut in enumerate(cuts):
            if not sound[cut].all():
                cuts[k] = []
        of = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
        words = np.fromiter(chain.from_iterable(cuts), np.int64, len(of))
        totals = []
        for count in counts:
            total = np.zeros(len(cuts), np.int64)
            np.add.at(total, of, count[words])
            totals.append(pa.array(total))
        digests = [sha256("".join(map(written.__getitem__, c))[:-1].encode()).hexdigest() if c else "" for c in cuts]
        doc, word, seen = counted(of, words, times=np.ones(len(of), np.int64))
        many = np.bincount(links[0], minlength=len(written))
        at = ragged((np.cumsum(many) - many)[word], many[word])
        doc, pair, times = counted(np.repeat(doc, many[word]), links[1][at], times=np.repeat(seen, many[word]) * links[2][at])
        ends = pa.array(np.r_[0, np.cumsum(np.bincount(doc, minlength=len(cuts)))].astype(np.int32))
        return [*totals, pa.array(digests, pa.string()), pa.ListArray.from_arrays(ends, pa.array(pair)),
                pa.ListArray.from_arrays(ends, pa.array(times))]


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in blocks of about BLOCK characters; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, text_col: str = "text",
                    common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """The other columns of ``docs``, with the counts and groups of its tokens and how well its links translate.

    Adds ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256``; then ``n_best``,
    the links whose pair of ids is linked in as many documents as any pair of the same id of
    A, and ``count_sum``, the documents of the pair summed over links. ``ranks`` and ``model``
    are the contents of the vocabulary files. Texts are read once; a task holds the counts
    of ``common_pairs`` pairs, and links of other pairs are joined with theirs.
    """

    @F.arrow_udf(_ALIGNED)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(ranks, model)
        for batch in batches:
            parts = [pa.StructArray.from_arrays(aligner.align(block), fields=_FIELDS) for block in blocks(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(_FIELDS))

    size_b = Aligner(ranks, model).size_b
    rest = [c for c in docs.columns if c not in {text_col, *COUNTS, "n_best", "count_sum", "groups_sha256"}]
    done = stored(docs.select(F.struct(*rest).alias("doc"), F.monotonically_increasing_id().alias("row"),
                              aligned(F.col(text_col)).alias("t")).select("doc", "row", "t.*"), "aligned-tokens")

    def documents_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = stored(done.select("pairs").mapInArrow(documents_of_pairs, "pair long, n long")
                    .groupBy("pair").agg(F.sum("n").alias("n")), "pair-documents")
    most = counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("most"))
    top = most.toArrow()  # one row per id of A at most
    best = np.zeros(max(top["a"].to_pylist(), default=0) + 1, np.int64)
    best[top["a"].to_numpy()] = top["most"].to_numpy()
    common = counts.orderBy(F.desc("n")).limit(common_pairs).toArrow().sort_by("pair")
    pairs, n = common["pair"].to_numpy(), common["n"].to_numpy()

    def known(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
        found = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
        return found, np.where(found, n[at], 0) if len(pairs) else np.zeros(len(asked), np.int64)

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def judged(pair: pa.Array, times: pa.Array) -> pa.Array:
        asked, often = pair.flatten().to_numpy(), times.flatten().to_numpy()
        found, many = known(asked)
        of = np.repeat(np.arange(len(pair)), pair.value_lengths().to_numpy(zero_copy_only=False))
        sums = np.zeros((2, len(pair)), np.int64)
        np.add.at(sums[0], of, often * (found & (many == best[asked // size_b])))
        np.add.at(sums[1], of, often * many)
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, often = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            row = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            rare = ~known(asked)[0]
            yield pa.RecordBatch.from_arrays([pa.array(x[rare]) for x in (row, asked, often)], ["other_row", "pair", "often"])

    rare = (done.select("row", "pairs", "times").mapInArrow(others, "other_row long, pair long, often long").join(counts, "pair")
            .join(F.broadcast(most), F.expr(f"pair div {size_b}") == F.col("a"))
            .groupBy("other_row").agg(F.sum(F.when(F.col("n") == F.col("most"), F.col("often")).otherwise(0)).alias("more_best"),
                                      F.sum(F.col("n") * F.col("often")).alias("more_sum")))
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return (done.select("doc", "row", *COUNTS, "groups_sha256", judged("pairs", "times").alias("j")).join(rare, F.col("row") == F.col("other_row"), "left")
            .select("doc.*", *COUNTS, plus("j.n_best", "more_best").alias("n_best"), plus("j.count_sum", "more_sum").alias("count_sum"),
                    "groups_sha256"))
