"""Join documents whose word n-grams overlap, by matrices of token groups.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a percentage. The join is exact and never lists all pairs:

1. Every text becomes a set of n-gram hashes; documents with equal sets become
   one node.
2. A set is cut into parts by ranges of the hash. Sets of similar size that are
   linked differ in few n-grams, so at least one of the first parts is equal in
   both. Nodes meet where the digest of a part is equal. A passage that many
   documents share fills few parts alone, so it brings few of them together.
   Near copies share many parts; parts with the same nodes are one meeting point.
3. N-grams are dealt to cells, about one to a cell, and each node keeps a bit per cell:
   whether its number there is odd. Every n-gram that only one of two nodes has changes one
   bit, so the bits that differ bound their difference from below, at any size of set.
   What remains forms clusters.
4. In a cluster, similar nodes form groups, each with the union of its n-grams.
   A node's overlap with the union bounds its overlap with every member; only
   groups that pass are opened and compared n-gram by n-gram.

Meeting points and clusters with very many members are split into blocks, and
each pair of blocks is compared apart.

Defined cases: a text with fewer words than an n-gram has its whole word
sequence as its only n-gram; a null text or one without words has an empty set
and is linked with nothing. Repeated rows are linked with each other. A row
without an id gets the component of its equal texts, if any. Other columns do
not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from watchmetrics.llm.components import connected_components
from watchmetrics.sources.storage import fresh_dir

#: Least number of cells that the n-grams of a set are dealt to.
LEAST_CELLS = 64
#: Words of 64 cells that are compared in one step.
COMPARED_WORDS = 800_000
#: Nodes at one meeting point, and n-grams of one cluster, that are compared in one piece.
BLOCK_NODES = 4_000
BLOCK_NGRAMS = 4_000_000
#: Similar nodes whose n-grams are united for the first bound.
GROUP = 32

_ODD = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """The sorted hashes of the distinct word n-grams of a whole text, A-Z lower-cased."""
    found = text.encode().lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    if len(found) < words:
        return np.array([xxh3_64_intdigest(b" ".join(found), len(found))], np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    n = len(found) - words + 1
    grams = codes[:n] * _ODD[0]
    for k in range(1, words):
        grams += codes[k:k + n] * _ODD[k]
    grams ^= grams >> np.uint64(32)
    grams *= _ODD[-1]
    grams ^= grams >> np.uint64(29)
    grams.sort()
    return grams[np.r_[True, grams[1:] != grams[:-1]]]


def differing(n: int, percent: int) -> int:
    """How many n-grams a set of ``n`` and a linked set can have that are in only one of them."""
    return (100 - percent) * n // percent


def part_digests(grams: np.ndarray, percent: int) -> np.ndarray:
    """Digests of the first parts of a set; linked sets that are not equal share at least one.

    The number of parts depends on the power of two above the set's size, and a set
    that may be linked with one beyond that power is also cut as those are. One more
    part that is not empty than n-grams can differ is enough; a set without so many
    adds its empty parts.
    """
    n, out = len(grams), []
    allowed = differing(n, percent)
    if not allowed:
        return np.zeros(0, np.int64)
    scale = (n - 1).bit_length()
    for s in (scale, scale + 1) if 100 * n // percent > 1 << scale else (scale,):
        parts = max(differing(1 << s, percent) + 1, -(-7 * (100 - percent) * (1 << s) // (5 * percent)))
        part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        sums = np.add.reduceat(grams, starts)[:allowed + 1]
        at = part[starts[:allowed + 1]]
        if len(starts) <= allowed:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), at)
            sums, at = np.r_[sums, np.zeros(len(empty), np.uint64)], np.r_[at, empty]
        mixed = (sums ^ (at * _ODD[-2]) ^ (np.full(1, s + 1, np.uint64) * _ODD[-3])) * _ODD[-4]
        out.append((mixed ^ (mixed >> np.uint64(31))).view(np.int64))
    return np.concatenate(out)


def odd_cells(grams: np.ndarray, percent: int) -> bytes:
    """A bit per cell: whether an odd number of n-grams falls into it.

    The cells are a power of two and no fewer than the n-grams of any linked set.
    """
    cells = max(LEAST_CELLS, 1 << (100 * len(grams) // percent).bit_length())
    counts = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def ngram_sketch(text: Column, words: int, percent: int) -> Column:
    """Size, digest, part digests and odd cells of every text's set of n-grams."""
    fields = [pa.field("n", pa.int64()), pa.field("digest", pa.binary()), pa.field("parts", pa.list_(pa.int64())),
              pa.field("cells", pa.binary())]

    @F.arrow_udf("struct<n:long,digest:binary,parts:array<long>,cells:binary>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            n, digest, parts, cells = [], [], [], []
            for text in batch:
                grams = ngram_set(text.as_py(), words)
                n.append(len(grams))
                digest.append(np.array([grams.sum(), (grams * (grams >> np.uint64(7))).sum()], np.uint64).tobytes())
                parts.append(part_digests(grams, percent))
                cells.append(odd_cells(grams, percent))
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                                              pa.array(cells, pa.binary())], fields=fields)

    return sketch(text)


def ngram_hashes(text: Column, words: int) -> Column:
    """Every text's sorted n-gram hashes as packed 64-bit integers."""

    @F.arrow_udf("binary")
    def hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([ngram_set(t.as_py(), words).tobytes() for t in batch], pa.binary())

    return hashes(text)


class Forest:
    """Disjoint sets over 0..n-1 with vectorised lookups."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def roots(self, of: np.ndarray) -> np.ndarray:
        found = self.up[of]
        while not np.array_equal(above := self.up[found], found):
            found = above
        self.up[of] = found
        return found

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = (int(self.roots(np.array([v]))[0]) for v in (x, y))
            self.up[max(x, y)] = min(x, y)


def folded(cells: list[bytes], width: int) -> np.ndarray:
    """The odd cells of each set in words of 64, folded to ``width`` bytes."""
    odd = np.zeros((len(cells), width // 8), np.uint64)
    sizes = np.fromiter(map(len, cells), np.int64, len(cells))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        own = np.frombuffer(b"".join([cells[i] for i in at]), np.uint64).reshape(len(at), -1, width // 8)
        odd[at] = np.bitwise_xor.reduce(own, 1)
    return odd


def near_by_cells(group: np.ndarray, n: np.ndarray, odd: np.ndarray, percent: int) -> np.ndarray:
    """For rows sorted by group and size: the first row of each row's cluster within its group.

    Rows belong together if no more of their cells differ than n-grams of linked sets can.
    """
    forest, at, step = Forest(len(n)), np.arange(len(n)), 0
    while len(at):
        step += 1
        at = at[at + step < len(n)]
        at = at[(group[at] == group[at + step]) & (100 * n[at] >= percent * n[at + step])]
        apart = at[forest.roots(at) != forest.roots(at + step)]
        for some in np.array_split(apart, len(apart) * odd.shape[1] // COMPARED_WORDS + 1):
            differ = np.bitwise_count(odd[some] ^ odd[some + step]).sum(1, dtype=np.int64)
            some = some[(100 + percent) * differ <= (100 - percent) * (n[some] + n[some + step])]
            forest.join(some, some + step)
    return forest.roots(np.arange(len(n)))


def linked_by_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The least position of each set's component among sets whose overlap is large enough.

    Similar sets lie together when sorted by their least hashes; each group of them
    keeps the union of its n-grams, and is opened only if that bound allows a link.
    """
    order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:3].tolist()))
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    coded = [codes[e - len(s):e] for s, e in zip(sets, ends)]
    forest, size = Forest(len(sets)), np.array([len(s) for s in sets])
    groups = [np.array(order[k:k + GROUP]) for k in range(0, len(order), GROUP)]
    unions = [np.unique(np.concatenate([coded[i] for i in g])) for g in groups]
    present = np.zeros(len(vocabulary), bool)
    for at, group in enumerate(groups):
        for q in group:
            present[coded[q]] = True
            for other, union in zip(groups[at:], unions[at:]):
                apart = other[forest.roots(other) != forest.roots(np.array([q]))]
                if not len(apart) or 100 * present[union].sum() < percent * size[q]:
                    continue
                shared = np.array([present[coded[i]].sum() for i in apart])
                linked = apart[(100 + percent) * shared >= percent * (size[q] + size[apart])]
                forest.join(np.full(len(linked), q), linked)
            present[coded[q]] = False
    return forest.roots(np.arange(len(sets)))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold only whole groups, from batches in the order of ``keys``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = group_starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1])
            table = table.slice(starts[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    columns = [table[k].to_numpy() for k in keys]
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0) if table.num_rows else np.zeros(0, bool)
    return np.flatnonzero(np.r_[True, changed])


def in_blocks(rows: DataFrame, weight: Column, limit: int, node: str) -> DataFrame:
    """Deal the rows of a group into blocks of about ``limit`` weight; each row goes to every pair that has its block.

    Adds ``block_a`` and ``block_b``. A group within the limit has one block.
    """
    blocks = F.floor(weight / limit) + 1
    own = F.pmod(F.xxhash64(node), blocks)
    return (rows.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))})
            .withColumns({"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")}).drop("own", "other"))


def near_duplicate_components(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, the size of its set of n-grams, and the least id that is reachable by links.

    ``percent`` is at least 50: sets that share less can differ too much in size to meet.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must lie between 50 and 100, not {percent}")
    path = fresh_dir(spark, "ngram-sketches")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    (texts.select("doc", ngram_sketch(F.col("body"), words, percent).alias("s")).select("doc", "s.*").write.parquet(path))
    sketches = spark.read.parquet(path)
    nodes = (sketches.filter("n > 0 and doc is not null").groupBy("n", "digest")
             .agg(F.min("doc").alias("node")))
    few = (sketches.join(nodes.select(F.col("node").alias("doc")), "doc", "left_semi")
           .select(F.col("doc").alias("node"), "n", "parts", "cells"))

    # The members' number and digest name a meeting point. Should two points get one name, more nodes are compared, not fewer.
    meeting = (few.select("node", F.explode("parts").alias("part"))
               .withColumns({"members": F.expr("count(1) over (partition by part)"),
                             "point": F.expr("bit_xor(xxhash64(node)) over (partition by part)")})
               .filter("members > 1").select("node", "members", "point").repartition("node").distinct())
    meeting = in_blocks(meeting.join(few.select("node", "n", "cells"), "node"), F.col("members"), BLOCK_NODES, "node")
    keys = ["members", "point", "block_a", "block_b"]

    def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            starts = group_starts(table, keys)
            group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, table.num_rows]))
            cells, n, node = table["cells"].to_pylist(), table["n"].to_numpy(), table["node"].to_numpy()
            width = np.minimum.reduceat(np.fromiter(map(len, cells), np.int64, len(cells)), starts)[group]
            for w in np.unique(width):
                at = np.flatnonzero(width == w)
                first = near_by_cells(group[at], n[at], folded([cells[i] for i in at], w), percent)
                inside = first != np.arange(len(first))
                yield pa.RecordBatch.from_arrays([pa.array(node[at[inside]]), pa.array(node[at[first[inside]]])], ["a", "b"])

    near = (meeting.select(*keys, "n", "node", "cells").repartition(*keys).sortWithinPartitions(*keys, "n")
            .mapInArrow(clusters, "a long, b long"))
    clustered = connected_components(near).withColumnRenamed("component", "cluster")

    sized = clustered.join(nodes.select("node", "n"), "node")
    weighed = sized.select("node", "cluster").join(sized.groupBy("cluster").agg(F.sum("n").alias("weight")), "cluster")
    sets = (texts.join(weighed, texts["doc"] == weighed["node"])
            .select("cluster", "node", "weight", ngram_hashes(F.col("body"), words).alias("grams")))
    blocks = in_blocks(sets, F.col("weight"), BLOCK_NGRAMS, "node")
    pair = ["cluster", "block_a", "block_b"]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, pair):
            starts, node = group_starts(table, pair), table["node"].to_numpy()
            for start, end in zip(starts, np.r_[starts[1:], table.num_rows]):
                grams = [np.frombuffer(g, np.uint64) for g in table["grams"].slice(start, end - start).to_pylist()]
                first = linked_by_groups(grams, percent)
                inside, own = first != np.arange(len(first)), node[start:end]
                yield pa.RecordBatch.from_arrays([pa.array(own[inside]), pa.array(own[first[inside]])], ["a", "b"])

    linked = connected_components(blocks.select(*pair, "node", "grams").repartition(*pair)
                                  .sortWithinPartitions(*pair).mapInArrow(links, "a long, b long"))
    known = nodes.join(linked, "node", "left").select("n", "digest", F.coalesce("component", "node").alias("component"))
    return (sketches.select("doc", "n", "digest").join(known, ["n", "digest"], "left")
            .select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the least id of every component, with all its columns.

    Rows of one id and text count as one; different texts of one id are documents
    of their own. Rows without an id all stay.
    """
    # The digest of id and text stands for the document, since an id may have several texts.
    keyed = docs.filter(F.col(id_col).isNotNull()).select(
        F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.col(text_col).alias("body"),
        F.xxhash64(id_col, text_col).alias("text_key"))
    first = (near_duplicate_components(spark, keyed, "text_key", "body", words, percent).select("text_key", "component_id")
             .join(keyed.select("own_id", "text_key"), "text_key")
             .groupBy("component_id").agg(F.min(F.struct("own_id", "text_key")).alias("first")).select("first.*"))
    kept = keyed.join(first, ["own_id", "text_key"], "left_semi").dropDuplicates(["own_id", "text_key"])
    return kept.select("row.*").unionAll(docs.filter(F.col(id_col).isNull()))
