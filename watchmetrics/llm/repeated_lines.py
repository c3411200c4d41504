"""Drop lines that many documents repeat, and keep them in one document.

A line counts without white space at its ends and with A-Z in lower case. Digests of
all lines are range-partitioned by digest, with the documents of a line in falling
order and then by position. Each task streams its range: the first document of a
line keeps it, and from the wanted number of documents on all others lose it. A very
common line spans several tasks. Only the first and the last line of a task can
continue in another; a task names a few documents of these two, which settles them.

The result is a bitmap per document that loses a line, not its text.

Defined cases: a null or empty text is one empty line. Rows without an id keep their
lines and do not count. Rows of one id are one document; texts of one id each have
their own bitmap. Other columns do not matter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from watchmetrics.llm.tables import stored

#: White space at the ends of a line that does not count.
WHITE_SPACE = b" \t\n\v\f\r"
#: What a task says of a row: the document loses the line; it depends on other tasks; a document that has the line.
LOST, OPEN, WITNESS = 0, 1, 2
_LINES = "high long, low long, doc long, text_key long, place int, n_lines int"
#: Rows that a task hands on together.
ROWS = 10_000


def characters(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode())


def line_digests(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line of at least ``min_chars`` characters: its digest, document and position."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, of, place, n_lines = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                lines = text.as_py().encode().split(b"\n")
                n_lines.append(len(lines))
                for k, line in enumerate(lines):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= min_chars and characters(line) >= min_chars:
                        found.append(xxh3_128_digest(line.lower()))
                        of.append(row)
                        place.append(k)
            halves, of = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2), np.array(of, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *[batch.column(c).take(pa.array(of)) for c in (0, 1)],
                 pa.array(place, pa.int32()), pa.array(n_lines, pa.int32()).take(pa.array(of))],
                ["high", "low", "doc", "text_key", "place", "n_lines"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return texts.dropna().mapInArrow(digests, _LINES)


def judged(rows: Iterable[tuple], least: int) -> Iterator[tuple]:
    """What one task can say of its lines, given (high, low, doc, ...) in order; each row comes back with its verdict.

    Of a line's documents, no more are remembered than are needed.
    """
    at_start, docs, waiting = True, [], []
    for _, of_line in groupby(rows, itemgetter(0, 1)):
        docs, waiting = [], []
        for row in of_line:
            if len(docs) < least and (not docs or row[2] != docs[-1][2]):
                docs.append(row)
            if at_start:
                yield *row, OPEN
            elif len(docs) >= least:
                yield from ((*r, LOST) for r in [*waiting, row])
                waiting = []
            elif len(docs) > 1:
                waiting.append(row)
        if at_start:
            yield from ((*r, WITNESS) for r in docs)
            at_start, docs = False, []
    yield from ((*r, OPEN) for r in waiting)
    yield from ((*r, WITNESS) for r in docs)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                 min_documents: int = 3) -> DataFrame:
    """The documents that lose lines: doc, text_key, n_lines, n_dropped and ``keep``, a compressed bitmap.

    A line of at least ``min_chars`` characters that occurs in ``min_documents`` documents
    or more (at least 2) stays in the one with the largest id. ``text_key`` is the digest of
    the text, for ids with several texts. ``keep`` has one bit per line, the first line highest.
    """
    order = ["high", "low", F.desc("doc"), "text_key", "place"]
    lines = stored(line_digests(docs, id_col, text_col, min_chars), "line-digests")
    names = [*lines.columns, "what"]

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = judged(chain.from_iterable(zip(*[c.to_pylist() for c in b.columns]) for b in batches), min_documents)
        while some := [*islice(rows, ROWS)]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names).cast(schema)

    schema = pa.schema([pa.field(n, pa.int64() if n in ("high", "low", "doc", "text_key") else pa.int32()) for n in names])
    told = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(stream, f"{_LINES}, what int"), "line-verdicts")
    # At most two lines per task are left to settle.
    settled = (told.filter(F.col("what") == WITNESS).groupBy("high", "low")
               .agg(F.max("doc").alias("keeper"), F.count_distinct("doc").alias("n")).filter(F.col("n") >= min_documents))
    lost = told.filter(F.col("what") == LOST).select("doc", "text_key", "n_lines", "place").unionAll(
        told.filter(F.col("what") == OPEN).join(F.broadcast(settled), ["high", "low"]).filter("doc != keeper")
        .select("doc", "text_key", "n_lines", "place"))

    @F.arrow_udf("binary")
    def bitmap(places: pa.Array, n_lines: pa.Array) -> pa.Array:
        maps = []
        for lose, n in zip(places, n_lines.to_pylist()):
            keep = np.ones(n, bool)
            keep[lose.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes()))
        return pa.array(maps, pa.binary())

    return (lost.groupBy("doc", "text_key", "n_lines").agg(F.collect_set("place").alias("places"))
            .select("doc", "text_key", F.col("n_lines").cast("long").alias("n_lines"), F.size("places").cast("long").alias("n_dropped"),
                    bitmap("places", "n_lines").alias("keep")))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of each text that its bitmap keeps; all where it has none. A null text counts as empty."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, maps: pa.Array) -> pa.Array:
        out = []
        for text, keep in zip(texts, maps):
            text = text.as_py() or ""
            if keep.is_valid:
                lines = text.split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8), count=len(lines))
                text = "\n".join([lines[k] for k in np.flatnonzero(bits)])
            out.append(text)
        return pa.array(out, pa.string())

    return kept(text, keep)


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                           min_documents: int = 3) -> DataFrame:
    """``docs`` with the text that remains, ``n_lines`` before and ``n_dropped``; all rows and other columns stay."""
    maps = keep_bitmaps(docs, id_col, text_col, min_chars, min_documents)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), F.col(id_col).cast("long").alias("id"),
                       F.xxhash64(text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    joined = rows.join(maps.withColumnRenamed("n_lines", "lines"), (F.col("id") == F.col("doc")) & (F.col("key") == F.col("text_key")), "left")
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    n_lines = F.length("body") - F.length(F.replace(F.col("body"), F.lit("\n"), F.lit(""))) + 1
    return joined.select(*others, n_lines.cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
                         kept_text(F.col("body"), F.col("keep")).alias(text_col))
